"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``jobs`` applies them to
whole landed tables. A null text counts as an empty one everywhere.
"""
