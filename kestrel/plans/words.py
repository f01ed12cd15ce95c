"""Word-count jobs over word files and shared documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import sources
from kestrel.operators import text
from kestrel.operators.scan import with_order_buckets


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all word lines, split on single spaces."""
    return text.word_count(sources.word_lines(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the shared documents, cut into lines first."""
    return text.word_count(text.document_lines(sources.documents(spark, data_dir)))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate, within 2%, of the number of distinct words over all word lines."""
    return text.approx_distinct_words(sources.word_lines(spark, data_dir))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every word occurrence, in line order, the count of that word so far.

    This is the batch form of the streaming job in ``kestrel.streaming.jobs``; both give
    ``line_id, pos, word, count``.
    """
    lines = with_order_buckets(sources.word_lines(spark, data_dir), "line_id")
    return text.running_word_count(lines, order="line_id")


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-total table after all word lines: ``word, count``.

    The streaming job in ``kestrel.streaming.jobs`` keeps this table up to date batch by
    batch; after the whole input it equals the batch word count.
    """
    return text.word_count(sources.word_lines(spark, data_dir))


# DuckDB statements; each states what the job of the same name returns.
BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines)
GROUP BY word
"""

STREAM_WORD_COUNT_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM (
  SELECT line_id, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS word FROM (
    SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS t
    FROM word_lines))
"""
