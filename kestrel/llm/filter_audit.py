"""What each quality filter removes, redoes and costs, in every order of applying the filters.

Documents are first counted by what decides their fate: the part of the corpus, the set of filters that
they fail, and their labels. Each such cell then folds over the array of all orders: a document counts as
removed at the first filter of an order that it fails. The cells' weighted results are summed per part.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.corpus import whole_text

#: Filter that removes texts that occur before; it needs all documents and not just the text.
COPIES = "E"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = f"struct<step: int, letter: string, {', '.join(f'{name}: bigint' for name in _COUNTS)}>"


def text_filters(text: Column) -> dict[str, Column]:
    """By letter, whether a text fails: too short, repetitive, loud, or with symbols of code and markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit(documents: DataFrame, labels: DataFrame, by: str = "lang") -> DataFrame:
    """One row per value of ``by``, order of the filters and step in that order, with document counts.

    ``documents`` holds ``doc_id, text`` and ``by``; ``labels`` holds ``doc_id, quality, toxic``. The
    filters are those of ``text_filters`` and ``COPIES``, failed by every text that a smaller ``doc_id``
    has too. After the filter ``letter`` at ``step``, ``kept`` documents are left and ``removed`` went
    here; ``redundant`` fail it but went earlier, ``unique_fails`` fail no other filter. ``good_lost``
    and ``toxic_lost`` are those removed here with quality 1 and toxic 1. ``shapley`` is what the filter
    removes at any step, summed over all orders.

    A null text or value of ``by`` counts as an empty one. Of rows that repeat a ``doc_id``, value and
    labels with the same text, one can be the original; rows without ``doc_id`` come after all others.
    Several labels of one document count as one, 1 if any is. An empty table gives no rows.
    """
    totals = cells(documents, labels, by).select("part", F.explode(_steps()).alias("s")).select("part", "s.*")
    totals = totals.groupBy("part", "filter_order", "step", "letter").agg(*[F.sum(name).alias(name) for name in _COUNTS])
    # Every filter has one row per order in each part.
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return totals.select("part", "filter_order", "step", *_COUNTS, shapley.alias("shapley"), "letter")


def cells(documents: DataFrame, labels: DataFrame, by: str = "lang") -> DataFrame:
    """The documents counted by part, failed filters (``failed``, their letters) and labels."""
    text = whole_text()
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_filters(text).items()])
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col(by).cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    cell = ["part", "failed", "good", "toxic"]
    marked = texts.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies are combined before they are shuffled, so a common text is no burden for one task.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id"))
    copies = marked.groupBy("digest", *cell).agg(F.count("*").alias("n"), first.alias("first"))
    original = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("digest"))).cast("long")
    split = F.array(
        F.struct(F.col("failed"), F.col("original").alias("n")),
        F.struct(F.concat("failed", F.lit(COPIES)).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
    )
    counted = copies.withColumn("original", original).select("part", "good", "toxic", F.inline(split))
    return counted.groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0")


def _steps() -> Column:
    """The steps of every order for one cell, weighted by its documents."""
    letters = [*text_filters(F.lit("")), COPIES]
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])

    def count(condition: Column) -> Column:
        return F.when(condition, F.col("n")).otherwise(F.lit(0).cast("long"))

    def apply(state: Column, letter: Column) -> Column:
        fails = F.contains(F.col("failed"), letter)
        here = fails & ~state["gone"]
        step = F.struct(
            (F.size(state["steps"]) + 1).alias("step"), letter.alias("letter"), count(~fails & ~state["gone"]).alias("kept"),
            count(here).alias("removed"), count(fails & state["gone"]).alias("redundant"),
            count(F.col("failed") == letter).alias("unique_fails"), count(here & F.col("good")).alias("good_lost"),
            count(here & F.col("toxic")).alias("toxic_lost"),
        )
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(step)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    one_order = lambda order: F.transform(
        F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"]),
        lambda s: F.struct(order.alias("filter_order"), *[s[name].alias(name) for name in ("step", "letter", *_COUNTS)]),
    )
    return F.flatten(F.transform(orders, one_order))
