"""Word counts and the one-pass views of raw lines.

Tokens are the pieces of a line split on the space character only (``split_keep_inner``):
case, punctuation and Unicode form are kept, and the empty string is a word. Counting is
a grouped sum with map-side partial aggregation, so a very frequent word costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import strip_final_lf
from kestrel.functions.text import split_keep_inner, strip_final_cr, utf16_length
from kestrel.operators.scan import Running, running


def tokens(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_keep_inner(F.col(value), " ")).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, count`` over all tokens of all lines."""
    return tokens(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Cut each document into lines at line feeds: the ``keep`` columns and ``value``.

    One carriage return at the end of a line is removed, and a text ending in a line feed has no
    extra empty line after it. An empty text is one empty line.
    """
    keep = keep or []
    raw = docs.select(*keep, F.explode(F.split(strip_final_lf(F.col(text)), "\n", -1)).alias("value"))
    return raw.select(*keep, strip_final_cr(F.col("value")).alias("value"))


def approx_distinct_words(lines: DataFrame, value: str = "value", relative_sd: float = 0.007) -> DataFrame:
    """An estimate of the number of distinct words (HyperLogLog++), one row ``distinct_words``.

    ``relative_sd`` sets the sketch size; the default gives 2^15 registers, a standard
    error of about 0.6%, so 2% is about 3.5 standard errors. The sketch is one small
    mergeable buffer per task, so there is no shuffle of words. Repeated lines do not
    change the target.
    """
    return tokens(lines, value).agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("bigint").alias("distinct_words")
    )


def running_word_count(
    lines: DataFrame, order: str = "line_id", value: str = "value", carried: DataFrame | None = None
) -> DataFrame:
    """At every token occurrence, the count of that word so far.

    Occurrences are ordered by ``order`` and then by position in the line. Columns:
    ``<order>, pos, word, count``. If ``lines`` carries order buckets
    (``with_order_buckets``), a frequent word is spread over the buckets. ``carried`` holds the
    counts that words had before these lines: ``word, count``.
    """
    keep = [order] + (["_order_bucket"] if "_order_bucket" in lines.columns else [])
    toks = tokens(lines, value, keep=keep).withColumn("_occ", F.struct(F.col(order), F.col("pos")))
    counted = running(toks, ["word"], "_occ", [Running("count", F.lit(1).cast("bigint"), "sum")], carried=carried)
    return counted.select(order, F.col("pos").cast("int").alias("pos"), "word", "count")


def line_views(lines: DataFrame, sensor: str, order: str = "line_id", value: str = "value") -> DataFrame:
    """Three views of raw lines from one scan, tagged by ``branch``.

    ``length``: one row per line, ``n`` = its length in UTF-16 code units. ``field``: one
    row per comma-separated field (``split_keep_inner``), ``pos`` and ``text``. ``filter``:
    the lines whose first field equals ``sensor`` exactly, ``text`` = the whole line.
    Columns: ``branch, <order>, pos, text, n``.

    All rows come from one generator per line: the line's fields with one slot before
    them (the length row) and one after them (the filter row), so the input is read once
    and every step stays in generated code.
    """
    split = lines.select(order, value, split_keep_inner(F.col(value), ",").alias("_fields"))
    slots = F.concat(F.array(F.lit(None).cast("string")), F.col("_fields"), F.array(F.lit(None).cast("string")))
    exploded = split.select(
        order,
        value,
        F.size("_fields").alias("_k"),
        F.get(F.col("_fields"), 0).alias("_first"),
        F.posexplode(slots).alias("_slot", "_text"),
    )
    slot, k = F.col("_slot"), F.col("_k")
    branch = (
        F.when(slot == 0, F.lit("length"))
        .when(slot <= k, F.lit("field"))
        .when(F.col("_first") == F.lit(sensor), F.lit("filter"))
    )
    rows = exploded.select(
        branch.alias("branch"),
        order,
        F.when((slot >= 1) & (slot <= k), slot - 1).cast("int").alias("pos"),
        F.when(slot == 0, F.lit(None).cast("string"))
        .when(slot <= k, F.col("_text"))
        .otherwise(F.col(value))
        .alias("text"),
        F.when(slot == 0, utf16_length(F.col(value))).alias("n"),
    )
    return rows.where(F.col("branch").isNotNull())
