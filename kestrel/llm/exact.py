"""Exact deduplication of an incoming batch against an immutable snapshot of the corpus.

The snapshot's text digests lie in shards, each with a static binary fuse filter. Digests of the
incoming batch are first grouped among themselves, then screened by the filter of their shard.
Only those that pass are joined with the snapshot's digests, and for each match the two texts
are compared byte by byte. An incoming group joins a group of the snapshot only if it passes all of this.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import fuse
from kestrel.llm.corpus import durable, whole_text, with_groups
from kestrel.session import ensure_importable

#: Snapshot documents for each filter shard, about.
SHARD_ROWS = 2048


def find_copies(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per document of both frames (``doc_id, text``): which of the equal texts stays.

    Texts are equal when their bytes are; null counts as empty. ``keep_id`` is the largest
    ``doc_id`` that has the text, ``group_size`` the number of rows with it and ``kept`` marks
    the row that stays. Rows that repeat a ``doc_id`` with its text are one document: they count
    in ``group_size`` and get the same ``kept``. If all ids of a text are null, ``keep_id`` is
    null and the rows stay.
    """
    spark = incoming.sparkSession
    ensure_importable(spark)
    known, new = _groups(snapshot), _groups(incoming)
    shards = max(1, -(-snapshot.count() // SHARD_ROWS))
    matches = (
        _screened(new, known, shards)
        .join(new.select("text_sha256", F.col("last_id").alias("new_id")), "text_sha256")
        .join(known.select("text_sha256", F.col("last_id").alias("known_id")), "text_sha256")
    )
    # Only what the filters let pass and the byte check confirmed is one group on both sides.
    same = _same_bytes(matches, incoming, snapshot).where("same").select("text_sha256", F.lit(True).alias("merged"))
    both = (
        new.withColumn("side", F.lit(1)).unionByName(known.withColumn("side", F.lit(0)))
        .join(same, "text_sha256", "left")
        .groupBy("text_sha256", F.when(F.col("merged").isNull(), F.col("side")).alias("only_side"))
        .agg(F.max("last_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    sides = F.when(F.col("only_side").isNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array("only_side"))
    groups = durable(both.select("text_sha256", F.explode(sides).alias("side"), "keep_id", "group_size"))
    rows = _digests(incoming).withColumn("side", F.lit(1)).unionByName(_digests(snapshot).withColumn("side", F.lit(0)))
    found = with_groups(rows, groups, ["text_sha256", "side"], spread_by="doc_id")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _digests(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.sha2(whole_text().cast("binary"), 256).alias("text_sha256"))


def _groups(documents: DataFrame) -> DataFrame:
    """Each digest of a batch once, with its largest ``doc_id`` and the number of rows."""
    return _digests(documents).groupBy("text_sha256").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))


def _keyed(groups: DataFrame, shards: int) -> DataFrame:
    """Digests with the 60-bit key that the filters hold and the shard it falls in."""
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return groups.select("text_sha256", key.alias("key")).withColumn("shard", F.col("key") % shards)


def _screened(new: DataFrame, known: DataFrame, shards: int) -> DataFrame:
    """The digests of ``new`` that the filters over ``known`` let pass."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "keys": [fuse.build(rows["key"].to_numpy())]})

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows[["text_sha256"]].iloc[:0]
        return rows.loc[fuse.contains(filters["keys"].iloc[0], rows["key"].to_numpy()), ["text_sha256"]]

    filters = _keyed(known, shards).groupBy("shard").applyInPandas(build, "shard long, keys binary")
    return (
        _keyed(new, shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(screen, "text_sha256 string")
    )


def _same_bytes(matches: DataFrame, incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``matches`` with ``same``: whether the two texts of a digest have equal bytes."""
    first = incoming.select(F.col("doc_id").alias("new_id"), whole_text().alias("new_text"))
    second = snapshot.select(F.col("doc_id").alias("known_id"), whole_text().alias("known_text"))
    return (
        matches.join(first, "new_id").join(second, "known_id")
        .groupBy("text_sha256").agg(F.max(F.col("new_text") == F.col("known_text")).alias("same"))
    )
