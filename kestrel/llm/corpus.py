"""What the corpus operators share: the documents table, whole texts and durable cuts of lineage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import shared_folder
from kestrel.session import stored as durable

__all__ = ["documents", "durable", "in_slices", "shared_folder", "whole_text", "with_groups"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``documents`` table with all its columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


#: A group with more than this share of all rows is common; there are fewer such groups than this.
COMMON = 1000


def with_groups(rows: DataFrame, groups: DataFrame, key: list[str], spread_by: str) -> DataFrame:
    """The rows with the columns of their group; ``groups`` has one row per ``key``, with its ``group_size``.

    The rows of a common group meet it where they are, since so few groups can be common, and are then spread
    by the column ``spread_by``. Only the others are brought to their group.
    """
    values = [c for c in groups.columns if c not in key]
    is_common = F.col("group_size") > rows.count() // COMMON
    common = groups.where(is_common).select(*key, *[F.col(c).alias(f"_{c}") for c in values], F.lit(True).alias("_common"))
    marked = rows.join(F.broadcast(common), key, "left").withColumn("_spread", F.when(F.col("_common"), F.xxhash64(spread_by)))
    marked = marked.withColumn("_spread", F.coalesce("_spread", F.lit(0)))
    found = marked.join(groups.where(~is_common).withColumn("_spread", F.lit(0).cast("long")), [*key, "_spread"], "left")
    return found.select(*rows.columns, *[F.when(F.col("_common"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in values])


def in_slices(batches: Iterable[pa.RecordBatch], text: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose column ``text`` holds about ``size`` bytes, one row at least.

    A batch has a fixed number of rows, so long texts would otherwise need much memory at once.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
