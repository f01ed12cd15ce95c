"""Redistribution of rows over tasks: random or by key.

Rows are never changed; only their placement is. ``task`` (``spark_partition_id``) can be
attached to check the placement laws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_random(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin rows over ``partitions`` tasks regardless of content."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n)


def by_key(rows: DataFrame, key: str = "id", partitions: int | None = None) -> DataFrame:
    """Hash rows by ``key`` so every row of one key lands in the same task."""
    if partitions:
        return rows.repartition(partitions, key)
    return rows.repartition(key)


def with_task(rows: DataFrame, name: str = "task") -> DataFrame:
    """Attach the id of the task holding each row."""
    return rows.withColumn(name, F.spark_partition_id())
