"""Routing readings by temperature: labels, selections, merges and side outputs.

Everything here is a projection or a filter over one input, so a single scan feeds all
outputs when they are written together (``route`` column plus a partitioned write).
Comparisons treat NaN as not above any threshold, as the JVM does; Spark alone would
order NaN above every number, so each comparison carries an ``isnan`` guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_TEMP_WARNING = "high temp warning"
NORMAL = "normal"


def above(temperature: Column, threshold: float) -> Column:
    """``temperature > threshold``, false for NaN."""
    return ~F.isnan(temperature) & (temperature > F.lit(threshold))


def split_labels(rows: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Add ``labels``: ``["high"]`` above the threshold, else ``["low"]``."""
    return rows.withColumn(
        "labels",
        F.when(above(F.col("temperature"), threshold), F.array(F.lit("high"))).otherwise(F.array(F.lit("low"))),
    )


def select_labels(labelled: DataFrame, *names: str) -> DataFrame:
    """The rows carrying any of ``names`` (``select("high")``, ``select("high", "low")``)."""
    wanted = F.array(*[F.lit(n) for n in names])
    return labelled.where(F.arrays_overlap(F.col("labels"), wanted)).drop("labels")


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union of same-typed frames (nothing merged or removed)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warning_stream(high: DataFrame, low: DataFrame, order: str = "line_id") -> DataFrame:
    """Merge the high and low selections into ``<order>, id, temperature, status``.

    High rows get ``high temp warning``, low rows ``normal``; one projection per side and a
    union, with no join.
    """
    return high.select(order, "id", "temperature", F.lit(HIGH_TEMP_WARNING).alias("status")).unionByName(
        low.select(order, "id", "temperature", F.lit(NORMAL).alias("status"))
    )


def status_column(rows: DataFrame, threshold: float = 30.0) -> DataFrame:
    """The merged warning stream computed in one projection (same rows as ``warning_stream``)."""
    return rows.withColumn(
        "status",
        F.when(above(F.col("temperature"), threshold), F.lit(HIGH_TEMP_WARNING)).otherwise(F.lit(NORMAL)),
    )


def route_by_temperature(
    rows: DataFrame, threshold: float = 30.0, high: str = "high-temp", low: str = "low-temp"
) -> DataFrame:
    """Add ``route``: ``high`` above the threshold (the main output), else ``low`` (side output)."""
    return rows.withColumn(
        "route", F.when(above(F.col("temperature"), threshold), F.lit(high)).otherwise(F.lit(low))
    )
