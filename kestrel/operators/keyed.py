"""Per-reading results of keyed state, in arrival order.

Each operator takes readings with a key column (``id``), an order column (an arrival
position such as ``line_id`` or ``seq``) and ``timestamp``/``temperature``, and emits one row
per reading, as a keyed stateful function does when it runs after every record. The
running values come from ``kestrel.operators.scan``, so a hot sensor is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Running, running, sliding_frame


def rolling_max_reading(rows: DataFrame, key: str = "id", order: str = "line_id") -> DataFrame:
    """For every reading, the whole reading of its key with the highest temperature so far.

    NaN ranks above every number; on equal temperatures the earlier reading wins.
    Columns: ``<order>, <key>, max_<order>, timestamp, temperature`` (the winner's).
    """
    # ``~order`` (that is ``-order - 1``) falls as ``order`` grows and cannot overflow, so the
    # maximum prefers the earlier of two equal temperatures.
    best = F.struct(
        F.col("temperature").alias("t"),
        F.bitwise_not(F.col(order)).alias("earlier"),
        F.col(order).alias("o"),
        F.col("timestamp").alias("ts"),
    )
    out = running(rows, [key], order, [Running("_best", best, "max")])
    return out.select(
        order,
        key,
        F.col("_best.o").alias(f"max_{order}"),
        F.col("_best.ts").alias("timestamp"),
        F.col("_best.t").alias("temperature"),
    )


def rolling_reduce_reading(rows: DataFrame, key: str = "id", order: str = "line_id") -> DataFrame:
    """For every reading, its own timestamp and the highest temperature of its key so far.

    Once a key has had a NaN reading its maximum stays NaN.
    """
    out = running(rows, [key], order, [Running("_max", F.col("temperature"), "max")])
    return out.select(order, key, "timestamp", F.col("_max").alias("temperature"))


def keyed_count(rows: DataFrame, key: str = "id", order: str = "line_id") -> DataFrame:
    """For every reading, the number of readings of its key so far (``count``)."""
    out = running(rows, [key], order, [Running("count", F.lit(1).cast("bigint"), "sum")])
    return out.select(order, key, "count")


def keyed_reducing_sum(rows: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """For every reading, its timestamp and the running sum of its key's temperatures."""
    out = running(rows, [key], order, [Running("temperature_sum", F.col("temperature"), "sum")])
    return out.select(order, key, "timestamp", "temperature_sum")


def _ranked(rows: DataFrame, key: str, order: str) -> DataFrame:
    return running(rows, [key], order, [Running("_rank", F.lit(1).cast("bigint"), "sum")])


def keyed_list_history(rows: DataFrame, key: str = "id", order: str = "seq", max_items: int = 10) -> DataFrame:
    """For every reading, the temperatures of its key's last ``max_items`` earlier readings.

    Oldest first, the current reading left out; the first reading of a key has an empty
    list. Columns: ``<order>, <key>, history``.
    """
    ranked = _ranked(rows, key, order)
    framed = sliding_frame(
        ranked, [key], "_rank", max_items, {"history": F.collect_list("temperature")}, include_current=False
    )
    return framed.select(order, key, "history")


def keyed_map_latest(rows: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Per key, the final map state: entry ``key -> temperature`` of the key's last arrival."""
    return rows.groupBy(key).agg(
        F.create_map(F.col(key), F.max_by("temperature", order)).alias("latest")
    )


def count_window_avg(
    rows: DataFrame, key: str = "id", order: str = "line_id", size: int = 10, slide: int = 2
) -> DataFrame:
    """At every ``slide``-th reading of a key, the mean temperature of its last ``size`` readings.

    Partial windows fire too: ``readings`` is ``min(size, readings so far)``. NaN in the
    window gives NaN. Columns: ``<order>, <key>, readings, avg_temperature``.
    """
    ranked = _ranked(rows, key, order)
    framed = sliding_frame(
        ranked,
        [key],
        "_rank",
        size - 1,
        {"readings": F.count(F.lit(1)), "avg_temperature": F.avg("temperature")},
    )
    # The window fires at every ``slide``-th reading of its key.
    return framed.where(F.col("_rank") % slide == 0).select(
        order, key, F.col("readings").cast("int").alias("readings"), "avg_temperature"
    )
