"""Time windows over readings: tumbling, sliding, whole-window functions and statistics.

Windows are half-open, aligned to the epoch, and only emitted when they hold a row.
Aggregates are mergeable (counts, sums, min/max of structs, quantile sketches), so Spark
combines rows map-side before the shuffle and a hot sensor costs one partial row per task
and window. Sliding counts spread rows by sensor and time instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ensure_importable


def _slot(ts: str, size: int) -> F.Column:
    """The number of the ``size``-second window that holds a time, counted from the epoch."""
    number = F.call_function("div", F.col(ts), F.lit(size).cast("long"))
    return number - F.when((F.col(ts) < 0) & (F.pmod(ts, F.lit(size)) != 0), F.lit(1)).otherwise(F.lit(0))


def _bound(slot: F.Column | str, size: int) -> F.Column:
    """Where a slot starts in epoch seconds; null if that does not fit a bigint."""
    return F.try_multiply(slot, F.lit(size).cast("long"))


def tumbling_count(rows: DataFrame, clock: str = "arrived_at", size: str = "15 seconds", key: str = "id") -> DataFrame:
    """Rows per key per tumbling window of a timestamp column: ``id, window_start, window_end, count``."""
    return (
        rows.groupBy(key, F.window(clock, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def tumbling_sum(
    rows: DataFrame, clock: str = "arrived_at", size: str = "15 seconds", key: str = "id", order: str = "line_id"
) -> DataFrame:
    """Sum of temperature per key and window; ``timestamp`` of the window's first arrival."""
    return (
        rows.groupBy(key, F.window(clock, size).alias("w"))
        .agg(
            F.min_by("timestamp", order).alias("timestamp"),
            F.sum("temperature").alias("temperature"),
        )
        .select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "timestamp",
            "temperature",
        )
    )


def apply_window_function(
    rows: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    output_schema: str,
    columns: list[str],
    clock: str = "arrived_at",
    size: str = "15 seconds",
    key: str = "id",
    order: str = "line_id",
) -> DataFrame:
    """Whole-window functions, applied to many windows at once.

    ``fn`` receives a pandas frame with one row per complete window: ``key``, ``start_ms``,
    ``end_ms`` and, per name in ``columns``, the list of that column's values over the window's
    rows. The lists of a window are equally long and follow ``order``; a null keeps its place (as
    NaN among numbers). ``fn`` returns the output rows of all those windows. A window holds only
    the rows of one key within its time span; name only the columns that ``fn`` uses.
    """
    row = F.struct(F.col(order).alias("_order"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)])
    gathered = (
        rows.groupBy(key, F.window(clock, size).alias("w"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(
            F.col(key).alias("key"),
            F.unix_millis(F.col("w.start")).alias("start_ms"),
            F.unix_millis(F.col("w.end")).alias("end_ms"),
            *[F.col(f"rows._{i}").alias(c) for i, c in enumerate(columns)],
        )
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    ensure_importable(rows.sparkSession)
    return gathered.mapInPandas(run, output_schema)


def count_rows_per_window(windows: pd.DataFrame) -> pd.DataFrame:
    """The example window function over a batch of windows: ``id, window_end_ms, count``."""
    return pd.DataFrame(
        {
            "id": windows["key"],
            "window_end_ms": windows["end_ms"].astype("int64"),
            "count": windows["line_id"].map(len).astype("int32"),
        }
    )


#: Readings that one task of ``sliding_count`` gets on average.
SLIDING_ROWS_PER_TASK = 250_000


def sliding_count(
    rows: DataFrame, size: int = 15, slide: int = 5, ts: str = "timestamp", key: str = "id"
) -> DataFrame:
    """Rows per key in windows ``[s, s + size)`` for every ``s`` divisible by ``slide`` (seconds).

    Each key's time is cut into blocks of many windows, and a row is sent to the block of its
    windows; the few whose windows reach into the block before are sent there too. A block's
    windows are then counted where it lies. The number of tasks follows the number of rows, so
    the memory of one does not grow with the input, and a busy key is spread over many.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    length = size // slide
    per_block = F.lit(32 * length).cast("long")
    block_of = lambda slot: F.floor(slot / per_block.cast("decimal(10,0)")).cast("long")
    last = F.col("last")
    tasks = max(1, math.ceil(rows.count() / SLIDING_ROWS_PER_TASK))
    slots = rows.select(key, _slot(ts, slide).alias("last"))
    blocks = F.sequence(block_of(last - (length - 1)), block_of(last))
    held = slots.select(key, "last", F.explode(blocks).alias("block")).repartition(tasks, key, "block")
    start = F.col("block") * per_block
    firsts = F.sequence(F.greatest(last - (length - 1), start), F.least(last, start + (per_block - 1)))
    return (
        held.select(key, "block", F.explode(firsts).alias("first"))
        .groupBy(key, "block", "first")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, _bound("first", slide).alias("window_start"), _bound(F.col("first") + length, slide).alias("window_end"), "count")
    )


def coldest_per_window(
    rows: DataFrame, size: int = 15, order: str = "seq", ts: str = "timestamp", key: str = "id"
) -> DataFrame:
    """The whole coldest reading per key and ``size``-second event-time window.

    Lowest temperature first, NaN above every number, then lowest ``order``, then earliest
    timestamp. Columns: ``id, window_start, window_end, <order>, timestamp, temperature``.
    """
    coldest = F.min(F.struct(F.col("temperature").alias("t"), F.col(order).alias("o"), F.col(ts).alias("ts")))
    return (
        rows.groupBy(key, _slot(ts, size).alias("slot"))
        .agg(coldest.alias("c"))
        .select(
            key,
            _bound("slot", size).alias("window_start"),
            _bound(F.col("slot") + 1, size).alias("window_end"),
            F.col("c.o").alias(order),
            F.col("c.ts").alias("timestamp"),
            F.col("c.t").alias("temperature"),
        )
    )


def daily_stats(rows: DataFrame, ts: str = "timestamp", key: str = "id") -> DataFrame:
    """Per key and UTC day: readings, NaN readings, and min/max/mean over non-NaN temperatures."""
    days = roll_up(partial_stats(rows, 86400, ts, key), 86400, key)
    return days.select(key, F.date_from_unix_date((F.col("slot")).try_cast("int")).alias("day"), *STATISTICS)


#: What ``roll_up`` gives for each key and window.
STATISTICS = ["readings", "nan_readings", "min_temperature", "max_temperature", "avg_temperature"]


def partial_stats(rows: DataFrame, size: int = 15, ts: str = "timestamp", key: str = "id") -> DataFrame:
    """Mergeable statistics per key and ``size``-second window, for ``roll_up``.

    Columns: ``<key>, start`` (the window's number times ``size``, as a decimal), ``readings, numbers``
    (those that are not NaN), ``min_temperature, max_temperature, sum_temperature``.
    """
    t = F.col("temperature")
    number = F.when(~F.isnan(t), t)
    partial = rows.groupBy(key, _slot(ts, size).alias("slot")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(number).alias("numbers"), F.min(number).alias("min_temperature"),
        F.max(number).alias("max_temperature"), F.sum(number).alias("sum_temperature"),
    )
    return partial.withColumn("start", (F.col("slot").cast("decimal(20,0)") * size).cast("decimal(20,0)")).drop("slot")


def roll_up(partials: DataFrame, size: int = 3600, key: str = "id") -> DataFrame:
    """Statistics per key and ``size``-second window, merged from shorter windows that divide it.

    Columns: ``<key>, slot`` (the window's number from the epoch) and ``STATISTICS``. Every reading has the
    same weight in the mean, and NaN counts only in ``readings`` and ``nan_readings``.
    """
    slot = F.floor(F.col("start") / F.lit(size).cast("decimal(10,0)")).cast("long")
    return partials.groupBy(key, slot.alias("slot")).agg(
        F.sum("readings").alias("readings"),
        (F.sum("readings") - F.sum("numbers")).alias("nan_readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.try_divide(F.sum("sum_temperature"), F.sum("numbers")).alias("avg_temperature"),
    )


def window_quantiles(
    rows: DataFrame, size: int = 3600, ts: str = "timestamp", key: str = "id", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of temperature per key and window.

    NaN readings are left out. The sketch keeps the rank error within ``n / accuracy``;
    the default of 10,000 keeps it inside 1% of ``n`` with a wide margin, and windows of up
    to ``accuracy`` readings are exact. Columns: ``id, window_start, readings, p50, p95``.
    """
    return (
        rows.where(~F.isnan("temperature"))
        .groupBy(key, _slot(ts, size).alias("slot"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("q"),
        )
        .select(key, _bound("slot", size).alias("window_start"), "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )
