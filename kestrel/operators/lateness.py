"""Event-time watermarks, lateness classes and windows with allowed lateness.

The watermark seen by a reading is the highest event time among all earlier readings, of
any key, less a delay. It is a prefix maximum over the whole input in arrival order,
computed with the bucketed scan (``kestrel.operators.scan``) so that no single task holds
all rows. It is advanced after every reading, as a bounded-out-of-orderness watermark is
on slow input.

Classes, for a reading whose window ends at ``end`` (ms) and watermark ``wm``:

* ``on_time``: no earlier reading, or ``wm < end - 1``; it joins the window, which fires
  once when the watermark passes the window;
* ``refire``: ``wm < end - 1 + lateness``; it joins the already fired window, which emits
  again at once;
* ``late``: otherwise; it goes to the late output and is left out of the window.

Spark's ``withWatermark`` drops or admits rows per micro-batch and has no late output, so
these classes are computed from the data instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import Running, running

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def with_watermark_column(
    rows: DataFrame, order: str, delay_ms: int = 2000, ts: str = "timestamp", name: str = "watermark_ms"
) -> DataFrame:
    """Add ``event_time_ms`` (``ts`` seconds * 1000) and the watermark before each row.

    Either is null where milliseconds do not fit a bigint.
    """
    out = _with_newest_before(rows, order, ts)
    watermark = F.try_subtract(F.try_multiply("_newest_before", F.lit(1000)), F.lit(delay_ms))
    with_time = out.withColumn("event_time_ms", F.try_multiply(ts, F.lit(1000)))
    return with_time.withColumn(name, watermark).drop("_newest_before")


def _with_newest_before(rows: DataFrame, order: str, ts: str) -> DataFrame:
    """Add ``_newest_before``: the highest ``ts`` (s) of all earlier rows."""
    return running(rows, [], order, [Running("_newest_before", F.col(ts), "max")], exclusive=True)


def ascending_violations(rows: DataFrame, order: str = "seq", ts: str = "timestamp") -> DataFrame:
    """Readings whose timestamp is below the highest timestamp of all earlier readings.

    For input promised in ascending time order, where the watermark is the highest
    timestamp so far (ms) minus 1. Equal timestamps are not violations. Columns:
    ``<order>, id, timestamp, max_before``.
    """
    out = running(rows, [], order, [Running("max_before", F.col(ts), "max")], exclusive=True)
    return out.where(F.col(ts) < F.col("max_before")).select(order, "id", ts, "max_before")


def classify_lateness(
    rows: DataFrame,
    order: str,
    size_s: int = 15,
    delay_ms: int = 2000,
    lateness_ms: int = 60_000,
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``window_start`` (s), ``event_time_ms``, ``watermark_ms`` and ``class`` to every reading.

    Times are compared as decimals, so any bigint timestamp has a class; a column is null where its
    own value does not fit a bigint.
    """
    marked = _with_newest_before(rows, order, ts)
    seconds = F.col(ts).cast("decimal(20,0)") - F.pmod(F.col(ts), F.lit(size_s))
    last_ms = (seconds + F.lit(size_s)) * F.lit(1000) - F.lit(1)
    wm = F.col("_newest_before").cast("decimal(20,0)") * F.lit(1000) - F.lit(delay_ms)
    cls = (
        F.when(wm.isNull() | (wm < last_ms), F.lit(ON_TIME))
        .when(wm < last_ms + F.lit(lateness_ms), F.lit(REFIRE))
        .otherwise(F.lit(LATE))
    )
    return marked.select(
        *rows.columns,
        F.try_multiply(ts, F.lit(1000)).alias("event_time_ms"),
        wm.try_cast("bigint").alias("watermark_ms"),
        seconds.try_cast("bigint").alias("window_start"),
        cls.alias("class"),
    )


def coldest_with_lateness(classified: DataFrame, order: str = "line_id", key: str = "id") -> DataFrame:
    """Window results and late rows of the coldest-reading window job.

    ``minTemp`` rows: per key and window holding on-time readings, one row (``trigger``
    null) with the coldest of them; per re-firing reading, one row (``trigger`` = its
    order value) with the coldest of the window's on-time and re-firing readings up to it.
    ``late`` rows: each late reading itself. Coldest means lowest temperature, NaN above
    numbers, ties to the earlier reading. Columns: ``tag, id, window_start, trigger,
    <order>, timestamp, temperature``.

    One window pass per key and event-time window computes all three kinds of rows, so
    the classified input is read once; a window group holds one key's readings of one
    window span.
    """
    shown = F.struct(F.col("temperature").alias("t"), F.col(order).alias("o"), F.col("timestamp").alias("ts"))
    cls = F.col("class")
    # The window pass needs rows clustered by (key, window). Asking for that exchange
    # explicitly keeps the pass parallel even when the classified input arrives as a
    # single partition (a small input's watermark scan); otherwise it is the same
    # exchange the window would add.
    classified = classified.repartition(key, "window_start")
    group = Window.partitionBy(key, "window_start")
    so_far = group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = classified.select(
        key,
        "window_start",
        order,
        "class",
        shown.alias("own"),
        F.min(F.when(cls == ON_TIME, shown)).over(group).alias("fired"),
        F.min(F.when(cls == ON_TIME, F.col(order))).over(group).alias("first_on_time"),
        F.min(F.when(cls != LATE, shown)).over(so_far).alias("best_so_far"),
    )

    def out(tag: str, trigger, best: str):
        return F.struct(
            F.lit(tag).alias("tag"),
            trigger.cast("bigint").alias("trigger"),
            F.col(best).alias("best"),
        )

    emitted = F.concat(
        F.when(F.col(order) == F.col("first_on_time"), F.array(out("minTemp", F.lit(None), "fired"))).otherwise(
            F.array()
        ),
        F.when(cls == REFIRE, F.array(out("minTemp", F.col(order), "best_so_far")))
        .when(cls == LATE, F.array(out("late", F.col(order), "own")))
        .otherwise(F.array()),
    )
    return scored.select(key, "window_start", F.explode(emitted).alias("e")).select(
        "e.tag",
        key,
        "window_start",
        "e.trigger",
        F.col("e.best.o").alias(order),
        F.col("e.best.ts").alias("timestamp"),
        F.col("e.best.t").alias("temperature"),
    )


def late_corrections(classified: DataFrame, order: str = "line_id", key: str = "id") -> DataFrame:
    """What late readings change in the results of ``coldest_with_lateness``: one row per window that has any.

    ``written_<order>`` and ``written_temperature`` are the window's last result, null if it has none;
    ``<order>, timestamp, temperature`` are the coldest of all its readings. ``changed`` tells whether they differ.
    Everything is combined before the shuffle, so a hot key's windows cost one row per task.
    """
    shown = F.struct(F.col("temperature").alias("t"), F.col(order).alias("o"), F.col("timestamp").alias("ts"))
    late = F.col("class") == LATE
    windows = classified.groupBy(key, "window_start").agg(
        F.count_if(late).alias("late_readings"), F.min(F.when(~late, shown)).alias("written"), F.min(shown).alias("best")
    )
    return windows.where("late_readings > 0").select(
        key,
        "window_start",
        "late_readings",
        F.col("written.o").alias(f"written_{order}"),
        F.col("written.t").alias("written_temperature"),
        F.col("best.o").alias(order),
        F.col("best.ts").alias("timestamp"),
        F.col("best.t").alias("temperature"),
        (~F.col("best.o").eqNullSafe(F.col("written.o"))).alias("changed"),
    )


def corrected(results: DataFrame, corrections: DataFrame, order: str = "line_id", key: str = "id") -> DataFrame:
    """The last result of every window with the corrections applied: ``<key>, window_start, <order>, timestamp, temperature``.

    ``results`` are rows of ``coldest_with_lateness`` or of this function, so a rerun changes nothing more.
    """
    reading = [order, "timestamp", "temperature"]
    # A window's later results, corrections included, are as cold as the ones before or colder.
    if "tag" in results.columns:
        results = results.where("tag = 'minTemp'")
    columns = [key, "window_start", F.struct("temperature", *reading[:2]).alias("cold")]
    both = results.select(*columns).unionByName(corrections.select(*columns))
    coldest = both.groupBy(key, "window_start").agg(F.min("cold").alias("cold"))
    return coldest.select(key, "window_start", *[F.col(f"cold.{c}").alias(c) for c in reading])


def late_rate(classified: DataFrame, by: str = "source") -> DataFrame:
    """Per ``by`` value: ``readings``, ``late`` and ``late_share`` (late / readings)."""
    return (
        classified.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("class") == LATE, F.lit(1))).alias("late"),
        )
        .withColumn("late_share", F.col("late").cast("double") / F.col("readings").cast("double"))
    )
