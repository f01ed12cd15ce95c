"""The coldest-reading window job with allowed lateness, as a restartable stream.

Each micro-batch runs in ``foreachBatch`` with the batch form's rules (see
``kestrel.operators.lateness``) and two pieces of state carried from earlier batches:

* ``top``: the highest event time (s) seen so far, which the watermark trails;
* ``windows``: the windows per sensor and window start that readings can still join: the coldest on-time
  reading, the coldest on-time or re-firing reading, and whether the window fired.

The watermark is the same for all sensors, so it passes a window's end at one reading, whatever the sensor. Those
readings are found per window start, which is a small table, and every reading's class follows from its
position. A window fires (its on-time result is written) once the watermark after a batch reaches its end; it is
dropped from the state once no reading can join it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.lateness import LATE, ON_TIME, REFIRE
from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.operators.scan import Running, running, with_order_buckets
from kestrel.streaming.state import StreamState

SHOWN = "struct<t:double,o:bigint,ts:bigint>"
WINDOW_KEY = ["id", "window_start"]
WINDOWS = f"id string, window_start decimal(20,0), best_on_time {SHOWN}, best_all {SHOWN}, fired boolean"
OUTPUT_COLUMNS = ["tag", "id", "window_start", "trigger", "line_id", "timestamp", "temperature"]


def _shown() -> Column:
    return F.struct(
        F.col("temperature").alias("t"), F.col("line_id").alias("o"), F.col("timestamp").alias("ts")
    )


def _rows(frame: DataFrame, tag: Column, trigger: Column, best: str) -> DataFrame:
    return frame.select(
        tag.alias("tag"),
        "id",
        F.col("window_start").try_cast("bigint").alias("window_start"),
        trigger.cast("bigint").alias("trigger"),
        F.col(f"{best}.o").alias("line_id"),
        F.col(f"{best}.ts").alias("timestamp"),
        F.col(f"{best}.t").alias("temperature"),
    )


class LatenessWindowBatches:
    """``foreachBatch`` writer of the lateness window job below ``folder``; batches must come in arrival order."""

    def __init__(self, folder: str, size_s: int = 15, delay_ms: int = 2000, lateness_ms: int = 60_000):
        self.state = StreamState(folder)
        self.size_s = size_s
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms

    def _number(self, before_s: int = 0) -> Column:
        """The number of the window, counted from the epoch, that holds ``before_s`` seconds before a reading's time."""
        rest = F.pmod("timestamp", F.lit(self.size_s))
        whole = F.expr(f"timestamp div {self.size_s}") - F.when(F.col("timestamp") % self.size_s < 0, 1).otherwise(0)
        return (whole + F.floor((rest - before_s) / self.size_s)).cast("bigint")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = self.state.open(lines.sparkSession, batch_id)
        top, windows = batch.facts.get("top"), batch.table("windows", WINDOWS, WINDOW_KEY)
        rows = batch.keep("readings", valid_readings(parse_lines(lines), keep=["line_id"]))
        batch_top = rows.agg(F.max("timestamp")).first()[0]
        new_top = max((v for v in (top, batch_top) if v is not None), default=None)

        # A reading ends all windows up to a number, and closes those up to a lower one to re-firing readings.
        ends_after = self.size_s - (1 - self.delay_ms) // 1000
        closes_after = self.size_s - (1 - self.delay_ms - self.lateness_ms) // 1000
        passed = lambda time, after: F.lit(False) if time is None else F.col("n") <= F.lit((time - after) // self.size_s)
        none = F.lit(None).cast("bigint")
        marks = F.array(*[
            F.struct(number.alias("n"), ended.alias("ended_by"), closed.alias("closed_by"))
            for number, ended, closed in (
                (self._number(), none, none), (self._number(ends_after), F.col("line_id"), none), (self._number(closes_after), none, F.col("line_id"))
            )
        ])
        ends = batch.keep("marks", rows.select(F.inline(marks)).groupBy("n").agg(F.min("ended_by").alias("ended_by"), F.min("closed_by").alias("closed_by")))
        latest_first = with_order_buckets(ends.withColumn("back", F.bitwise_not("n")), "back")
        first = [Running(f"first_{name}", F.col(name), "min") for name in ("ended_by", "closed_by")]
        ends = batch.keep("ends", running(latest_first, [], "back", first).select("n", "first_ended_by", "first_closed_by"))

        earlier = lambda mark: F.coalesce(F.col(mark) < F.col("line_id"), F.lit(False))
        reading_class = (
            F.when(passed(top, closes_after) | earlier("first_closed_by"), F.lit(LATE))
            .when(passed(top, ends_after) | earlier("first_ended_by"), F.lit(REFIRE))
            .otherwise(F.lit(ON_TIME))
        )
        readings = rows.withColumn("n", self._number()).join(ends, "n")
        readings = readings.select("n", "id", "line_id", reading_class.alias("class"), _shown().alias("shown"))

        # A window's earlier readings count as one before all others. Its on-time readings come before the re-firing ones,
        # so the coldest up to the last of them is the window's on-time result.
        number = F.expr(f"window_start div {self.size_s}").alias("n")
        carried = windows.select(number, "id", none.alias("line_id"), F.when(F.col("fired"), F.lit(None)).otherwise(F.lit(ON_TIME)).alias("class"), F.col("best_all").alias("shown"))
        in_order = Window.partitionBy("n", "id").orderBy("line_id")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_late = F.col("class").eqNullSafe(LATE)
        scored = readings.unionByName(carried).select(
            "*", F.min(F.when(~is_late, F.col("shown"))).over(so_far).alias("so_far"), F.lead("class").over(in_order).alias("next")
        )
        result = (F.col("class") == ON_TIME) & ~F.col("next").eqNullSafe(ON_TIME) & passed(new_top, ends_after)
        written = scored.where(result | F.col("class").isin(REFIRE, LATE)).select(
            "id",
            "class",
            (F.col("n").cast("decimal(20,0)") * self.size_s).alias("window_start"),
            F.when(F.col("class") != ON_TIME, F.col("line_id")).alias("trigger"),
            F.when(is_late, F.col("shown")).otherwise(F.col("so_far")).alias("best"),
        )
        tag = F.when(is_late, F.lit("late")).otherwise(F.lit("minTemp"))
        batch.emit("windows", _rows(written, tag, F.col("trigger"), "best"))

        # Only windows that readings can still join are kept, and none of their readings was late.
        expired = passed(new_top, closes_after)
        joined = rows.withColumn("n", self._number()).select("n", "id", _shown().alias("shown")).unionByName(carried.select("n", "id", "shown"))
        joined = joined.where(~expired).groupBy("n", "id").agg(F.min("shown").alias("best_all"))
        fired = passed(new_top, ends_after)
        start = (F.col("n").cast("decimal(20,0)") * self.size_s).cast("decimal(20,0)").alias("window_start")
        kept = joined.select("id", start, F.when(~fired, F.col("best_all")).alias("best_on_time"), "best_all", fired.alias("fired"))
        batch.change("windows", kept, WINDOW_KEY, gone=windows.withColumn("n", number).where(expired))
        batch.commit(top=new_top)

    def results(self, spark: SparkSession, at_end: bool = False) -> DataFrame:
        """All rows written so far, in the batch job's columns.

        ``at_end`` adds the on-time results of the windows that are still open.
        """
        written = self.state.output(spark, "windows").select(*OUTPUT_COLUMNS)
        if not at_end:
            return written
        windows = self.state.latest(spark).table("windows", WINDOWS, WINDOW_KEY)
        pending = windows.where(~F.col("fired") & F.col("best_on_time").isNotNull())
        return written.unionByName(_rows(pending, F.lit("minTemp"), F.lit(None), "best_on_time"))
