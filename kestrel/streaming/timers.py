"""Per-sensor timers of a stream, written as they fire.

Every valid reading registers two timers for its sensor: one on the clock of arrivals, one on the clock of
event times. A clock stands at the highest time so far over all sensors, so the reading that moves it past a
timer is the first one whose own time is late enough. It is found for all timers of a clock at once: timers
and readings are put in order of time, latest first, and each timer takes the smallest arrival position so far.
Timers beyond the clock wait for a later batch and stay out of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.operators.scan import BUCKET, Running, running, with_order_buckets
from kestrel.session import rows_per_bucket
from kestrel.streaming.state import StreamState

_TIMER = "kind string, id string, at decimal(20,0)"
_PENDING = f"{_TIMER}, set_by bigint"
_FIRED = f"{_PENDING}, fire_ms bigint, fired_by bigint"
_LOWEST = -(1 << 63)


def _decimal(column: Column) -> Column:
    """Times as decimals, since those of a valid reading may not fit a bigint once they are moved."""
    return column.cast("decimal(20,0)")


class TimerBatches:
    """``foreachBatch`` writer of fired timers below ``folder``; batches must come in arrival order.

    A processing timer fires ``processing_delay_ms`` after its reading's arrival. An event timer fires
    ``event_delay_s`` after its reading's timestamp, on a clock that trails the newest timestamp by
    ``watermark_delay_s``. A timer is unique per sensor, kind and time: registering it again, even after
    it has fired, changes nothing.
    """

    KEY = ("kind", "id", "at")

    def __init__(self, folder: str, processing_delay_ms: int = 1000, event_delay_s: int = 10, watermark_delay_s: int = 2):
        self.state = StreamState(folder)
        self.processing_delay_ms = processing_delay_ms
        self.event_delay_s = event_delay_s
        self.watermark_delay_s = watermark_delay_s

    def _fire_ms(self) -> Column:
        """The time that a timer was set to; ``at`` is the reading's time that lets its clock reach it."""
        event = (F.col("at") - self.watermark_delay_s) * 1000
        return F.when(F.col("kind") == "event_timer", event).otherwise(F.col("at")).try_cast("bigint")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = self.state.open(lines.sparkSession, batch_id)
        pending = batch.table("pending", _PENDING, list(self.KEY))
        rows = valid_readings(parse_lines(lines), keep=["line_id", "arrived_at"])
        arrival, event = F.unix_millis("arrived_at").alias("processing_timer"), F.col("timestamp").alias("event_timer")
        times = batch.keep("times", rows.select("line_id", "id", arrival, event))
        delays = {"processing_timer": self.processing_delay_ms, "event_timer": self.event_delay_s + self.watermark_delay_s}
        spans = times.agg(*[how(kind).alias(f"{how.__name__}_{kind}") for kind in delays for how in (F.min, F.max)]).first()

        tops, fired, waiting, over = dict(batch.facts), [], [], F.lit(False)
        for kind, delay in delays.items():
            low, high = spans[f"min_{kind}"], spans[f"max_{kind}"]
            if low is None:
                continue
            before = int(batch.facts[kind]) if kind in batch.facts else None
            top = high if before is None else max(high, before)
            tops[kind] = str(top)
            set_at = (F.col("at") - delay).cast("bigint").alias("set_at")
            due = _up_to(F.col("set_at"), top - delay)
            registered = times.select("id", F.col(kind).alias("set_at"), F.col("line_id").alias("set_by"))
            held = pending.where(F.col("kind") == kind).select("id", set_at, "set_by")
            # A timer that fired before is known by its time; only the batch's times are read.
            known = batch.written("fired", _FIRED).where((F.col("kind") == kind) & F.col("at").between(_decimal(F.lit(str(low + delay))), _decimal(F.lit(str(high + delay)))))
            timers = registered.unionByName(held).where(due).withColumn("known", F.lit(False))
            timers = timers.unionByName(known.select("id", set_at, "set_by", F.lit(True).alias("known")))
            readings = times.select(F.try_subtract(kind, F.lit(delay)).alias("set_at"), F.col("line_id").alias("reading")).where("set_at IS NOT NULL")
            overdue = F.lit(False) if before is None else _up_to(F.col("set_at"), before - delay)
            fired_by = F.when(overdue, F.col("set_by")).otherwise(F.greatest("set_by", "passed_by"))
            at = _decimal(_decimal(F.col("set_at")) + delay).alias("at")
            fired.append(_passed(timers, readings).select(F.lit(kind).alias("kind"), "id", at, "set_by", fired_by.alias("fired_by")))
            waiting.append(registered.where(~due).select(F.lit(kind).alias("kind"), "id", at, "set_by"))
            over = over | ((F.col("kind") == kind) & (F.col("at") <= _decimal(F.lit(str(top)))))

        none = lines.sparkSession.createDataFrame([], f"{_PENDING}, fired_by bigint")
        fired = fired[0].unionByName(fired[1]) if fired else none
        batch.emit("fired", fired.select(*self.KEY, "set_by", self._fire_ms().alias("fire_ms"), "fired_by"))
        waiting = waiting[0].unionByName(waiting[1]) if waiting else none
        waiting = waiting.groupBy(*self.KEY).agg(F.min("set_by").alias("set_by")).join(pending, list(self.KEY), "left_anti")
        batch.change("pending", waiting, list(self.KEY), gone=pending.where(over))
        batch.commit(**tops)

    def timers(self, spark: SparkSession, at_end: bool = False) -> DataFrame:
        """Timers that fired: ``kind, id, fire_ms, set_by, fired_by``.

        ``fire_ms`` is null where it does not fit a bigint. ``at_end`` adds the timers that only the end of
        input fires, with ``fired_by`` null.
        """
        columns = ["kind", "id", "fire_ms", "set_by", "fired_by"]
        fired = self.state.output(spark, "fired").select(*columns)
        if not at_end:
            return fired
        pending = self.state.latest(spark).table("pending", _PENDING, list(self.KEY))
        pending = pending.select("*", self._fire_ms().alias("fire_ms"), F.lit(None).cast("long").alias("fired_by"))
        return fired.unionByName(pending.select(*columns))


def _up_to(time: Column, limit: int) -> Column:
    """Whether a bigint time is at most ``limit``, which may lie below the bigint range."""
    return time <= F.lit(limit) if limit >= _LOWEST else F.lit(False)


def _passed(timers: DataFrame, readings: DataFrame) -> DataFrame:
    """The timers that are not ``known``, once each, with ``passed_by``: the first reading that lets them fire.

    ``timers`` have ``id, set_at, set_by, known``; each ``reading`` lets those fire that were set at its
    ``set_at`` or before.
    """
    both = timers.withColumn("waits", F.lit(True)).unionByName(readings.withColumn("waits", F.lit(False)), allowMissingColumns=True)
    # Latest first; a reading comes before the timers of its time. The complement turns the order and never overflows.
    placed = both.withColumn("set_at", F.bitwise_not("set_at"))
    line = with_order_buckets(placed, "set_at", max(1, rows_per_bucket(timers.sparkSession) // 4))
    found = running(line, [], ["set_at", "waits"], [Running("passed_by", F.col("reading"), "min")]).where("waits")
    # Copies of a timer have one time and so one bucket, where they already lie together.
    once = found.groupBy(BUCKET, "id", "set_at").agg(F.min("set_by").alias("set_by"), F.min("passed_by").alias("passed_by"), F.max("known").alias("known"))
    return once.where("NOT known").select("id", F.bitwise_not("set_at").alias("set_at"), "set_by", "passed_by")
