"""Every reading with its sensor's state so far, as a restartable stream.

The running values of a batch start from those that each sensor carried out of the batch before, and are
spread over tasks by arrival buckets, so a sensor that sends a third of all readings is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.operators.scan import BUCKET, Running, running, sliding_frame, with_order_buckets
from kestrel.streaming.state import StreamState

#: Readings that the mean and the history cover, and after how many the mean is given.
RECENT, EVERY = 10, 2
_TOTALS = "id string, readings bigint, temperature_sum double, hottest struct<t: double, earlier: bigint, o: bigint, ts: bigint>, latest double"


class SensorStateBatches:
    """``foreachBatch`` writer of sensor states below ``folder``; batches must come in arrival order.

    Each valid reading gives one row: ``line_id, id, timestamp, temperature`` and, over its sensor's
    readings up to it, ``readings`` (their number), ``previous_temperature``, ``temperature_sum``,
    ``max_line_id, max_timestamp, max_temperature`` (the hottest, NaN above numbers, the earlier of equal
    ones), ``recent_avg`` (the mean of the last ten, at every second reading) and ``history`` (the last ten
    temperatures before it, oldest first).
    """

    def __init__(self, folder: str, rows_per_bucket: int | None = None):
        self.state = StreamState(folder)
        self.rows_per_bucket = rows_per_bucket

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if self.state.has(lines.sparkSession, batch_id):
            return  # the stream stopped after the commit and before its own checkpoint, and gives the batch again
        batch = self.state.open(lines.sparkSession, batch_id)
        totals = batch.table("totals", _TOTALS, ["id"])
        recent = batch.table("recent", "id string, slot bigint, readings bigint, temperature double", ["id", "slot"])
        lines = with_order_buckets(lines, "line_id", self.rows_per_bucket)
        rows = valid_readings(parse_lines(lines), keep=["line_id", BUCKET])
        t = F.col("temperature")
        hottest = F.struct(t.alias("t"), F.bitwise_not("line_id").alias("earlier"), F.col("line_id").alias("o"), F.col("timestamp").alias("ts"))
        so_far = running(
            rows, ["id"], "line_id",
            [Running("readings", F.lit(1).cast("long"), "sum"), Running("temperature_sum", t, "sum"), Running("hottest", hottest, "max")],
            carried=totals, read_once=True,
        )
        framed = sliding_frame(
            so_far, ["id"], "readings", RECENT, {"history": F.collect_list("temperature")}, include_current=False,
            block_rows=self.rows_per_bucket, carried=recent.drop("slot"),
        )
        before = F.slice("history", F.greatest(F.size("history") - (RECENT - 2), F.lit(1)), RECENT - 1)
        mean = F.aggregate(before, t, lambda total, x: total + x) / (F.size(before) + 1)
        written = batch.emit(
            "states",
            framed.select(
                "line_id", "id", "timestamp", "temperature", "readings",
                F.try_element_at("history", F.lit(-1)).alias("previous_temperature"), "temperature_sum",
                F.col("hottest.o").alias("max_line_id"), F.col("hottest.ts").alias("max_timestamp"), F.col("hottest.t").alias("max_temperature"),
                F.when(F.col("readings") % EVERY == 0, mean).alias("recent_avg"), "history",
            ),
        )
        # Both tables come from each sensor's last readings, which are found in one pass.
        shown = ["temperature", "temperature_sum", "max_line_id", "max_timestamp", "max_temperature"]
        last = batch.keep(
            "last",
            written.groupBy("id", (F.col("readings") % RECENT).alias("slot")).agg(
                *[F.max_by(c, "readings").alias(c) for c in shown], F.max("readings").alias("readings")
            ),
        )
        hottest = F.struct(
            F.col("max_temperature").alias("t"), F.bitwise_not("max_line_id").alias("earlier"), F.col("max_line_id").alias("o"),
            F.col("max_timestamp").alias("ts"),
        )
        newest = F.max_by(F.struct("readings", "temperature_sum", hottest.alias("hottest"), t.alias("latest")), "readings")
        batch.change("totals", last.groupBy("id").agg(newest.alias("s")).select("id", "s.*"), ["id"])
        batch.change("recent", last.select("id", "slot", "readings", "temperature"), ["id", "slot"])
        batch.commit()

    def states(self, spark: SparkSession) -> DataFrame:
        """All rows written so far."""
        return self.state.output(spark, "states").drop("batch")

    def latest(self, spark: SparkSession) -> DataFrame:
        """Per sensor, the map from its id to its latest temperature: ``id, latest``."""
        totals = self.state.latest(spark).table("totals", _TOTALS, ["id"])
        return totals.select("id", F.create_map("id", "latest").alias("latest"))
