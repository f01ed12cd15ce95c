"""Whole-window functions on a stream: the readings of open windows are kept until their window ends."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.operators.windows import apply_window_function
from kestrel.streaming.state import StreamState

_READING = "line_id bigint, arrived_at timestamp, id string, timestamp bigint, temperature double"


class WindowFunctionBatches:
    """``foreachBatch`` writer that applies a function to each sensor's windows of arrival time, below ``folder``.

    ``fn``, ``output_schema`` and ``columns`` are those of ``apply_window_function``. A window is complete once
    a reading of any sensor arrives at its end or later. ``fn`` then sees all its readings in arrival order, and
    never sees the window again. Readings with an arrival time in a window that is already complete, which only
    a clock set back gives, are kept as ``late``.
    """

    def __init__(
        self, folder: str, fn: Callable[[pd.DataFrame], pd.DataFrame], output_schema: str, columns: list[str], size: str = "15 seconds"
    ):
        self.state = StreamState(folder)
        self.fn, self.output_schema, self.columns, self.size = fn, output_schema, columns, size

    def _applied(self, rows: DataFrame) -> DataFrame:
        return apply_window_function(rows, self.fn, self.output_schema, self.columns, size=self.size)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = self.state.open(lines.sparkSession, batch_id)
        waiting = batch.table("open", _READING, ["line_id"])
        arrived = batch.keep("arrived", valid_readings(parse_lines(lines), keep=["line_id", "arrived_at"]))
        before = batch.facts.get("clock_us")
        times = [before, arrived.agg(F.max(F.unix_micros("arrived_at"))).first()[0]]
        clock = max((t for t in times if t is not None), default=None)

        end = F.unix_micros(F.window("arrived_at", self.size)["end"])
        ended = lambda rows, at: rows.withColumn("_ended", F.coalesce(end <= F.lit(at).cast("long"), F.lit(False)))
        judged = ended(arrived, before)
        batch.emit("late", judged.where("_ended").drop("_ended"))
        new = ended(judged.where("NOT _ended").drop("_ended"), clock)
        old = ended(waiting, clock)
        complete = new.where("_ended").unionByName(old.where("_ended")).drop("_ended")
        batch.emit("results", self._applied(complete))
        batch.change("open", new.where("NOT _ended").drop("_ended"), ["line_id"], gone=old.where("_ended"))
        batch.commit(clock_us=clock)

    def results(self, spark: SparkSession, at_end: bool = False) -> DataFrame:
        """What the function returned for the complete windows; ``at_end`` completes the open ones too."""
        results = self.state.output(spark, "results").drop("batch")
        if not at_end:
            return results
        return results.unionByName(self._applied(self.state.latest(spark).table("open", _READING, ["line_id"])))

    def late(self, spark: SparkSession) -> DataFrame:
        """Readings that came after their window was complete."""
        return self.state.output(spark, "late").drop("batch")
