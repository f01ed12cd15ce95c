"""Window results of sensor lines, kept up to date by a restartable stream.

A batch is reduced to panes, partial results of 5 seconds that can be merged, and added to the panes that are
stored. A window is written once the clock has passed its end. If a late reading changes one of its panes
afterwards, the window is computed from them again and written anew; the newest row of a window counts. The
windows written anew are also listed on their own, so that reading the results only has to look for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.streaming.state import StreamState

SIZE_S, SLIDE_S = 15, 5
_READING = "struct<t: double, o: bigint, ts: bigint>"
_PANE_KEY = ["clock", "id", "pane"]
_PANE = f"clock string, id string, pane decimal(20,0), n bigint, total double, first struct<o: bigint, ts: bigint>, coldest {_READING}"
_WINDOW_KEY = ["result", "id", "start"]
_WINDOW = "result string, id string, start decimal(20,0)"
#: Results, with the clock whose windows they cover and how far apart the windows begin.
RESULTS = {"sum": ("arrival", SIZE_S), "sliding": ("event", SLIDE_S), "coldest": ("event", SIZE_S)}


class WindowResultBatches:
    """``foreachBatch`` writer of window results below ``folder``, for batches of any cut and order.

    Windows are ``SIZE_S`` seconds long. ``sum`` adds the temperatures that arrived in a window, with the
    first arrival's ``line_id, timestamp``; ``sliding`` counts readings by timestamp in windows that begin
    every ``SLIDE_S`` seconds; ``coldest`` shows the coldest reading by timestamp, NaN above numbers and
    the earlier of equal ones. ``readings`` is the number in the window.
    """

    def __init__(self, folder: str):
        self.state = StreamState(folder)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = self.state.open(lines.sparkSession, batch_id)
        rows = valid_readings(parse_lines(lines), keep=["line_id", "arrived_at"])
        arrival, event = F.unix_seconds("arrived_at"), F.col("timestamp")
        clocks = F.array(*[
            F.struct(F.lit(name).alias("clock"), (time.cast("decimal(20,0)") - F.pmod(time, F.lit(SLIDE_S))).cast("decimal(20,0)").alias("pane"))
            for name, time in (("arrival", arrival), ("event", event))
        ])
        t, o, ts = F.col("temperature").alias("t"), F.col("line_id").alias("o"), F.col("timestamp").alias("ts")
        new = batch.keep(
            "new",
            rows.select("*", F.inline(clocks)).groupBy(*_PANE_KEY).agg(
                F.count("*").alias("n"), F.sum("temperature").alias("total"), F.min(F.struct(o, ts)).alias("first"), F.min(F.struct(t, o, ts)).alias("coldest")
            ),
        )
        span = new.groupBy("clock").agg(F.min("pane").alias("low"), F.max("pane").alias("high")).collect()
        tops = {r["clock"]: str(max(int(r["high"]), int(batch.facts.get(r["clock"], r["high"])))) for r in span}
        tops = {**batch.facts, **tops}

        ended = F.lit(False)
        for result, (clock, _) in RESULTS.items():
            if clock in tops:
                ended = ended | ((F.col("result") == result) & (F.col("start") + SIZE_S <= F.lit(tops[clock]).cast("decimal(20,0)")))

        # Older panes than those of changed and open windows are not read.
        opened = batch.table("open", _WINDOW, _WINDOW_KEY)
        lows = [r["low"] - SIZE_S for r in span] + [opened.agg(F.min("start")).first()[0]]
        stored = batch.table("panes", _PANE, _PANE_KEY).where(F.col("pane") >= F.lit(min((low for low in lows if low is not None), default=None)))
        batch.change("panes", _merged(new, stored), _PANE_KEY)

        # Windows to write: those that this batch changed and those left open, as far as the clock has passed them.
        near = batch.keep("near", _near(stored, new, opened))
        panes = new.withColumn("changed", F.lit(True)).unionByName(near.withColumn("changed", F.lit(False)))
        written = batch.emit("windows", _results(panes, opened, ended))
        batch.emit("corrected", written.where("again").select(*_WINDOW_KEY))
        waiting = opened
        for result in RESULTS:
            waiting = waiting.unionByName(_in_windows(new, result).select(*_WINDOW_KEY))
        batch.change("open", waiting.where(~ended).distinct(), _WINDOW_KEY, gone=opened.where(ended))
        batch.commit(**tops)

    def results(self, spark: SparkSession, at_end: bool = False) -> DataFrame:
        """The newest row of each window that has ended, or of all windows with ``at_end``.

        Columns ``result, id, window_start, window_end, readings, line_id, timestamp, temperature``; a bound
        that does not fit a bigint is null.
        """
        written, corrected = self.state.output(spark, "windows").alias("w"), self.state.output(spark, "corrected").alias("c")
        later = [F.col(f"w.{c}") == F.col(f"c.{c}") for c in _WINDOW_KEY] + [F.col("c.batch") > F.col("w.batch")]
        rows = written.join(corrected, later, "left_anti").drop("batch")
        if at_end:
            state = self.state.latest(spark)
            opened = state.table("open", _WINDOW, _WINDOW_KEY)
            lowest = opened.agg(F.min("start")).first()[0]
            panes = state.table("panes", _PANE, _PANE_KEY).where(F.col("pane") >= F.lit(lowest))
            rows = rows.unionByName(_results(panes.withColumn("changed", F.lit(False)), opened, F.lit(True)))
        bounds = [F.col("start").try_cast("bigint").alias("window_start"), (F.col("start") + SIZE_S).try_cast("bigint").alias("window_end")]
        return rows.select("result", "id", *bounds, "readings", "line_id", "timestamp", "temperature")


def _merged(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The new panes, each with what is stored of it; either side has a pane once."""
    both = lambda c: F.col(f"new.{c}") + F.coalesce(F.col(f"stored.{c}"), F.lit(0))
    least = lambda c: F.least(f"new.{c}", f"stored.{c}")
    return new.alias("new").join(stored.alias("stored"), _PANE_KEY, "left").select(
        *_PANE_KEY, both("n").alias("n"), both("total").alias("total"), least("first").alias("first"), least("coldest").alias("coldest")
    )


def _in_windows(panes: DataFrame, result: str) -> DataFrame:
    """The panes that count for a result, once for each of its windows that hold them."""
    clock, every = RESULTS[result]
    last = F.col("pane") - F.pmod("pane", F.lit(every).cast("decimal(20,0)"))
    starts = F.array(*[(last - back).cast("decimal(20,0)") for back in range(0, SIZE_S, every)])
    return panes.where(F.col("clock") == clock).select("*", F.lit(result).alias("result"), F.explode(starts).alias("start"))


def _near(stored: DataFrame, new: DataFrame, opened: DataFrame) -> DataFrame:
    """The stored panes within a minute or so of new panes and open windows of their sensor."""
    minute = lambda time: (time - F.pmod(time, F.lit(60).cast("decimal(20,0)"))).cast("decimal(20,0)")
    around = lambda time: F.explode(F.array_distinct(F.array(*[minute((time + by).cast("decimal(20,0)")) for by in (-SIZE_S, SIZE_S)]))).alias("minute")
    clock = F.lit(None).cast("string")
    for result, (name, _) in RESULTS.items():
        clock = F.when(F.col("result") == result, name).otherwise(clock)
    places = new.select("clock", "id", around(F.col("pane"))).unionByName(opened.select(clock.alias("clock"), "id", around(F.col("start"))))
    return stored.withColumn("minute", minute(F.col("pane"))).join(places, ["clock", "id", "minute"], "left_semi").select(*stored.columns)


def _results(panes: DataFrame, opened: DataFrame, wanted: Column) -> DataFrame:
    """The rows of the ``wanted`` windows that are open or hold a pane marked as ``changed``.

    ``again`` marks those that were written before: they hold an older pane and are not open.
    """
    none = F.lit(None)
    shown = {
        "sum": (F.min("first.o"), F.min_by("first.ts", "first.o"), F.sum("total")),
        "sliding": (none, none, none),
        "coldest": (F.min("coldest")["o"], F.min("coldest")["ts"], F.min("coldest")["t"]),
    }
    found = []
    for result, (line_id, timestamp, temperature) in shown.items():
        marks = opened.where(F.col("result") == result).withColumn("changed", F.lit(True))
        held = _in_windows(panes, result).drop(*["clock", "pane"]).unionByName(marks, allowMissingColumns=True).where(wanted)
        rows = held.groupBy(*_WINDOW_KEY).agg(
            F.sum("n").alias("readings"), line_id.cast("bigint").alias("line_id"), timestamp.cast("bigint").alias("timestamp"),
            temperature.cast("double").alias("temperature"), F.max("changed").alias("changed"),
            (F.max(~F.col("changed")) & ~F.max(F.col("n").isNull())).alias("again"),
        )
        found.append(rows.where("changed").drop("changed"))
    return found[0].unionByName(found[1]).unionByName(found[2])
