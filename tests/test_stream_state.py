"""Streams with carried state equal their batch jobs, for any cuts, repeats and failures inside a batch."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.lateness import classify_lateness, coldest_with_lateness
from kestrel.operators.windows import count_rows_per_window
from kestrel.plans.windows import tumbling_apply
from kestrel.streaming.window_functions import WindowFunctionBatches

START = datetime.datetime(2026, 3, 1)


def sensor_lines(count=160, seed=3):
    """Lines made up for these tests: one hot sensor, silent ones, NaN, ties, junk and late timestamps."""
    rng = random.Random(seed)
    rows, at = [], 0.0
    for i in range(count):
        at += rng.choice([0, 0.4, 1, 3, 9])
        sensor = rng.choice(["hot"] * 5 + ["a", "b", "B ", f"rare{i % 9}"])
        temperature = rng.choice(["NaN", "20.0", "20.0", "21.5", "25.0", "31.0", "9.5"])
        value = rng.choice([f"{sensor},{1000 + int(at) - rng.choice([0, 0, 1, 40, 200])},{temperature}"] * 12 + ["junk", ""])
        rows.append((2 * i, "landing/a.csv", START + datetime.timedelta(seconds=at), value))
    return rows


class Killed(Exception):
    pass


def parsed(rows):
    """The valid readings of the lines above: position, arrival, id, timestamp, temperature."""
    for line_id, _, at, value in rows:
        if value.count(",") == 2:
            sensor, timestamp, temperature = value.split(",")
            yield line_id, at, sensor, int(timestamp), float(temperature)


def rank(t):
    """Order of temperatures, NaN above numbers."""
    return (t != t, 0 if t != t else t)


def test_window_results_are_summed_without_a_join(spark):
    from kestrel.streaming import windows

    # Made-up panes of one sensor: the late one changes a window that an older pane shares.
    panes = spark.createDataFrame(
        [("event", "s", 15, 2, 3.0, (1, 16), (1.0, 1, 16), False), ("event", "s", 20, 1, 0.5, (9, 21), (0.5, 9, 21), True), ("event", "s", 60, 1, 7.0, (3, 61), (7.0, 3, 61), False)],
        "clock string, id string, pane int, n long, total double, first struct<o: long, ts: long>, coldest struct<t: double, o: long, ts: long>, changed boolean",
    ).withColumn("pane", F.col("pane").cast("decimal(20,0)"))
    got = windows._results(panes, spark.createDataFrame([], windows._WINDOW), F.lit(True))
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    rows = {(r["result"], int(r.start), r.readings, r.line_id, r.temperature) for r in got.collect()}
    assert rows == {("coldest", 15, 3, 9, 0.5), ("sliding", 10, 3, None, None), ("sliding", 15, 3, None, None), ("sliding", 20, 1, None, None)}


def counting_windows(folder):
    return WindowFunctionBatches(folder, count_rows_per_window, "id string, window_end_ms bigint, count int", ["line_id"])
