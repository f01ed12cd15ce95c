"""Readings whose timestamps lie at the ends of the bigint range are classed like any others."""
from kestrel.operators.lateness import classify_lateness, coldest_with_lateness, with_watermark_column
from kestrel.operators.windows import coldest_per_window, daily_stats, sliding_count, window_quantiles
from kestrel.streaming.lateness import LatenessWindowBatches
from kestrel.streaming.timers import TimerBatches
from kestrel.streaming.windows import WindowResultBatches
from tests.helpers import same_rows

LOW, HIGH = -(2**63), 2**63 - 1


def readings(spark):
    rows = [(1, "s", 100, 1.0), (2, "s", HIGH, 2.0), (3, "s", 130, 3.0), (4, "s", LOW, 4.0)]
    return spark.createDataFrame(rows, "line_id long, id string, timestamp long, temperature double")


def test_watermark_and_classes(spark):
    marked = {r.line_id: (r.event_time_ms, r.watermark_ms) for r in with_watermark_column(readings(spark), "line_id").collect()}
    assert marked == {1: (100_000, None), 2: (None, 98_000), 3: (130_000, None), 4: (None, None)}
    classified = classify_lateness(readings(spark), "line_id")
    assert {r.line_id: r["class"] for r in classified.collect()} == {1: "on_time", 2: "on_time", 3: "late", 4: "late"}
    assert {r.line_id for r in coldest_with_lateness(classified).collect()} == {1, 2, 3, 4}


def test_lateness_stream_equals_batch(spark, tmp_path):
    lines = readings(spark).selectExpr("line_id", "concat_ws(',', id, timestamp, temperature) AS value")
    writer = LatenessWindowBatches(str(tmp_path))
    writer(lines.where("line_id <= 2"), 0)
    writer(lines.where("line_id > 2"), 1)
    same_rows(writer.results(spark, at_end=True).collect(), coldest_with_lateness(classify_lateness(readings(spark), "line_id")).collect())


def test_windows_at_the_ends_of_the_range(spark):
    coldest = coldest_per_window(readings(spark), order="line_id")
    # The first window starts below the range, and the last one ends above it.
    expected = {(90, 105, 1), (120, 135, 3), (None, LOW // 15 * 15 + 15, 4), (HIGH // 15 * 15, None, 2)}
    assert {(r.window_start, r.window_end, r.line_id) for r in coldest.collect()} == expected
    bounds = {(r.window_start, r.window_end) for r in sliding_count(readings(spark)).collect()}
    assert {(90, 105), (95, 110), (100, 115), (HIGH // 5 * 5, None), (None, LOW // 5 * 5 + 5)} <= bounds
    assert daily_stats(readings(spark)).agg({"readings": "sum"}).first()[0] == 4
    assert window_quantiles(readings(spark)).agg({"readings": "sum"}).first()[0] == 4


def test_streams_take_any_time(spark, tmp_path):
    lines = readings(spark).selectExpr("line_id", "timestamp'2026-03-01 00:00:00' AS arrived_at", "concat_ws(',', id, timestamp, temperature) AS value")
    timers, results = TimerBatches(str(tmp_path / "timers")), WindowResultBatches(str(tmp_path / "windows"))
    for writer in (timers, results):
        writer(lines.where("line_id <= 2"), 0)
        writer(lines.where("line_id > 2"), 1)
    event = timers.timers(spark, at_end=True).where("kind = 'event_timer'").drop("kind", "id")
    # Reading 2 moves the clock past all timers but its own.
    same_rows(event.collect(), [(110_000, 1, 2), (None, 2, None), (140_000, 3, 3), (None, 4, 4)])
    coldest = results.results(spark, at_end=True).where("result = 'coldest'").select("window_start", "window_end", "line_id")
    same_rows(coldest.collect(), [(90, 105, 1), (120, 135, 3), (None, LOW // 15 * 15 + 15, 4), (HIGH // 15 * 15, None, 2)])
