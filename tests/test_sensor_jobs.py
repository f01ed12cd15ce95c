"""Sensor jobs against the per-record models in ``tests.models``."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from kestrel.plans import  ingest, keyed, windows
from tests import models
from tests.helpers import close_rows, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.fixture(scope="module")
def valid(data_dir):
    return models.valid_readings(data_dir)


def micros(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) if ts.tzinfo is None else int(
        ts.timestamp() * 1_000_000
    )


def test_parse_and_reject_report(spark, data_dir, valid):
    got = ingest.parse_sensor_lines(spark, data_dir).collect()
    same_rows(got, [(r["line_id"], r["id"], r["timestamp"], r["temperature"]) for r in valid])
    counts = Counter()
    for row in models.load_lines(data_dir):
        reason = models.parse_line(row["value"])[0]
        if reason:
            counts[(row["source"], reason)] += 1
    same_rows(ingest.reject_line_report(spark, data_dir).collect(), [(*k, n) for k, n in counts.items()])
    assert sum(counts.values()) + len(valid) == len(models.load_lines(data_dir))


def test_rolling_and_keyed(spark, data_dir, valid):
    same_rows(keyed.rolling_max_reading(spark, data_dir).collect(), models.rolling_max(valid, "line_id"))
    same_rows(keyed.keyed_count(spark, data_dir).collect(), models.keyed_counts(valid, "line_id"))
    top = {}
    expected = []
    for r in valid:
        t = r["temperature"]
        b = top.get(r["id"])
        if b is None:
            top[r["id"]] = t
        else:
            top[r["id"]] = math.nan if math.isnan(b) or math.isnan(t) else max(b, t)
        expected.append((r["line_id"], r["id"], r["timestamp"], top[r["id"]]))
    same_rows(keyed.rolling_reduce_reading(spark, data_dir).collect(), expected)
    same_rows(keyed.running_count(spark, data_dir).collect(), [(r["line_id"], i + 1) for i, r in enumerate(valid)])


def test_count_window_avg(spark, data_dir, valid):
    close_rows(keyed.count_window_avg(spark, data_dir).collect(), models.count_window(valid, "line_id"))


def test_watermark_and_lateness(spark, data_dir, valid):
    classes = models.lateness_classes(valid, "line_id")
    same_rows(
        windows.watermark_assign(spark, data_dir).collect(),
        [(r["line_id"], r["id"], r["timestamp"] * 1000, wm) for r, _, wm, _ in classes],
    )
    same_rows(windows.event_window_min_late(spark, data_dir).collect(), models.coldest_with_lateness(valid, "line_id"))
    per_source = defaultdict(lambda: [0, 0])
    for r, _, _, cls in classes:
        per_source[r["source"]][0] += 1
        per_source[r["source"]][1] += cls == "late"
    close_rows(
        windows.late_rate_per_source(spark, data_dir).collect(),
        [(s, n, late, late / n) for s, (n, late) in per_source.items()],
    )


def test_tagged_text_lines(spark, data_dir, valid):
    rows = windows.tagged_text_export(spark, data_dir).collect()
    expected = [
        (tag, sid, ws, trig, f"{tag}> SensorReading(id={sid}, timestamp={ts}, temperature={models.java_double_text(t)})")
        for tag, sid, ws, trig, _, ts, t in models.coldest_with_lateness(valid, "line_id")
    ]
    same_rows(rows, expected)


def test_processing_time_windows(spark, data_dir, valid):
    groups = defaultdict(list)
    for r in valid:
        us = micros(r["arrived_at"])
        start = us - us % 15_000_000
        groups[(r["id"], start)].append(r)
    got = [(i, micros(s), micros(e), n) for i, s, e, n in windows.tumbling_count(spark, data_dir).collect()]
    same_rows(got, [(k[0], k[1], k[1] + 15_000_000, len(v)) for k, v in groups.items()])
    got = [(i, micros(s), ts, t) for i, s, _, ts, t in windows.tumbling_sum(spark, data_dir).collect()]
    close_rows(
        got,
        [(k[0], k[1], min(v, key=lambda r: r["line_id"])["timestamp"], sum(r["temperature"] for r in v)) for k, v in groups.items()],
    )
    same_rows(
        windows.tumbling_apply(spark, data_dir).collect(),
        [(k[0], (k[1] + 15_000_000) // 1000, len(v)) for k, v in groups.items()],
    )


def test_routing_and_views(spark, data_dir, valid):
    high = [r for r in valid if models.gt(r["temperature"], 30.0)]
    routed = keyed.side_output_routing(spark, data_dir).collect()
    assert Counter(r["route"] for r in routed) == Counter({"high-temp": len(high), "low-temp": len(valid) - len(high)})
    status = {r["line_id"]: r["status"] for r in keyed.split_connect_union(spark, data_dir).collect()}
    assert len(status) == len(valid)
    assert all((status[r["line_id"]] == "high temp warning") == models.gt(r["temperature"], 30.0) for r in valid)
    expected = []
    for r in models.load_lines(data_dir):
        v = r["value"]
        fields = models.split_keep_inner(v, ",")
        expected.append(("length", r["line_id"], None, None, len(v.encode("utf-16-le")) // 2))
        expected += [("field", r["line_id"], i, f, None) for i, f in enumerate(fields)]
        if fields[:1] == ["sensor_1"]:
            expected.append(("filter", r["line_id"], None, v, None))
    same_rows(ingest.sensor_text_basics(spark, data_dir).collect(), expected)


def test_user_aggregate_window_mean(spark, data_dir, valid):
    groups = defaultdict(list)
    for r in valid:
        us = micros(r["arrived_at"])
        groups[(r["id"], us - us % 15_000_000)].append(r["temperature"])
    got = [(i, micros(s), micros(e), m) for i, s, e, m in windows.window_avg_user_aggregate(spark, data_dir).collect()]
    expected = [(k[0], k[1], k[1] + 15_000_000, sum(v) / len(v)) for k, v in groups.items()]
    close_rows(got, expected)
