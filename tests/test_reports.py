"""Reports, corrections and merged histories against per-record models, and the laws that tie them to other jobs."""

import datetime
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from kestrel.operators.lateness import corrected
from kestrel.plans import windows
from tests import models
from tests.helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.fixture(scope="module")
def valid(data_dir):
    return models.valid_readings(data_dir)


def coldest(rows):
    return min(rows, key=lambda r: (models.temp_key(r["temperature"]), r["line_id"]), default=None)


def test_late_corrections(spark, data_dir, valid):
    groups = defaultdict(list)
    for r, start, _, cls in models.lateness_classes(valid, "line_id"):
        groups[r["id"], start].append((r, cls))
    expected, right = [], []
    for (sensor, start), rows in groups.items():
        best, written = coldest([r for r, _ in rows]), coldest([r for r, c in rows if c != "late"])
        late = sum(c == "late" for _, c in rows)
        right.append((sensor, start, best["line_id"], best["timestamp"], best["temperature"]))
        if late:
            before = (written["line_id"], written["temperature"]) if written else (None, None)
            expected.append((sensor, start, late, *before, *right[-1][2:], best is not written))
    corrections = windows.late_window_corrections(spark, data_dir)
    same_rows(corrections.collect(), expected)
    once = corrected(windows.event_window_min_late(spark, data_dir), corrections)
    same_rows(once.collect(), right)
    same_rows(corrected(once, corrections).collect(), right)
