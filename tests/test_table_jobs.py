"""Jobs over readings, the topic and word lines against DuckDB statements and models."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from kestrel.plans import  keyed, windows, words
from tests import models
from tests.helpers import close_rows, same_rows

TABLES = ["readings", "sensor_lines", "sensor_messages", "word_lines", "sensor_temp", "events", "documents"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


ORACLES = [
    (windows.event_window_min_by, windows.EVENT_WINDOW_MIN_BY_SQL),
    (windows.daily_window_stats, windows.DAILY_WINDOW_STATS_SQL),
    (windows.sliding_count, windows.SLIDING_COUNT_SQL),
    (windows.sensor_hourly_rollup, windows.SENSOR_HOURLY_ROLLUP_SQL),
    (windows.watermark_ascending_check, windows.WATERMARK_ASCENDING_CHECK_SQL),
    (windows.lateness_class_per_row, windows.LATENESS_CLASS_PER_ROW_SQL),
    (keyed.keyed_reducing_sum, keyed.KEYED_REDUCING_SUM_SQL),
    (keyed.keyed_list_history, keyed.KEYED_LIST_HISTORY_SQL),
    (keyed.keyed_map_latest, keyed.KEYED_MAP_LATEST_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.stream_word_count, words.STREAM_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_statement(spark, data_dir, duck, job, sql):
    close_rows(job(spark, data_dir).collect(), duck.execute(sql).fetchall())


def test_quantiles_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for r in models.load_readings(data_dir):
        if not math.isnan(r["temperature"]):
            groups[(r["id"], r["timestamp"] - r["timestamp"] % 3600)].append(r["temperature"])
    got = windows.approx_window_temp_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for sid, start, n, p50, p95 in got:
        values = sorted(groups[(sid, start)])
        assert n == len(values)
        for q, target in ((p50, math.ceil(0.5 * n)), (p95, math.ceil(0.95 * n))):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_word_estimate_and_documents(spark, data_dir, duck):
    exact = duck.execute(f"SELECT count(DISTINCT word) FROM ({words.BATCH_WORD_COUNT_SQL})").fetchall()[0][0]
    estimate = words.approx_distinct_words(spark, data_dir).collect()[0][0]
    assert abs(estimate - exact) <= 0.02 * exact
    docs = duck.execute("SELECT text FROM documents").fetchall()
    counts = defaultdict(int)
    for (text,) in docs:
        if text is None:
            continue
        body = text[:-1] if text.endswith("\n") else text
        for line in body.split("\n"):
            if line.endswith("\r"):
                line = line[:-1]
            for w in models.split_keep_inner(line, " "):
                counts[w] += 1
    same_rows(words.document_word_count(spark, data_dir).collect(), list(counts.items()))


def test_entry_day_windows(spark, data_dir, duck):
    got = windows.events_daily_min_reading(spark, data_dir).collect()
    sql = """
    SELECT id, ws, ws + 86400, c.o, c.ts, c.t FROM (
      SELECT 'sensor_' || user_id AS id, (epoch_us(ts) // 1000000) - ((epoch_us(ts) // 1000000) % 86400) AS ws,
             min({'t': value, 'o': event_id, 'ts': epoch_us(ts) // 1000000}) AS c
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
    """
    close_rows(got, duck.execute(sql).fetchall())
