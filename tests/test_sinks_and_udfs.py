"""Writers, user functions, text sources, routing and redistribution."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators.windows import apply_window_function, count_rows_per_window, tumbling_count
from kestrel.operators.parse import parse_lines
from kestrel.operators.udf import Aggregate, average_aggregate, id_length_batch, mergeable_aggregate, rich_map
from kestrel.plans import keyed, windows
from kestrel.plans.common import valid_lines
from kestrel.sinks import files, stores
from kestrel.sources import sensor_lines
from tests.helpers import close_rows, same_rows


def test_routes_are_written_once_each(spark, sf001, scratch_dir):
    routed = keyed.side_output_routing(spark, sf001)
    path = os.path.join(scratch_dir, "routes")
    files.write_routes(routed, "route", path)
    high = spark.read.parquet(f"{path}/route=high-temp")
    low = spark.read.parquet(f"{path}/route=low-temp")
    assert high.count() + low.count() == routed.count()
    assert high.where(F.col("temperature") <= 30).count() == 0


def test_parse_results_split_into_readings_and_quarantine(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "parsed")
    files.write_parse_results(parse_lines(sensor_lines(spark, sf001)), path, keep=["line_id", "source"])
    readings = files.read_parse_results(spark, path, "reading")
    rejected = files.read_parse_results(spark, path, "rejected")
    same_rows(readings.select("line_id", "id", "timestamp", "temperature").collect(),
              valid_lines(spark, sf001).collect())
    assert readings.count() + rejected.count() == sensor_lines(spark, sf001).count()
    assert rejected.where(F.col("reason").isNull() | F.col("value").isNull()).count() == 0


def test_tagged_text_rerun_replaces_output(spark, sf001, scratch_dir):
    rows = windows.tagged_text_export(spark, sf001)
    path = os.path.join(scratch_dir, "tagged")
    files.write_tagged_lines(rows, path)
    files.write_tagged_lines(rows, path)
    written = spark.read.text(path)
    assert written.count() == rows.count()
    assert written.where(~F.col("value").startswith(F.concat(F.col("tag"), F.lit("> ")))).count() == 0


class FileHashClient:
    """A hash client made up for the test: appends each batch of fields to a JSON file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")

    def hset_many(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps({"name": name, "fields": mapping}) + "\n")

    def close(self):
        pass


class FileIndexClient:
    """An index client made up for the test: appends bulk requests to a JSON file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"bulk-{os.getpid()}-{id(self)}.jsonl")

    def bulk_index(self, index, doc_type, docs):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps({"index": index, "type": doc_type, "docs": docs}) + "\n")

    def close(self):
        pass


def test_rich_map_runs_teardown_on_failure(spark, scratch_dir):
    marks = os.path.join(scratch_dir, "marks")
    os.makedirs(marks)

    def setup():
        return os.path.join(marks, f"task-{os.getpid()}-{os.urandom(4).hex()}")

    def teardown(resource):
        open(resource + ".closed", "w").close()

    def failing(batch, resource):
        raise ValueError("made-up failure for the test")

    rows = spark.createDataFrame([(1, "a")], "line_id long, id string").repartition(1)
    with pytest.raises(Exception):
        rich_map(rows, failing, "line_id long, id string, id_length int", setup, teardown).collect()
    assert glob.glob(os.path.join(marks, "*.closed"))
    got = rich_map(rows, id_length_batch, "line_id long, id string, id_length int", setup, teardown).collect()
    assert [tuple(r) for r in got] == [(1, "a", 1)]


def test_mergeable_aggregate_equals_builtin_mean(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/readings.parquet").where(~F.isnan("temperature")).repartition(6)
    got = mergeable_aggregate(rows, ["id"], ["temperature"], average_aggregate("temperature"), "double")
    expected = rows.groupBy("id").agg(F.avg("temperature").alias("result"))
    close_rows(got.collect(), expected.collect())


def test_mergeable_aggregate_passes_accumulators_on_before_they_pile_up(spark):
    rows = spark.createDataFrame([(k, 1) for _ in range(3) for k in "ab"], "id string, n int").coalesce(1)
    parts = Aggregate(create=lambda: 1, add=lambda acc, row: acc, merge=lambda a, b: a + b, result=lambda acc: acc)
    got = mergeable_aggregate(rows, ["id"], ["n"], parts, "int", max_accumulators=2)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 3), ("b", 3)]


def test_text_sources_keep_lines_and_order(spark, sf001, scratch_dir):
    import pyarrow.parquet as pq

    from kestrel.operators.text import word_count
    from kestrel.sources import read_text_lines, stream_text_lines

    lines = [r["value"] for r in sorted(pq.read_table(f"{sf001}/word_lines.parquet").to_pylist(), key=lambda r: r["line_id"])]
    lines = [v for v in lines if "\r" not in v and "\n" not in v]
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    half = len(lines) // 2
    for name, part in (("a.txt", lines[:half]), ("b.txt", lines[half:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(part) + "\n")
    read = read_text_lines(spark, folder)
    ordered = [r["value"] for r in read.orderBy("file", "split_start", "position").collect()]
    assert ordered == lines
    expected = word_count(spark.createDataFrame([(v,) for v in lines], "value string"))
    same_rows(word_count(read).collect(), expected.collect())

    stream = stream_text_lines(spark, folder, max_files_per_trigger=1)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .trigger(availableNow=True)
        .start(os.path.join(scratch_dir, "lines"))
    )
    assert query.awaitTermination(120)
    query.stop()
    streamed = spark.read.parquet(os.path.join(scratch_dir, "lines"))
    assert sorted(r["value"] for r in streamed.collect()) == sorted(lines)


def test_strict_parse_stops_at_bad_line(spark):
    from kestrel.operators.parse import parse_lines, require_valid

    # Made-up sensor lines for the test; the second one is deliberately broken.
    good = spark.createDataFrame([(1, "s,1,2.0"), (2, "s,2,3.5")], "line_id long, value string")
    assert require_valid(parse_lines(good)).count() == 2
    bad = spark.createDataFrame([(1, "s,1,2.0"), (2, "s,x,3.5")], "line_id long, value string")
    with pytest.raises(Exception, match="unparseable sensor line 2"):
        require_valid(parse_lines(bad)).collect()


def test_split_selections_and_connected_stream(spark, sf001):
    from kestrel.operators import routing

    labelled = routing.split_labels(valid_lines(spark, sf001))
    high = routing.select_labels(labelled, "high")
    low = routing.select_labels(labelled, "low")
    both = routing.select_labels(labelled, "high", "low")
    assert high.count() + low.count() == both.count() == valid_lines(spark, sf001).count()
    merged = routing.warning_stream(high, low)
    one_pass = routing.status_column(both).select("line_id", "id", "temperature", "status")
    same_rows(merged.collect(), one_pass.collect())
    same_rows(routing.union_all(high, low).collect(), both.collect())


def test_per_window_function_sees_whole_windows(spark, sf001):
    rows = valid_lines(spark, sf001, keep=("line_id", "arrived_at"))
    applied = apply_window_function(
        rows, count_rows_per_window, "id string, window_end_ms bigint, count int", columns=["line_id"]
    )
    expected = tumbling_count(rows).select(
        "id", F.unix_millis("window_end").alias("window_end_ms"), F.col("count").cast("int")
    )
    same_rows(applied.collect(), expected.collect())


def test_window_function_sees_rows_in_arrival_order_with_nulls(spark):
    rows = [(i, None if i % 2 else float(i)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "line_id long, temperature double").repartition(7)
    frame = frame.selectExpr("*", "'s' AS id", "timestamp'2026-03-01 00:00:00' AS arrived_at")

    def as_rows(windows):
        return windows[["line_id", "temperature"]].explode(["line_id", "temperature"])

    got = apply_window_function(frame, as_rows, "line_id long, temperature double", ["line_id", "temperature"]).collect()
    assert [r["line_id"] for r in got] == list(range(2000))
    assert all((r["temperature"] == r["line_id"]) == (r["line_id"] % 2 == 0) for r in got)


def test_redistribution_placement_laws(spark, sf001):
    from kestrel.operators.partitioning import by_key, spread_random, with_task

    rows = spark.read.parquet(f"{sf001}/readings.parquet")
    total = rows.count()
    keyed_rows = with_task(by_key(rows, "id", partitions=8)).groupBy("id").agg(F.countDistinct("task").alias("tasks"))
    assert keyed_rows.where(F.col("tasks") != 1).count() == 0
    spread = with_task(spread_random(rows, 8)).groupBy("task").count().collect()
    assert len(spread) == 8 and sum(r["count"] for r in spread) == total
    assert max(r["count"] for r in spread) - min(r["count"] for r in spread) <= 1


def test_merge_statement_upserts_by_key():
    import duckdb

    sql = stores.merge_statement("sensor_temp", "sensor_temp_staging", "id", "temp")
    con = duckdb.connect()
    # Made-up table content for the test.
    con.execute("CREATE TABLE sensor_temp (id VARCHAR PRIMARY KEY, temp DOUBLE)")
    con.execute("INSERT INTO sensor_temp VALUES ('a', 1.0), ('b', NULL), ('c', 3.0)")
    con.execute("CREATE TABLE sensor_temp_staging AS SELECT * FROM (VALUES ('a', 10.0), ('d', NULL)) v(id, temp)")
    con.execute(sql)
    con.execute(sql)
    assert sorted(con.execute("SELECT * FROM sensor_temp").fetchall(), key=repr) == sorted(
        [("a", 10.0), ("b", None), ("c", 3.0), ("d", None)], key=repr
    )
