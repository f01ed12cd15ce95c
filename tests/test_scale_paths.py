"""The bucketed scans (used when inputs exceed one task's bound) equal the plain ones.

Setting a tiny bucket bound forces the two-level path on small data: each key is split
over many arrival buckets, the prefix over earlier buckets is joined back, and sliding
frames are cut into blocks with copied halo rows.
"""

import pytest
from pyspark.sql import functions as F

from kestrel.operators.scan import BUCKET
from kestrel.plans import windows
from tests.helpers import close_rows, same_rows


def test_rows_read_once_give_the_same_running_values(spark):
    from kestrel.operators.scan import Running, running

    # Made-up readings with a null key, an empty one and a null value.
    rows = [(i, i // 4, (None, "", "a")[i % 3], None if i == 7 else float(i % 5)) for i in range(40)]
    rows = spark.createDataFrame(rows, f"o long, {BUCKET} long, id string, t double")
    carried = spark.createDataFrame([(None, 100.0, 9.0), ("b", 1.0, 1.0)], "id string, total double, top double")
    wanted = [Running("total", F.col("t"), "sum"), Running("top", F.col("t"), "max")]
    once, twice = (running(rows, ["id"], "o", wanted, carried=carried, read_once=flag).collect() for flag in (True, False))
    assert len(once) == 40
    close_rows(once, twice)


def test_buckets_follow_order(spark, sf001):
    from kestrel import sources
    from kestrel.operators.scan import with_order_buckets

    rows = with_order_buckets(sources.readings(spark, sf001), "seq", rows_per_bucket=5000)
    bounds = rows.groupBy(BUCKET).agg({"seq": "min", "*": "count"}).collect()
    stats = rows.groupBy(BUCKET).agg({"seq": "max"}).collect()
    assert len(bounds) > 5
    lo = {b[BUCKET]: b["min(seq)"] for b in bounds}
    hi = {b[BUCKET]: b["max(seq)"] for b in stats}
    order = sorted(lo)
    assert all(hi[a] < lo[b] for a, b in zip(order, order[1:]))
    assert max(b["count(1)"] for b in bounds) <= 2 * 5000


def test_buckets_cover_extreme_order_values(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.scan import Running, running, with_order_buckets

    # Made-up arrival positions at both ends of the bigint range, plus a dense middle.
    values = [-(2**63), -(2**62), *range(-50, 50), 2**62, 2**63 - 1]
    df = spark.createDataFrame([(v, "k" if v % 3 else "h") for v in values], "seq long, id string")
    bucketed = with_order_buckets(df, "seq", rows_per_bucket=10)
    assert BUCKET in bucketed.columns
    got = running(bucketed, ["id"], "seq", [Running("n", F.lit(1).cast("bigint"), "sum")]).select("seq", "id", "n")
    plain = running(df, ["id"], "seq", [Running("n", F.lit(1).cast("bigint"), "sum")]).select("seq", "id", "n")
    close_rows(got.collect(), plain.collect())


@pytest.mark.parametrize(
    "values",
    [[*range(10_000), 2**60], [p * 2**40 + o for p in range(3) for o in range(10_000)]],
    ids=["far outlier", "partition and offset"],
)
def test_buckets_stay_small_with_gaps_in_the_order(spark, values):
    from kestrel.operators.scan import with_order_buckets

    rows = spark.createDataFrame([(v,) for v in values], "seq long")
    sizes = with_order_buckets(rows, "seq", rows_per_bucket=1000).groupBy(BUCKET).count().collect()
    assert max(s["count"] for s in sizes) <= 2000


def test_scan_shuffles_whole_rows_once(spark, sf001):
    from pyspark.sql import functions as F

    from kestrel import sources
    from kestrel.operators.scan import Running, running, with_order_buckets

    rows = with_order_buckets(sources.readings(spark, sf001), "seq", rows_per_bucket=5000)
    hottest = Running("hottest", F.col("temperature"), "max")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = running(rows, ["id"], "seq", [hottest])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The rows, the partial summaries, the summaries of a key, and the prefixes to be joined.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) <= 4
    joined = plan[plan.index("SortMergeJoin") :]
    assert joined.index("Window") < joined.index("Exchange")


def test_null_keys_are_one_key(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.scan import Running, running, with_order_buckets

    rows = spark.createDataFrame([(i, None if i % 2 else "") for i in range(100)], "seq long, id string")
    count = Running("n", F.lit(1).cast("bigint"), "sum")
    got = running(with_order_buckets(rows, "seq", rows_per_bucket=10), ["id"], "seq", [count])
    assert {r["seq"]: r["n"] for r in got.collect()} == {i: i // 2 + 1 for i in range(100)}


def test_buckets_of_several_levels_stay_small(spark):
    from kestrel.operators.scan import Running, running, with_order_buckets

    rows = spark.range(3000).selectExpr("id * id AS o", "IF(id % 3 = 0, 'hot', string(id % 40)) AS k", "id % 7 AS v")
    cut = with_order_buckets(rows, "o", rows_per_bucket=20, max_cuts=5, children=4)
    assert cut.schema[BUCKET].metadata["kestrel.levels"] == 3
    sizes = [r[0] for r in cut.groupBy(BUCKET).count().select("count").collect()]
    assert len(sizes) > 100 and max(sizes) <= 40
    sums = [Running("total", F.col("v"), "sum"), Running("top", F.struct("v", "o"), "max")]
    for keys in ([], ["k"]):
        same_rows(running(cut, keys, "o", sums).drop(BUCKET).collect(), running(rows, keys, "o", sums).collect())


def test_sliding_count_spreads_a_busy_sensor_over_tasks_of_bounded_size(spark, monkeypatch):
    from kestrel.operators import windows

    monkeypatch.setattr(windows, "SLIDING_ROWS_PER_TASK", 500)
    # Made-up readings of one sensor, one a second, from before the epoch on.
    rows = spark.range(-5000, 15_000).selectExpr("concat('s', id % 1) AS id", "id AS timestamp")
    got = windows.sliding_count(rows).withColumn("task", F.spark_partition_id()).collect()
    expected = {}
    for second in range(-5000, 15_000):
        for start in range(second // 5 * 5 - 10, second + 1, 5):
            expected[start] = expected.get(start, 0) + 1
    assert sorted((r.window_start, r.window_end, r["count"]) for r in got) == sorted((s, s + 15, n) for s, n in expected.items())
    per_task = [sum(r.task == task for r in got) for task in {r.task for r in got}]
    assert len(per_task) > 20 and max(per_task) < 1000
