"""Property tests: operators against the per-record models on small generated inputs.

Inputs are made up by hypothesis: a few sensors (one of them hot), event times that go
backwards, repeated and NaN temperatures. Each example runs through the plain scan and
through the bucketed scan with tiny buckets.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import keyed, lateness
from kestrel.operators.scan import with_order_buckets
from tests import models
from tests.helpers import close_rows, same_rows

temperatures = st.one_of(
    st.sampled_from([10.0, 20.0, 20.0, 30.0, 35.5, -5.0, 0.0, math.nan]),
    st.floats(min_value=-40, max_value=60, allow_nan=False).map(lambda v: round(v, 1)),
)
reading = st.tuples(st.sampled_from(["a", "a", "a", "b", "c"]), st.integers(0, 200), temperatures)
inputs = st.lists(reading, min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(i + 1, sid, ts, t) for i, (sid, ts, t) in enumerate(rows)]
    return data, spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")


def as_dicts(data):
    return [{"seq": s, "id": i, "timestamp": ts, "temperature": t} for s, i, ts, t in data]


def both_paths(df, order="seq"):
    return [df, with_order_buckets(df, order, rows_per_bucket=3)]


@SETTINGS
@given(inputs)
def test_count_window_matches_model(spark, rows):
    data, df = frame(spark, rows)
    expected = models.count_window(as_dicts(data), "seq", 10, 2)
    for variant in both_paths(df):
        close_rows(keyed.count_window_avg(variant, order="seq").collect(), expected)


@SETTINGS
@given(inputs)
def test_lateness_matches_model(spark, rows):
    data, df = frame(spark, rows)
    dicts = [dict(d, line_id=d["seq"]) for d in as_dicts(data)]
    expected = models.coldest_with_lateness(dicts, "line_id")
    for variant in both_paths(df.withColumnRenamed("seq", "line_id"), "line_id"):
        classified = lateness.classify_lateness(variant, "line_id", 15, 2000, 60_000)
        same_rows(lateness.coldest_with_lateness(classified, order="line_id").collect(), expected)
