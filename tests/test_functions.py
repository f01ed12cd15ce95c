import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kestrel.functions import double_text, split_keep_inner, utf16_length, with_reading_fields
from kestrel.operators.text import document_lines
from tests.models import java_double_text, parse_line


def test_split_keeps_inner_and_drops_trailing_tokens(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a\tb  c",)], "v string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("v"), " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "", "c"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("abc",), ("a😀b",), ("",), ("sensor_1 ",)], "v string")
    assert [r[0] for r in df.select(utf16_length(F.col("v"))).collect()] == [3, 4, 0, 9]


def test_lines_of_documents(spark):
    df = spark.createDataFrame([(1, "a b\r\nc\n"), (2, "x"), (3, ""), (4, "p\n\nq\r\r")], "doc_id long, text string")
    got = [tuple(r) for r in document_lines(df, keep=["doc_id"]).collect()]
    assert got == [(1, "a b"), (1, "c"), (2, "x"), (3, ""), (4, "p"), (4, ""), (4, "q\r")]


def test_line_rule_edge_cases(spark):
    lines = [
        "a,1,2.0,x",  # extra field ignored
        "a,1",  # too few fields
        "a,x,2.0",  # bad timestamp
        "a, 1,2.0",  # space in timestamp
        "a,+1,-2.5d",
        "a,1, 2.5 \r",
        "a,1,0x1p3",  # hexadecimal rejected
        "a,1,NaN",
        "a,1,-Infinity",
        "a,1,1e400",
        "a,9223372036854775808,1.0",  # out of bigint range
        "a,1,2.0,,,",
        ",,,",
        "",
        "a,1,inf",
        "a,1,1.e5",
        "a,1,.5",
        "a,1,.",
        "a,1,1.5f",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = with_reading_fields(df).collect()
    for line, row in zip(lines, got):
        reason, sid, ts, temp = parse_line(line)
        assert row["reason"] == reason, line
        if reason is None:
            assert (row["id"], row["timestamp"]) == (sid, ts), line
            assert (math.isnan(row["temperature"]) and math.isnan(temp)) or row["temperature"] == temp, line


def test_line_rule_matches_model_on_every_line(spark, odd_dir, sf001):
    for data_dir in (sf001, odd_dir):
        values = pq.read_table(f"{data_dir}/sensor_lines.parquet", columns=["value"]).column(0).to_pylist()
        df = spark.read.parquet(f"{data_dir}/sensor_lines.parquet").select("line_id", "value")
        got = {
            r["value"]: (r["reason"], r["id"], r["timestamp"], r["temperature"])
            for r in with_reading_fields(df).collect()
        }
        for v in set(values):
            reason, sid, ts, temp = parse_line(v)
            g = got[v]
            assert g[0] == reason, repr(v)
            if reason is None:
                assert g[1:3] == (sid, ts), repr(v)
                assert (math.isnan(g[3]) and math.isnan(temp)) or g[3] == temp, repr(v)


def test_double_text_is_shortest_java_form(spark, odd_dir, sf001):
    values = [1e7, 1e-4, 0.001, 9999999.0, 12.5, -0.0, 0.0, math.nan, math.inf, -math.inf, 100.0, 9.9e-4, 23.45]
    for data_dir in (sf001, odd_dir):
        values += pq.read_table(f"{data_dir}/readings.parquet", columns=["temperature"]).column(0).to_pylist()
    values = sorted(set(v for v in values if not math.isnan(v))) + [math.nan]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", double_text(F.col("v"))).collect():
        assert text == java_double_text(v), v
