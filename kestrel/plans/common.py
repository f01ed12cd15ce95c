"""Inputs shared by the jobs: parsed sensor lines and bucketed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import sources
from kestrel.operators.parse import parse_lines, valid_readings
from kestrel.operators.scan import BUCKET, with_order_buckets


def parsed_lines(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Every sensor line with its parse result (``parse_lines``).

    With ``ordered`` the lines carry arrival buckets of ``line_id`` for the ordered scans.
    """
    lines = sources.sensor_lines(spark, data_dir)
    if ordered:
        lines = with_order_buckets(lines, "line_id")
    return parse_lines(lines)


def valid_lines(
    spark: SparkSession, data_dir: str, ordered: bool = False, keep: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """The valid readings of the sensor lines: the ``keep`` columns, then ``id, timestamp, temperature``.

    Only the columns asked for are read from storage. With ``ordered`` the arrival
    bucket is kept too.
    """
    parsed = parsed_lines(spark, data_dir, ordered)
    columns = list(keep) + ([BUCKET] if BUCKET in parsed.columns else [])
    return valid_readings(parsed, keep=columns)


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``readings`` table with arrival buckets of ``seq``."""
    return with_order_buckets(sources.readings(spark, data_dir), "seq")
