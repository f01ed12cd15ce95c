"""Ingest jobs over raw sensor lines: parsing, reject reports and one-pass line views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import sources
from kestrel.operators.parse import reject_counts
from kestrel.operators.text import line_views
from kestrel.operators.udf import id_length_batch, rich_map
from kestrel.plans.common import parsed_lines, valid_lines


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid sensor lines: ``line_id, id, timestamp, temperature``."""
    return valid_lines(spark, data_dir).select("line_id", "id", "timestamp", "temperature")


def reject_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail parsing, per landing file and first failing rule: ``source, reason, lines``."""
    return reject_counts(parsed_lines(spark, data_dir), "source")


def sensor_text_basics(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Line lengths, comma fields, and the lines of one sensor, from one scan of the raw lines."""
    return line_views(sources.sensor_lines(spark, data_dir), sensor)


def rich_map_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading's ``line_id, id, id_length``, mapped with per-task setup and teardown."""
    rows = valid_lines(spark, data_dir).select("line_id", "id")
    return rich_map(rows, id_length_batch, "line_id bigint, id string, id_length int")


# DuckDB statement of the parse rule over the raw table ``sensor_lines``: the valid readings
# with their arrival columns. Other statements over valid readings start from it.
VALID_SENSOR_LINES_SQL = r"""
WITH f AS (
  SELECT line_id, source, arrived_at,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS fields
  FROM sensor_lines
), p AS (
  SELECT line_id, source, arrived_at, fields[1] AS id, fields[2] AS ts_text,
         regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS temp_text,
         len(fields) AS n
  FROM f
)
SELECT line_id, source, arrived_at, id, CAST(ts_text AS BIGINT) AS timestamp,
       CAST(regexp_replace(temp_text, '[fFdD]$', '') AS DOUBLE) AS temperature
FROM p
WHERE n >= 3
  AND regexp_full_match(ts_text, '[+-]?[0-9]+')
  AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
  AND regexp_full_match(temp_text, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
"""

# What ``parse_sensor_lines`` returns.
PARSED_SENSOR_LINES_SQL = f"SELECT line_id, id, timestamp, temperature FROM ({VALID_SENSOR_LINES_SQL})"

__all__ = [
    "PARSED_SENSOR_LINES_SQL",
    "VALID_SENSOR_LINES_SQL",
    "parse_sensor_lines",
    "reject_line_report",
    "rich_map_id_length",
    "sensor_text_basics",
]
