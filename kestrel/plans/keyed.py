"""Keyed-state and rolling jobs: one result row per reading, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import sources
from kestrel.operators import keyed, routing
from kestrel.operators.scan import Running, running
from kestrel.plans.common import ordered_readings, valid_lines
from kestrel.plans.ingest import VALID_SENSOR_LINES_SQL


def rolling_max_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid reading, its sensor's hottest reading so far (earliest wins ties, NaN hottest)."""
    return keyed.rolling_max_reading(valid_lines(spark, data_dir, ordered=True), order="line_id")


def rolling_reduce_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid reading, its own timestamp with its sensor's highest temperature so far."""
    return keyed.rolling_reduce_reading(valid_lines(spark, data_dir, ordered=True), order="line_id")


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid reading, the number of readings of its sensor so far."""
    return keyed.keyed_count(valid_lines(spark, data_dir, ordered=True), order="line_id")


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every 2nd valid reading of a sensor, the mean of its last 10 readings."""
    return keyed.count_window_avg(valid_lines(spark, data_dir, ordered=True), order="line_id", size=10, slide=2)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid readings numbered 1, 2, 3, ... in arrival order, with no key: ``line_id, n``."""
    rows = valid_lines(spark, data_dir, ordered=True)
    numbered = running(rows, [], "line_id", [Running("n", F.lit(1).cast("bigint"), "sum")])
    return numbered.select("line_id", "n")


def keyed_list_history(spark: SparkSession, data_dir: str, max_items: int = 10) -> DataFrame:
    """Per reading, the last ``max_items`` earlier temperatures of its sensor, oldest first."""
    return keyed.keyed_list_history(ordered_readings(spark, data_dir), order="seq", max_items=max_items)


def keyed_map_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the map state ``id -> temperature of its last arrival``."""
    return keyed.keyed_map_latest(sources.readings(spark, data_dir), order="seq")


def keyed_reducing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, its timestamp and the running sum of its sensor's temperatures."""
    return keyed.keyed_reducing_sum(ordered_readings(spark, data_dir), order="seq")


def split_connect_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings split at 30 degrees and merged back as ``line_id, id, temperature, status``."""
    labelled = routing.split_labels(valid_lines(spark, data_dir))
    return routing.status_column(routing.select_labels(labelled, "high", "low")).select(
        "line_id", "id", "temperature", "status"
    )


def side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with ``route``: ``high-temp`` above 30 degrees, else ``low-temp``."""
    rows = valid_lines(spark, data_dir).select("line_id", "id", "timestamp", "temperature")
    return routing.route_by_temperature(rows)


# DuckDB statements; each states what the job of the same name returns. NaN is tested
# through a text round trip, which DuckDB's column statistics cannot fold away.
KEYED_COUNT_SQL = f"""
SELECT line_id, id, count(*) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS count
FROM ({VALID_SENSOR_LINES_SQL})
"""

ROLLING_REDUCE_READING_SQL = f"""
SELECT line_id, id, timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS temperature
FROM ({VALID_SENSOR_LINES_SQL})
"""

ROLLING_MAX_READING_SQL = f"""
SELECT line_id, id, best.o AS max_line_id, best.ts AS timestamp, best.t AS temperature FROM (
  SELECT line_id, id,
         max({{'t': temperature, 'neg': -line_id, 'o': line_id, 'ts': timestamp}})
           OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS best
  FROM ({VALID_SENSOR_LINES_SQL}))
"""

RUNNING_COUNT_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY line_id) AS n FROM ({VALID_SENSOR_LINES_SQL})
"""

SIDE_OUTPUT_ROUTING_SQL = f"""
SELECT line_id, id, timestamp, temperature,
       CASE WHEN NOT isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) AND temperature > 30.0
            THEN 'high-temp' ELSE 'low-temp' END AS route
FROM ({VALID_SENSOR_LINES_SQL})
"""

SPLIT_CONNECT_UNION_SQL = f"""
SELECT line_id, id, temperature,
       CASE WHEN NOT isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) AND temperature > 30.0
            THEN 'high temp warning' ELSE 'normal' END AS status
FROM ({VALID_SENSOR_LINES_SQL})
"""

# DuckDB statements over ``readings``.
KEYED_REDUCING_SUM_SQL = """
SELECT seq, id, timestamp,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS temperature_sum
FROM readings
"""

KEYED_LIST_HISTORY_SQL = """
SELECT seq, id,
       coalesce(list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
                []::DOUBLE[]) AS history
FROM readings
"""

KEYED_MAP_LATEST_SQL = """
SELECT id, MAP([id], [arg_max(temperature, seq)]) AS latest FROM readings GROUP BY id
"""
