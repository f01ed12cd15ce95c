"""Window jobs: processing-time and event-time windows, watermarks and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import sources
from kestrel.operators import lateness, windows
from kestrel.operators.delivery import tagged_lines
from kestrel.operators.udf import average_aggregate, mergeable_aggregate
from kestrel.plans.common import ordered_readings, valid_lines
from kestrel.plans.ingest import VALID_SENSOR_LINES_SQL
from kestrel.session import stored


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per sensor per 15 s of arrival time."""
    rows = valid_lines(spark, data_dir, keep=("arrived_at",))
    return windows.tumbling_count(rows, clock="arrived_at", size="15 seconds")


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor per 15 s of arrival time, timestamp of the first arrival."""
    rows = valid_lines(spark, data_dir, keep=("line_id", "arrived_at"))
    return windows.tumbling_sum(rows, clock="arrived_at", size="15 seconds")


def tumbling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole-window function per sensor and 15 s of arrival time: ``id, window_end_ms, count``."""
    rows = valid_lines(spark, data_dir, keep=("line_id", "arrived_at"))
    return windows.apply_window_function(
        rows,
        windows.count_rows_per_window,
        "id string, window_end_ms bigint, count int",
        columns=["line_id"],
        clock="arrived_at",
        size="15 seconds",
    )


def window_avg_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and 15 s of arrival time through a user aggregate.

    The mean is computed by a user-defined mergeable aggregate (create, add, merge,
    result), the way a custom aggregate function runs per key and window: partial
    accumulators per task, merged per sensor and window. NaN readings make the mean NaN.
    Columns: ``id, window_start, window_end, avg_temperature``.
    """
    rows = valid_lines(spark, data_dir, keep=("arrived_at",)).select(
        "id", F.window("arrived_at", "15 seconds").alias("w"), "temperature"
    )
    rows = rows.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "temperature")
    means = mergeable_aggregate(
        rows, ["id", "window_start", "window_end"], ["temperature"], average_aggregate("temperature"), "double"
    )
    return means.withColumnRenamed("result", "avg_temperature")


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and temperature statistics per sensor and hour of event time.

    Partial results per 15 s are written to a table first, and the hours are built from that table alone, as
    any longer window can be.
    """
    partials = stored(windows.partial_stats(sources.readings(spark, data_dir)))
    hours = windows.roll_up(partials, 3600)
    return hours.select("id", F.try_multiply("slot", F.lit(3600).cast("long")).alias("window_start"), *windows.STATISTICS)


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 15 s event-time windows sliding by 5 s."""
    return windows.sliding_count(sources.readings(spark, data_dir), size=15, slide=5)


def event_window_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coldest whole reading per sensor per 15 s of event time, lateness ignored."""
    return windows.coldest_per_window(sources.readings(spark, data_dir), size=15, order="seq")


def events_daily_min_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coldest reading per sensor per UTC day of the shared events table."""
    rows = sources.events_as_readings(sources.table(spark, data_dir, "events"))
    return windows.coldest_per_window(rows, size=86400, order="seq")


def daily_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, NaN readings, min/max/mean temperature."""
    return windows.daily_stats(sources.readings(spark, data_dir))


def approx_window_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor per hour."""
    return windows.window_quantiles(sources.readings(spark, data_dir), size=3600)


def watermark_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and the 2 s bounded-out-of-orderness watermark of every valid reading."""
    rows = valid_lines(spark, data_dir, ordered=True)
    return lateness.with_watermark_column(rows, "line_id", delay_ms=2000).select(
        "line_id", "id", "event_time_ms", "watermark_ms"
    )


def watermark_ascending_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that break an ascending-time promise, with the highest earlier timestamp."""
    return lateness.ascending_violations(ordered_readings(spark, data_dir), order="seq")


def lateness_class_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's window, watermark and class (on_time, refire, late)."""
    classified = lateness.classify_lateness(ordered_readings(spark, data_dir), "seq", 15, 2000, 60_000)
    return classified.select("seq", "id", "window_start", "watermark_ms", "class")


def _classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.classify_lateness(
        valid_lines(spark, data_dir, ordered=True, keep=("line_id", "source")), "line_id", 15, 2000, 60_000)


def event_window_min_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window with 1 min allowed lateness, plus late rows."""
    return lateness.coldest_with_lateness(_classified_lines(spark, data_dir), order="line_id")


def late_rate_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: valid readings, late readings and their share."""
    return lateness.late_rate(_classified_lines(spark, data_dir), "source")


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each window with late readings, the coldest reading that ``event_window_min_late`` wrote and the right one."""
    return lateness.late_corrections(_classified_lines(spark, data_dir))


def tagged_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lateness window job's rows as tagged text lines: ``tag, id, window_start, trigger, line``."""
    return tagged_lines(event_window_min_late(spark, data_dir)).select(
        "tag", "id", "window_start", "trigger", "line"
    )


# DuckDB statements; each states what the job of the same name returns.
EVENT_WINDOW_MIN_BY_SQL = """
SELECT id, window_start, window_start + 15 AS window_end, c.o AS seq, c.ts AS timestamp, c.t AS temperature
FROM (SELECT id, timestamp - (((timestamp % 15) + 15) % 15) AS window_start,
             min({'t': temperature, 'o': seq, 'ts': timestamp}) AS c
      FROM readings GROUP BY 1, 2)
"""

# ``nan`` is spelled through a text round trip so that DuckDB's column statistics, which
# leave NaN out, cannot fold the test away.
DAILY_WINDOW_STATS_SQL = """
WITH r AS (SELECT id, timestamp, temperature, isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) AS nan
           FROM readings)
SELECT id, CAST(to_timestamp(timestamp - (((timestamp % 86400) + 86400) % 86400)) AS DATE) AS day,
       count(*) AS readings,
       sum(CASE WHEN nan THEN 1 ELSE 0 END) AS nan_readings,
       min(CASE WHEN NOT nan THEN temperature END) AS min_temperature,
       max(CASE WHEN NOT nan THEN temperature END) AS max_temperature,
       avg(CASE WHEN NOT nan THEN temperature END) AS avg_temperature
FROM r GROUP BY 1, 2
"""

SLIDING_COUNT_SQL = """
SELECT id, s AS window_start, s + 15 AS window_end, count(*) AS count
FROM (SELECT id, unnest([p - 10, p - 5, p]) AS s
      FROM (SELECT id, timestamp - (((timestamp % 5) + 5) % 5) AS p FROM readings))
GROUP BY 1, 2
"""

WATERMARK_ASCENDING_CHECK_SQL = """
SELECT seq, id, timestamp, max_before FROM (
  SELECT seq, id, timestamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM readings)
WHERE timestamp < max_before
"""

LATENESS_CLASS_PER_ROW_SQL = """
SELECT seq, id, window_start, watermark_ms,
       CASE WHEN watermark_ms IS NULL OR watermark_ms < end_ms - 1 THEN 'on_time'
            WHEN watermark_ms < end_ms - 1 + 60000 THEN 'refire' ELSE 'late' END AS class
FROM (
  SELECT seq, id,
         (timestamp * 1000 - (((timestamp * 1000) % 15000) + 15000) % 15000) // 1000 AS window_start,
         timestamp * 1000 - (((timestamp * 1000) % 15000) + 15000) % 15000 + 15000 AS end_ms,
         max(timestamp * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark_ms
  FROM readings)
"""


WATERMARK_ASSIGN_SQL = f"""
SELECT line_id, id, timestamp * 1000 AS event_time_ms,
       max(timestamp * 1000) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
         AS watermark_ms
FROM ({VALID_SENSOR_LINES_SQL})
"""

# DuckDB statement over ``readings``: hourly statistics straight from the readings.
SENSOR_HOURLY_ROLLUP_SQL = """
SELECT id, (CAST(floor(timestamp / 3600.0) AS BIGINT)) * 3600 AS window_start, count(*) AS readings,
  count(*) FILTER (CAST(temperature AS VARCHAR) = 'nan') AS nan_readings,
  min(temperature) FILTER (CAST(temperature AS VARCHAR) <> 'nan') AS min_temperature,
  max(temperature) FILTER (CAST(temperature AS VARCHAR) <> 'nan') AS max_temperature,
  avg(temperature) FILTER (CAST(temperature AS VARCHAR) <> 'nan') AS avg_temperature
FROM readings GROUP BY ALL
"""
