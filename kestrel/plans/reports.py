"""Reports that bring several results over the same readings together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import alerts, lateness
from kestrel.plans.alerts import JUMP_THRESHOLD, RISE_INTERVAL_S
from kestrel.plans.common import valid_lines
from kestrel.session import stored

_DAY_US = 86_400_000_000


def _utc_day(micros: Column) -> Column:
    """The UTC day of a time in epoch microseconds, whatever the session's time zone."""
    days = F.call_function("div", micros - F.pmod(micros, F.lit(_DAY_US)), F.lit(_DAY_US))
    return F.date_from_unix_date(days.cast("int"))


def sensor_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, late ones, temperature range, last temperature, jump and rise alerts.

    Readings count on the day they arrived, alerts on the day they were raised, which may have no readings.
    The lines are parsed and put in arrival order once, for the lateness classes and the alerts.
    """
    rows = valid_lines(spark, data_dir, ordered=True, keep=("line_id", "arrived_at"))
    rows = stored(rows.withColumn("_clock_us", F.unix_micros("arrived_at")).drop("arrived_at"))
    classified = lateness.classify_lateness(rows, "line_id")
    number = F.when(~F.isnan("temperature"), F.col("temperature"))
    readings = classified.groupBy("id", _utc_day(F.col("_clock_us")).alias("day")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("class") == lateness.LATE).alias("late_readings"),
        F.min(number).alias("min_temperature"),
        F.max(number).alias("max_temperature"),
        F.max_by("temperature", "line_id").alias("last_temperature"),
    )
    raised = alerts.alert_rows(alerts.alert_runs(rows, "_clock_us", RISE_INTERVAL_S * 1_000_000, JUMP_THRESHOLD))
    counts = raised.groupBy("id", _utc_day(F.col("alert_at")).alias("day")).agg(
        F.count_if(F.col("kind") == "jump").alias("jump_alerts"), F.count_if(F.col("kind") == "rise").alias("rise_alerts")
    )
    report = readings.join(counts, ["id", "day"], "full_outer")
    return report.fillna(0, ["readings", "late_readings", "jump_alerts", "rise_alerts"])
