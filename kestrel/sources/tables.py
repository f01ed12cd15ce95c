"""Readers for the landed Parquet tables.

Every reader takes the folder holding the tables and returns a DataFrame with only the
columns the jobs use, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor text lines: ``line_id, source, arrived_at, value``."""
    return table(spark, data_dir, "sensor_lines").select("line_id", "source", "arrived_at", "value")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: ``seq, id, timestamp, temperature``."""
    return table(spark, data_dir, "readings").select("seq", "id", "timestamp", "temperature")


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed copy of the sensor topic: ``topic, partition, offset, timestamp, key, value``."""
    return table(spark, data_dir, "sensor_messages").select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of word files: ``line_id, file, line_no, value``."""
    return table(spark, data_dir, "word_lines").select("line_id", "file", "line_no", "value")


def sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current content of the SQL table ``sensor_temp``: ``id, temp``."""
    return table(spark, data_dir, "sensor_temp").select("id", "temp")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared documents: ``doc_id, text``."""
    return table(spark, data_dir, "documents").select("doc_id", "text")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Map the shared ``events`` table onto the reading frame ``seq, id, timestamp, temperature``.

    ``id`` is ``'sensor_' || user_id``; ``timestamp`` is ``ts`` (a wall-clock timestamp
    read as UTC) in whole epoch seconds; ``temperature`` is ``value``; ``seq`` is
    ``event_id``. Rows missing any of these are left out.
    """
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(ts AS TIMESTAMP_NTZ))")
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
        )
        .select(
            F.col("event_id").alias("seq"),
            F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
            seconds.cast("bigint").alias("timestamp"),
            F.col("value").cast("double").alias("temperature"),
        )
    )
