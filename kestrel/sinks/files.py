"""File outputs: routed tables, parse results with a quarantine, and text lines.

Each writer makes one pass over its input: several outputs of one job are written as
partitions of one write (``partitionBy``), so the source is scanned once. Writes use
``overwrite``, so a rerun replaces its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.parse import parse_outcome


def write_routes(rows: DataFrame, route: str, path: str, fmt: str = "parquet") -> None:
    """Write each value of ``route`` to its own folder ``<path>/<route>=<value>`` in one pass."""
    rows.write.mode("overwrite").partitionBy(route).format(fmt).save(path)


def write_parse_results(parsed: DataFrame, path: str, keep: list[str]) -> None:
    """Write typed readings and rejected lines of ``parse_lines`` output in one pass.

    ``<path>/outcome=reading`` holds ``keep`` plus ``id, timestamp, temperature``;
    ``<path>/outcome=rejected`` holds ``keep`` plus the raw ``value`` and ``reason``.
    Columns that do not apply to an outcome are null there.
    """
    tagged = parse_outcome(parsed).select(*keep, "id", "timestamp", "temperature", "value", "reason", "outcome")
    cleared = tagged.withColumn("value", F.when(F.col("outcome") == "rejected", F.col("value")))
    write_routes(cleared, "outcome", path)


def read_parse_results(spark, path: str, outcome: str) -> DataFrame:
    """Read one outcome (``reading`` or ``rejected``) written by ``write_parse_results``."""
    df = spark.read.parquet(f"{path.rstrip('/')}/outcome={outcome}")
    if outcome == "reading":
        return df.drop("value", "reason")
    return df.drop("id", "timestamp", "temperature")


def write_lines(rows: DataFrame, line: str, path: str) -> None:
    """Write one text line per row from the string column ``line``, replacing older output."""
    rows.select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def write_tagged_lines(rows: DataFrame, path: str, tag: str = "tag", line: str = "line") -> None:
    """Write tagged lines with one folder per tag (``<path>/<tag>=<value>``), replacing older output."""
    rows.select(tag, F.col(line).alias("value")).write.mode("overwrite").partitionBy(tag).text(path)
