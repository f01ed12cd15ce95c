"""Ingest raw sensor lines as typed readings, with a quarantine for lines that do not parse.

The rule itself is in ``kestrel.functions.readings``. Parsing is a projection, so it runs
inside whole-stage code generation next to the scan, and a bad line never stops the job
unless the strict mode is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.readings import with_reading_fields

READING_COLUMNS = ["id", "timestamp", "temperature"]


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, timestamp, temperature, reason`` to every line; ``reason`` is null when valid."""
    return with_reading_fields(lines, value)


def parse_messages(messages: DataFrame) -> DataFrame:
    """``parse_lines`` of topic messages with text bodies; a null body is rejected as ``body``.

    The broker time is kept as ``broker_ts``; ``timestamp`` is the reading's own.
    """
    parsed = parse_lines(messages.withColumnRenamed("timestamp", "broker_ts"))
    return parsed.withColumn("reason", F.when(F.col("value").isNull(), F.lit("body")).otherwise(F.col("reason")))


def rows_where(parsed: DataFrame, condition: F.Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``parsed`` where ``condition`` holds.

    The rows pass through a zero-or-one-element array (``inline``) instead of a
    ``where``: Spark would push a plain filter on ``reason`` below the parse projection
    and split every line once for the filter and again for the fields. A generator's
    input is evaluated above the projection, so each line is split once.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(F.inline(packed))


def valid_readings(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The valid lines of ``parse_lines`` output as readings, with the ``keep`` columns first.

    By default every input column except the raw text and the reason is kept.
    """
    if keep is None:
        keep = [c for c in parsed.columns if c not in ("value", "reason", *READING_COLUMNS)]
    return rows_where(parsed, F.col("reason").isNull(), [*keep, *READING_COLUMNS])


def rejected_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The lines of ``parse_lines`` output that failed, with their ``reason``."""
    if keep is None:
        keep = [c for c in parsed.columns if c not in ("reason", *READING_COLUMNS)]
    return rows_where(parsed, F.col("reason").isNotNull(), [*keep, "reason"])


def require_valid(parsed: DataFrame, label: str = "line_id") -> DataFrame:
    """Strict mode: fail the job at the first line that does not parse."""
    failure = F.raise_error(
        F.concat(F.lit("unparseable sensor line "), F.col(label).cast("string"), F.lit(": "), F.col("reason"))
    )
    checked = F.when(F.col("reason").isNull(), F.array(F.struct(*[F.col(c) for c in parsed.columns]))).otherwise(
        failure
    )
    return parsed.select(F.inline(checked))


def reject_counts(parsed: DataFrame, by: str = "source") -> DataFrame:
    """Number of failing lines per ``by`` value and reason: ``<by>, reason, lines``."""
    return (
        rejected_lines(parsed, keep=[by])
        .groupBy(by, "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def parse_outcome(parsed: DataFrame) -> DataFrame:
    """Tag each line ``reading`` or ``rejected`` in ``outcome`` for a one-pass split write."""
    return parsed.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("rejected"))
    )
