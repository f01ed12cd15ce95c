"""The sensor-line rule: when a text line is a reading, and which reading it is.

A line is meant as ``id,timestamp,temperature`` with no header and no quoting. It is
split on commas with trailing empty fields dropped (``split_keep_inner``). It is valid when

* it has at least three fields (else reason ``fields``);
* field 2 is an optional ``+``/``-`` and ASCII digits, within the bigint range, with
  nothing else (else reason ``timestamp``);
* field 3, after removing leading and trailing characters up to U+0020, is a decimal
  number (optional sign; digits, a point or both with at least one digit; optional
  exponent; optional ``d``/``D``/``f``/``F`` suffix), or ``NaN``/``Infinity`` with an
  optional sign (else reason ``temperature``). Hexadecimal forms are rejected.

Further fields are ignored. Field 1 is the sensor id, kept exactly (case, spaces, Unicode).
These are the inputs the JVM's ``Long.parseLong`` and ``Double.parseDouble`` accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import split_keep_inner, strip_control

# Whole-field patterns. ``\z`` (not ``$``) so that a trailing line terminator never passes.
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
TEMPERATURE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"

#: Reject reasons, in the order they are tested.
REASONS = ("fields", "timestamp", "temperature")


def with_reading_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, timestamp, temperature, reason`` to every line; ``reason`` is null for a valid one.

    The split is projected once and the fields read from it in a second projection;
    Spark keeps the two projections apart because the split is not cheap, so each line
    is split only once.
    """
    split = lines.select("*", split_keep_inner(F.col(value), ",").alias("_fields"))
    texts = split.select(
        "*",
        F.size("_fields").alias("_n"),
        F.get(F.col("_fields"), 1).alias("_ts_text"),
        strip_control(F.get(F.col("_fields"), 2)).alias("_temp_text"),
    )
    ts = F.when(F.col("_ts_text").rlike(TIMESTAMP_PATTERN), F.col("_ts_text").try_cast("bigint"))
    temp = F.when(F.col("_temp_text").rlike(TEMPERATURE_PATTERN), F.col("_temp_text").try_cast("double"))
    typed = texts.select("*", F.get(F.col("_fields"), 0).alias("id"), ts.alias("timestamp"), temp.alias("temperature"))
    reason = (
        F.when(F.col("_n") < 3, F.lit("fields"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(F.col("temperature").isNull(), F.lit("temperature"))
    )
    return typed.select(*lines.columns, "id", "timestamp", "temperature", reason.alias("reason"))
