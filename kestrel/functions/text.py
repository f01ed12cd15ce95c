"""String helpers with the exact semantics of the line-oriented jobs.

The jobs split text the way ``java.lang.String.split`` does with a one-character
delimiter: empty tokens before or between delimiters are kept, trailing empty tokens are
dropped, an empty string gives one empty token and a string made only of delimiters gives
none. Spark's ``split`` keeps trailing empty tokens, so the helpers below trim them first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(value: Column, delimiter: str) -> Column:
    """Split ``value`` on one literal character, dropping trailing empty tokens.

    ``"a  b "`` -> ``["a", "", "b"]``; ``" a"`` -> ``["", "a"]``; ``""`` -> ``[""]``;
    ``"  "`` -> ``[]``. A null value gives null.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    trimmed = F.rtrim(value, F.lit(delimiter))
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(delimiter), -1))
    )


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(value, "UTF-16BE")) / F.lit(2)).cast("int")


# The characters U+0000 to U+0020, which a JVM ``String.trim`` removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_control(value: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces and controls)."""
    return F.btrim(value, F.lit(CONTROL_AND_SPACE))


def double_text(value: Column) -> Column:
    """A double as text: shortest round-trip digits, at least one fraction digit.

    Magnitudes at or above 1e7 or below 1e-3 use ``d.dddE[-]n``; NaN, Infinity and -0.0
    are spelled out. This is Spark's own double-to-string cast, which follows the JVM's
    ``Double.toString``; JVMs from release 19 on always give the shortest digits.
    """
    return value.cast("string")


def strip_final_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.when(
        F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def strip_final_lf(text: Column) -> Column:
    return F.when(
        F.endswith(text, F.lit("\n")), F.substring(text, F.lit(1), F.length(text) - F.lit(1))
    ).otherwise(text)
