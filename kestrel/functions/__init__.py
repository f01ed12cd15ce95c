"""Column-level helpers shared by the operators."""

from kestrel.functions.readings import with_reading_fields
from kestrel.functions.text import (
    double_text,
    split_keep_inner,
    strip_control,
    utf16_length,
)

__all__ = [
    "double_text",
    "split_keep_inner",
    "strip_control",
    "utf16_length",
    "with_reading_fields",
]
