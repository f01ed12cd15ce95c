"""Readers for landed tables, text files, landing folders and message topics."""

from kestrel.sources.tables import (
    documents,
    events_as_readings,
    readings,
    sensor_lines,
    sensor_messages,
    sensor_temp,
    table,
    word_lines,
)
from kestrel.sources.text import read_text_lines, stream_text_lines

__all__ = [
    "documents",
    "events_as_readings",
    "read_text_lines",
    "readings",
    "sensor_lines",
    "sensor_messages",
    "sensor_temp",
    "stream_text_lines",
    "table",
    "word_lines",
]
