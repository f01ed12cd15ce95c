"""Text-file sources: bounded line files and a landing folder read as a stream.

A line keeps its place through ``file`` (the file path), ``offset`` (the split start) and
``line_no`` within the split, which together give an arrival order without moving all lines
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``.

    Columns: ``file``, ``split_start``, ``position`` (a per-task increasing id), ``value``.
    Sorting by ``(file, split_start, position)`` restores the order of lines in the files.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value"),
    )


def stream_text_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``landing_dir`` as an unbounded stream of lines (``file, value``).

    Files are taken in modification-time order; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file"), "value")
