"""Word counts of a stream of text lines, carried from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.scan import with_order_buckets
from kestrel.operators.text import running_word_count, word_count
from kestrel.streaming.state import StreamState


class WordBatches:
    """``foreachBatch`` writer of word counts below ``folder``.

    It keeps the total count of every word and, unless ``occurrences`` is off, writes one row for each
    occurrence with the word's count so far; batches must then come in arrival order.
    """

    def __init__(self, folder: str, occurrences: bool = True):
        self.state = StreamState(folder)
        self.occurrences = occurrences

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        batch = self.state.open(lines.sparkSession, batch_id)
        before = batch.table("totals", "word string, count bigint", ["word"])
        if self.occurrences:
            batch.emit("occurrences", running_word_count(with_order_buckets(lines, "line_id"), carried=before))
        new = batch.keep("new", word_count(lines))
        changed = new.unionByName(before.join(new.select("word"), "word", "left_semi")).groupBy("word").agg(F.sum("count").alias("count"))
        batch.change("totals", changed, ["word"])
        batch.commit()

    def running(self, spark: SparkSession) -> DataFrame:
        """All occurrences written so far: ``line_id, pos, word, count``."""
        return self.state.output(spark, "occurrences").drop("batch")

    def totals(self, spark: SparkSession) -> DataFrame:
        """The count of every word so far: ``word, count``."""
        return self.state.latest(spark).table("totals", "word string, count bigint", ["word"])
