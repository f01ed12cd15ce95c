"""A topic landed as readings, each message once, with a ledger of the offsets that have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.offsets import POSITION, copy_changes, not_landed, offset_ranges
from kestrel.operators.parse import parse_messages
from kestrel.sources.topic import distinct_messages, message_text
from kestrel.streaming.state import StreamState

_LEDGER = "topic string, partition int, position bigint, change bigint"


class TopicIngestBatches:
    """``foreachBatch`` writer landing topic messages as readings and a quarantine, below ``folder``.

    An at-least-once landing may repeat a message in the same batch or in any later one. The ledger alone
    tells such copies from new messages, so no batch reads the messages written before it.
    """

    def __init__(self, folder: str):
        self.state = StreamState(folder)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        batch = self.state.open(messages.sparkSession, batch_id)
        ledger = batch.table("ledger", _LEDGER, POSITION)
        new = not_landed(batch.keep("landed", message_text(distinct_messages(messages))), ledger)
        rejected = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        columns = ["topic", "partition", "offset", "id", "timestamp", "temperature", rejected, "reason"]
        batch.emit("messages", parse_messages(new).select(*columns))

        before = ledger.withColumnRenamed("change", "_before")
        total = (F.col("change") + F.coalesce("_before", F.lit(0))).alias("change")
        touched = batch.keep("touched", copy_changes(messages).join(before, POSITION, "left").select(*POSITION, total))
        batch.change("ledger", touched.where("change <> 0"), POSITION, gone=touched.where("change = 0"))
        batch.commit()

    def readings(self, spark: SparkSession) -> DataFrame:
        """The valid messages so far: ``topic, partition, offset, id, timestamp, temperature``."""
        valid = self.state.output(spark, "messages").where("reason IS NULL")
        return valid.select("topic", "partition", "offset", "id", "timestamp", "temperature")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The other messages, with the rule that they fail: ``topic, partition, offset, value, reason``."""
        return self.state.output(spark, "messages").where("reason IS NOT NULL").select("topic", "partition", "offset", "value", "reason")

    def ledger(self, spark: SparkSession) -> DataFrame:
        """The landed offsets as ranges: ``topic, partition, first_offset, last_offset, copies``."""
        return offset_ranges(self.state.latest(spark).table("ledger", _LEDGER, POSITION))
