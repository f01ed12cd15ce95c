"""A ledger of landed topic offsets: ranges per partition, with the number of copies that landed.

The ledger is kept as the positions where the number of copies changes, and by how much. A message
raises it at its offset and lowers it again behind. Changes of neighbouring messages cancel out, so a
partition that landed once and without gaps has two rows, however long it is. Ledgers of different
messages add up, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Running, running, with_order_buckets
from kestrel.session import stored

#: What identifies a row of the ledger.
POSITION = ["topic", "partition", "position"]


def copy_changes(messages: DataFrame) -> DataFrame:
    """The ledger of some messages: ``topic, partition, position, change``."""
    steps = F.array(
        F.struct(F.col("offset").alias("position"), F.lit(1).cast("long").alias("change")),
        F.struct((F.col("offset") + 1).alias("position"), F.lit(-1).cast("long").alias("change")),
    )
    changes = messages.select("topic", "partition", F.inline(steps))
    return changes.groupBy(*POSITION).agg(F.sum("change").alias("change")).where("change <> 0")


def offset_ranges(ledger: DataFrame) -> DataFrame:
    """The longest runs of offsets with equal copies: ``topic, partition, first_offset, last_offset, copies``.

    Offsets that are missing between a partition's lowest and highest have 0 copies.
    """
    points = with_order_buckets(stored(ledger), "position")
    before = [Running("copies", F.col("change"), "sum"), Running("first_offset", F.col("position"), "max")]
    ended = running(points, POSITION[:2], "position", before, exclusive=True).where("first_offset IS NOT NULL")
    return ended.select("topic", "partition", "first_offset", (F.col("position") - 1).alias("last_offset"), "copies")


def not_landed(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """The messages whose offset the ledger does not hold; no offset may occur twice among them."""
    # A message comes right behind what the ledger says of its own offset.
    held = ledger.select("topic", "partition", (F.col("position") * 2).alias("_place"), F.col("change").alias("_change"))
    asked = messages.select("*", (F.col("offset") * 2 + 1).alias("_place"), F.lit(0).cast("long").alias("_change"))
    line = with_order_buckets(asked.unionByName(held, allowMissingColumns=True), "_place")
    copies = running(line, ["topic", "partition"], "_place", [Running("_copies", F.col("_change"), "sum")])
    return copies.where("offset IS NOT NULL AND _copies = 0").select(*messages.columns)
