"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each end of a link (columns ``a, b``): the smallest node it is joined to.

    Each pass hands every node the smallest root among its neighbours, then lets it take over its
    root's root, so long chains shrink by half. Both steps are grouped minima, which Spark combines
    before the shuffle, so a node with very many links is no burden to one task.
    """
    both = durable(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    lowest = both.groupBy("a").agg(F.min("b").alias("b"))
    roots = durable(lowest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        offers = both.join(roots.select(F.col("node").alias("b"), "root"), "b").select(F.col("a").alias("node"), "root")
        nearest = offers.union(roots.select("node", "root")).groupBy("node").agg(F.min("root").alias("near"))
        above = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = (
            nearest.join(above, "near").join(roots, "node")
            .select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("changed"))
        )
        moved = durable(moved)
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots
