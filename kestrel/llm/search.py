"""Exact top-k search by inner product, in three phases with a uniform threshold.

Vectors lie in blocks. Each block first reports only its few best scores for each query. The k-th best
of all reported scores is a safe cutoff: no result scores less. Only blocks whose reports end
above the cutoff can hold more, and those give all their entries down to it, k at most. The entries
of both phases are then ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.corpus import durable
from kestrel.session import ensure_importable

BLOCK_ROWS = 1024
QUERY_ROWS = 2048
#: Scores that a block reports for each query at first.
FIRST_SCORES = 3
_SCORES = "query_id long, block long, vec_id long, score long, last boolean"


def scaled(embedding: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(embedding.isNotNull() & finite, F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best vectors other than itself.

    Both frames hold ``vec_id`` and ``vector``, an array of whole numbers; missing trailing
    components count as 0. Equal scores rank by smaller ``vec_id``. A query gets fewer rows if there
    are fewer vectors, and rows without a ``vec_id`` take no part.
    """
    ensure_importable(vectors.sparkSession)
    vectors, queries = (x.select("vec_id", "vector").where("vec_id IS NOT NULL") for x in (vectors, queries))
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    # Each block of vectors meets each block of queries once.
    left = vectors.withColumn("block", _own(blocks)).withColumn("query_block", _every(query_blocks))
    right = queries.withColumn("query_block", _own(query_blocks)).withColumn("block", _every(blocks))
    cell = ["block", "query_block"]

    first = durable(
        left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(lambda v, q: _best(v, q, min(FIRST_SCORES, k)), _SCORES)
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    open_blocks = (
        first.where("last").join(cutoffs, "query_id", "left").where("cutoff IS NULL OR score >= cutoff")
        .select(F.col("query_id").alias("vec_id"), "block")
    )
    again = right.join(open_blocks, ["vec_id", "block"]).select(*[F.col(c).alias(c) for c in ("vec_id", "vector", *cell)])
    more = left.groupBy(*cell).cogroup(again.groupBy(*cell)).applyInPandas(lambda v, q: _best(v, q, k), _SCORES)
    found = first.unionByName(more).select("query_id", "vec_id", "score").distinct()
    return (
        found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _own(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best vectors of a block for each query; ``last`` marks the lowest if more are left."""
    if vectors.empty or queries.empty:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "block", "vec_id", "score")} | {"last": pd.Series(dtype=bool)})
    vectors = vectors.sort_values("vec_id")
    width = max(map(len, [*vectors["vector"], *queries["vector"]]))
    left, right = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
    # Floating point is exact below 2^53 and much faster.
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2**53:
        scores = (right.astype(float) @ left.astype(float).T).astype(np.int64)
    else:
        scores = right @ left.T
    ids, block, rows = vectors["vec_id"].to_numpy(), int(vectors["block"].iloc[0]), []
    for query, own in zip(queries["vec_id"].to_numpy(), scores):
        others = np.flatnonzero(ids != query)
        best = others[np.argsort(-own[others], kind="stable")[:count]]
        last = np.zeros(len(best), bool)
        last[-1:] = len(others) > len(best)
        rows.append(pd.DataFrame({"query_id": query, "block": block, "vec_id": ids[best], "score": own[best], "last": last}))
    return pd.concat(rows)
