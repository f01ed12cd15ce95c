"""Cluster vectors around centroids; the nearest centroid comes from a threshold algorithm.

For each dimension the centroids lie in a list sorted by their value there. A vector walks all lists
outward from its own values, one entry of each list at a time, and the exact distance is taken to every
centroid that turns up for the first time. The distances of the last entries to the vector, squared and
summed, bound every centroid that has not turned up: once this sum exceeds the best exact distance, the
search is over. Equal bounds are searched on, since a tie goes to the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import durable
from kestrel.session import ensure_importable


def cluster(
    embeddings: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """One row per usable vector (``vec_id, embedding``): its cluster and how well the clusters fit.

    Usable vectors have ``width`` components, none of them null or not finite; others give no row. Each
    component is multiplied by ``scale`` and rounded down. The first centroids are the ``count`` vectors
    whose ``vec_id`` has the smallest hash with ``seed`` (fewer, if there are fewer vectors). A round
    assigns all vectors and moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays. ``distance`` is the squared distance to the final centroid, ``cluster_inertia`` its
    sum over the cluster and ``inertia`` over all. Rows that repeat a ``vec_id`` are vectors of their
    own; rows without one are clustered, but start no cluster. An empty table gives no rows.

    The table is read once for each round. Of every round the Spark driver gets one row per centroid and
    dimension.
    """
    spark = embeddings.sparkSession
    ensure_importable(spark)
    vectors = embeddings.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    whole = vectors.mapInArrow(partial(_whole, width=width, scale=scale), f"vec_id {id_type}, vector array<bigint>")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.where("vec_id IS NOT NULL").orderBy(place, "vector").limit(count).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)

    for _ in range(rounds if len(first) else 0):
        sums = vectors.mapInArrow(partial(_sums, centroids=centroids, scale=scale), "cluster int, sums array<bigint>")
        totals = np.zeros((len(first), width + 1), object)
        for r in sums.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).collect():
            totals[r["cluster"], r["pos"]] = int(r["sum"])
        for number, total in enumerate(totals):
            if total[-1]:
                centroids[number] = total[:-1] // total[-1]

    assigned = durable(
        vectors.mapInArrow(partial(_assigned, centroids=centroids, scale=scale), f"vec_id {id_type}, cluster int, distance bigint")
    )
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    fit = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    fit = spark.createDataFrame(fit, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per centroid.
    return assigned.join(F.broadcast(fit), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the number of the nearest centroid, and its squared distance."""
    rows, width = vectors.shape
    far = np.int64(1) << 31
    order = np.argsort(centroids, axis=0, kind="stable")
    # Both ends of each list are closed by a value that is farther away than any centroid.
    ends = np.full((1, width), far)
    lists = np.concatenate([-ends, np.take_along_axis(centroids, order, axis=0), ends])
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in range(width)], axis=1)
    below = above - 1
    dimensions = np.arange(width)
    seen = np.zeros((rows, len(centroids)), bool)
    best, number = np.full(rows, np.iinfo(np.int64).max), np.zeros(rows, np.int64)
    active = np.arange(rows)
    while len(active):
        own, low, high = vectors[active], below[active], above[active]
        down, up = own - lists[low, dimensions], lists[high, dimensions] - own
        nearer_below = down <= up
        entry = np.where(nearer_below, low, high)
        below[active], above[active] = low - nearer_below, high + ~nearer_below
        # Exact distances to the centroids that turn up for the first time.
        new = np.zeros((len(active), len(centroids)), bool)
        new[np.arange(len(active))[:, None], order[entry - 1, dimensions]] = True
        new &= ~seen[active]
        seen[active] |= new
        exact = np.full(new.shape, np.iinfo(np.int64).max)
        for c in np.flatnonzero(new.any(axis=0)):
            gap = own[new[:, c]] - centroids[c]
            exact[new[:, c], c] = np.einsum("ij,ij->i", gap, gap)
        candidate = exact.argmin(axis=1)
        distance = exact[np.arange(len(active)), candidate]
        better = (distance < best[active]) | ((distance == best[active]) & (candidate < number[active]))
        best[active[better]], number[active[better]] = distance[better], candidate[better]
        frontier = np.minimum(down, up)
        going_on = (np.einsum("ij,ij->i", frontier, frontier) <= best[active]) & ~seen[active].all(axis=1)
        active = active[going_on]
    return number, best


def _usable(batch: pa.RecordBatch, width: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """The ids and scaled components of a batch's usable vectors."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), width), False))
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    if scaled.size and np.abs(scaled).max() >= 2**30 / width**0.5:
        raise ValueError("squared distances between these vectors do not fit 64 bits; use a smaller scale")
    return batch.column(0).filter(pa.array(finite)), scaled.astype(np.int64)


def _whole(batches: Iterator[pa.RecordBatch], width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = _usable(batch, width, scale)
        offsets = pa.array(np.arange(0, vectors.size + 1, width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel()))], names=["vec_id", "vector"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Per centroid the sum of a task's vectors in each dimension, and their number at the end."""
    count, width = centroids.shape
    sums = np.zeros((count, width + 1), np.int64)
    for batch in batches:
        _, vectors = _usable(batch, width, scale)
        number, _ = nearest(vectors, centroids)
        for c in range(count):
            own = vectors[number == c]
            sums[c, :-1] += own.sum(axis=0)
            sums[c, -1] += len(own)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = _usable(batch, centroids.shape[1], scale)
        number, distance = nearest(vectors, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])
