"""Find near-duplicate documents: Jaccard similarity of their sets of five-word shingles.

Documents with equal sets are one node. Each node's MinHash signature is cut into bands; nodes that
share a band are linked. All bands have the greatest length at which pairs at the threshold still
meet with the wanted recall. Candidates are then verified exactly. Each connected group of them is
dealt into blocks, and one task compares one pair of blocks, so a group of any size spreads over many
tasks and no list of all its pairs is ever made. A node goes only to the blocks in which another node
shares a band with it, so a large group of loosely linked nodes is not compared all with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.corpus import durable, in_slices, whole_text
from kestrel.session import ensure_importable

SHINGLE_WORDS = 5
TREES, TREE_DEPTH = 32, 8
#: Nodes of a candidate group that one block holds, about.
BLOCK_NODES = 512
#: Shingles whose minima are taken at a time, and columns of a block's matrix.
_SLICE = 1 << 18
_COLUMNS = 1 << 13

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 31, TREES * TREE_DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, TREES * TREE_DEPTH, dtype=np.uint32)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest trie prefix at which pairs of similarity ``threshold`` meet with chance ``recall``."""
    depth = TREE_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingles of all texts one after the other, and their number by text.

    Words are what white space separates. A text of one to four words is one shingle; a text of
    none has no shingle.
    """
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.array([x for w in words for x in w], dtype=object)
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    padded = np.concatenate([hashed, np.zeros(SHINGLE_WORDS, np.uint64)])
    starts = np.cumsum(counts) - counts
    number = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + starts[text]
    inside = starts[text] + counts[text]
    shingles = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = _mixed(shingles + np.where(at + k < inside, padded[at + k], np.uint64(k)))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[first], np.bincount(text[first], minlength=len(texts))


def signatures(shingles: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """MinHash signatures of ``TREES * depth`` minima, a row for each set; none may be empty."""
    ends = np.cumsum(sizes)
    out = np.empty((len(sizes), TREES * depth), np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    a = 0
    while a < len(sizes):
        begin = ends[a] - sizes[a]
        b = max(a + 1, int(np.searchsorted(ends, begin + _SLICE, side="right")))
        part, at = low[begin : ends[b - 1]], (ends - sizes)[a:b] - begin
        for i, (factor, mask) in enumerate(zip(_FACTORS[: TREES * depth], _MASKS)):
            out[a:b, i] = np.minimum.reduceat((part ^ mask) * factor, at)
        a = b
    return out


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document (``doc_id, text``): ``doc_id, class_id, n_links``.

    ``class_id`` is the smallest ``doc_id`` that the document is joined to, over any number of links
    of similarity ``threshold`` or more; ``n_links`` counts its own links, copies included. Texts
    without words, null ones too, are copies of each other and near to nothing else. Rows without a
    ``doc_id`` are left out; rows that repeat one count as copies.
    """
    ensure_importable(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    depth = prefix_length(threshold, recall)
    signed = durable(texts.mapInArrow(lambda rows: _sign(rows, depth), "doc_id long, set_id binary, prefixes array<long>"))
    nodes = durable(
        signed.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"))
    )
    groups = connected_components(_candidates(nodes))
    checked = durable(_verified(texts, nodes, groups, threshold, depth))
    classes = connected_components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    result = (
        nodes.join(links, "node", "left").join(classes, "node", "left")
        .select(
            "set_id", F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.select("doc_id", "set_id").join(result, "set_id").select("doc_id", "class_id", "n_links")


def _sign(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """For each text an identifier of its shingle set and its prefix in each trie."""
    tree = np.arange(TREES, dtype=np.uint64)
    for batch in in_slices(batches, 1):
        shingles, sizes = shingle_sets(batch.column(1).to_pylist())
        some = np.flatnonzero(sizes)
        ends = np.cumsum(sizes)
        minima = signatures(shingles, sizes[some], depth).reshape(len(some), TREES, depth)
        keys = np.broadcast_to(_mixed(tree + np.uint64(1)), (len(some), TREES))
        for level in range(depth):
            keys = _mixed(keys + minima[:, :, level])
        identifiers = [b""] * len(sizes)
        prefixes: list = [None] * len(sizes)
        for row, i in enumerate(some.tolist()):
            own = shingles[ends[i] - sizes[i] : ends[i]]
            # Two sums over differently mixed shingles and the size tell sets apart.
            identifiers[i] = np.array([own.sum(), _mixed(own ^ np.uint64(1)).sum(), len(own)], np.uint64).tobytes()
            prefixes[i] = keys[row].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(identifiers, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
            names=["doc_id", "set_id", "prefixes"],
        )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` from each node to the smallest one with which it shares a prefix."""
    leaves = nodes.select("node", F.explode("prefixes").alias("prefix"))
    shared = leaves.groupBy("prefix").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    return leaves.join(shared, "prefix").select("a", F.col("node").alias("b")).where("a <> b").distinct()


def _verified(texts: DataFrame, nodes: DataFrame, groups: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Rows ``node, links, root``: a node's exact links within a pair of blocks, where it has any.

    ``root`` is the smallest node that it is joined to by links of that pair of blocks.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = durable(groups.join(sizes, "root").select("node", F.col("root").alias("group"), "blocks", block.alias("block")))
    members = (
        dealt.join(nodes.select("node", "copies"), "node").join(_partner_blocks(dealt.where("blocks > 1"), nodes), "node", "left")
        .select(F.col("node").alias("doc_id"), "group", F.coalesce("others", F.array("block")).alias("others"), "block", "copies")
    )
    held = texts.join(members, "doc_id").select("doc_id", "group", "others", "block", "copies", "text")
    columns = "doc_id long, group long, others array<int>, block int, copies long, shingles binary, signature binary"
    sets = held.mapInArrow(lambda rows: _with_sets(rows, depth), columns)
    cells = sets.select("*", F.explode("others").alias("other")).select(
        "doc_id", "group", "block", "copies", "shingles", "signature",
        F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"),
    )
    return cells.groupBy("group", "row", "column").applyInPandas(
        lambda rows: _compare(rows, threshold), "node long, links long, root long"
    )


def _partner_blocks(dealt: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows ``node, others``: the blocks in which another node shares a prefix with the node."""
    leaves = dealt.select("node", "block").join(nodes.select("node", F.explode("prefixes").alias("prefix")), "node")
    held = leaves.groupBy("prefix", F.col("block").alias("other")).agg(F.count("*").alias("n"))
    met = leaves.join(held, "prefix").where("other <> block OR n > 1")
    return met.groupBy("node").agg(F.collect_set("other").alias("others"))


def _with_sets(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 5):
        shingles, sizes = shingle_sets(batch.column(5).to_pylist())
        if not sizes.all():  # an empty text under an id that another text has too
            batch, sizes = batch.filter(pa.array(sizes > 0)), sizes[sizes > 0]
        ends = np.cumsum(sizes)
        minima = signatures(shingles, sizes, depth)
        sets = [shingles[e - n : e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(sets, pa.binary()), pa.array([m.tobytes() for m in minima], pa.binary())],
            names=["doc_id", "group", "others", "block", "copies", "shingles", "signature"],
        )


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The exact links of one pair of blocks, counted by node."""
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    block = rows["block"].to_numpy()
    wanted = np.triu(np.ones((len(rows), len(rows)), bool), 1)
    if rows["row"].iloc[0] != rows["column"].iloc[0]:
        wanted &= block[:, None] != block[None, :]
    minima = np.stack([np.frombuffer(s, np.uint32) for s in rows["signature"]])
    alike = np.zeros(wanted.shape, np.int16)
    for column in minima.T:
        alike += column[:, None] == column[None, :]
    # Five standard errors below the threshold, so the estimate rules out no real link.
    slack = 5 * np.sqrt(threshold * (1 - threshold) / minima.shape[1])
    wanted &= alike >= (threshold - slack) * minima.shape[1]
    wanted |= wanted.T
    near = np.flatnonzero(wanted.any(axis=1))
    if not len(near):
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    sets = [np.frombuffer(rows["shingles"].iloc[i], np.uint64) for i in near]
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(near)), sizes)
    row, column = row[uses[column] > 1], column[uses[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(near), len(near)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        uses_of = np.zeros((len(near), int(column[b - 1]) - first + 1), np.float32)
        uses_of[row[a:b], column[a:b] - first] = 1
        common += uses_of @ uses_of.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = wanted[np.ix_(near, near)] & (common >= threshold * union)
    copies, nodes = rows["copies"].to_numpy()[near], rows["doc_id"].to_numpy()[near]
    root = np.arange(len(near))
    while True:
        lowest = np.minimum(root, np.where(linked, root[None, :], len(near)).min(axis=1))
        if (lowest == root).all():
            break
        root = lowest
    found = linked.any(axis=1)
    return pd.DataFrame({"node": nodes, "links": linked @ copies, "root": nodes[root]})[found]
