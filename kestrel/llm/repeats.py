"""Remove long strings that occur more than once anywhere in a corpus, byte for byte.

This is suffix-array deduplication by prefix doubling: positions are ranked by their first bytes, and
ranks of neighbouring positions are paired to rank twice as many, until a position is unique or the
threshold is reached. Only equality of ranks matters here, so a rank is a 64-bit hash of the bytes,
which every task finds alone, and Spark brings equal ranks together.

Ranking every position would shuffle many times the input, so most are settled in runs:

1. Every string of ``threshold`` bytes has an anchor, the smallest rank of ``threshold / 4`` bytes
   inside it. Strings with the same anchor form a run. A run whose anchor is unique is unique.
2. In the other runs the whole text that the run covers is ranked. If it occurs again, so does every
   string of the run.
3. What is left lies at the edges of repeated passages. There, runs are split into strips of
   ``STRIP`` strings. A strip whose common part is unique is unique, and one whose cover occurs again
   is repeated. In the others, each position is ranked at ``threshold / 2`` bytes and paired with the
   rank at that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import durable, in_slices, whole_text
from kestrel.llm.rolling import PrefixHash, mixed
from kestrel.session import ensure_importable

#: Low bits of a key that hold a position; longer texts are taken in slices.
_POSITION_BITS = 24
_SLICE = 1 << 22
#: Strings of a run that are looked at together at the edges of repeated passages.
STRIP = 16


def anchored_runs(data: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of the strings of ``threshold`` bytes with one anchor: first and last start, lead, anchor, cover.

    ``lead`` is the way from the first start to the anchor, whose bytes ``anchor`` ranks. ``cover`` ranks
    all bytes of the run and where its anchor lies.
    """
    size = threshold // 4
    hashes = PrefixHash(data)
    ranks = hashes.windows(size)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    smallest = (ranks & ~low) | np.arange(len(ranks), dtype=np.uint64)
    # The least key of a growing number of neighbours; equal ranks count from the left.
    reach, wanted = 1, threshold - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    anchors = (smallest & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors)) - 1
    at = anchors[first]
    cover = hashes.of(first, last + threshold)
    return first, last, at - first, ranks[at], mixed(cover + (at - first).astype(np.uint64))


def text_runs(data: np.ndarray, threshold: int, slice_bytes: int = _SLICE) -> tuple[np.ndarray, ...]:
    """The ``anchored_runs`` of a text of any length, taken in slices. A run across their border stays one."""
    parts = []
    for begin in range(0, len(data) - threshold + 1, slice_bytes):
        first, last, *others = anchored_runs(data[begin : begin + slice_bytes + threshold - 1], threshold)
        parts.append((first + begin, last + begin, *others))
    first, last, lead, anchor, cover = (np.concatenate(c) for c in zip(*parts))
    at = first + lead
    opening = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    closing = np.append(opening[1:], len(at)) - 1
    first, last, lead, anchor, cover = first[opening], last[closing], lead[opening], anchor[opening], cover[opening]
    for i in np.flatnonzero(closing > opening):
        whole = PrefixHash(data[first[i] : last[i] + threshold])
        cover[i] = mixed(whole.of(np.array([0]), np.array([len(whole) - 1])) + lead[i : i + 1].astype(np.uint64))[0]
    return first, last, lead, anchor, cover


def remove_repeats(documents: DataFrame, threshold: int = 200, slice_bytes: int = _SLICE) -> DataFrame:
    """One row per document (``doc_id, text``): ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removed is each UTF-8 byte in a string of ``threshold`` bytes (a multiple of 4) that also starts
    elsewhere, in the same document or another; overlaps count and strings never span documents.
    ``kept`` holds the other bytes and ``n_spans`` counts the removed runs. Null and empty texts have
    no bytes. Rows that repeat a ``doc_id`` repeat each other's strings. The strings of rows without a
    ``doc_id`` count for others, but nothing is removed from those rows. Longer texts are ranked in slices
    of ``slice_bytes``, 4 MiB at most, which bounds memory and changes no result.
    """
    ensure_importable(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    runs = texts.mapInArrow(lambda b: _runs(b, threshold, slice_bytes), "doc_id long, first int, last int, lead int, anchor long, cover long")
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    runs = durable(runs.join(repeated, "anchor"))
    covers = durable(_one_of_each(runs, "anchor", "first", "last", "lead"))
    # The edges, and one of each set of equal runs to hold them against.
    packed = texts.mapInArrow(_compressed, "doc_id long, size int, packed binary")
    places = _mixed_groups(covers, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "lead", "edge")).alias("runs"))
    strips = durable(
        packed.join(places, "doc_id").mapInArrow(
            lambda b: _strips(b, threshold), "doc_id long, first int, last int, edge boolean, core long, cover long"
        )
    )
    distinct = durable(_one_of_each(strips, "core", "first", "last"))
    places = _mixed_groups(distinct, "core").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "edge")).alias("strips"))
    positions = durable(
        packed.join(places, "doc_id").mapInArrow(lambda b: _ranked(b, threshold), "doc_id long, first int, edge boolean, rank long")
    )
    again = positions.groupBy("rank").agg(F.count("*").alias("uses")).where("uses > 1").select("rank")
    found = positions.where("edge").join(again, "rank").select("doc_id", "first", F.col("first").alias("last"))
    in_runs = runs.join(covers.where("uses > 1").select("cover"), "cover").select("doc_id", "first", "last")
    in_strips = strips.where("edge").join(distinct.where("uses > 1").select("cover"), "cover").select("doc_id", "first", "last")
    whole = in_runs.union(in_strips)
    spans = whole.union(found).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return packed.join(spans, "doc_id", "left").mapInArrow(
        lambda b: _cut(b, threshold), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """UTF-8 texts in the form in which they are shuffled: much smaller than the shuffle's own codec makes them."""
    for batch in in_slices(batches, 1):
        raw = [t.encode() for t in batch.column(1).to_pylist()]
        columns = [pa.array([len(r) for r in raw], pa.int32()), pa.array([pa.compress(r, "zstd", asbytes=True) for r in raw], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "size", "packed"])


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, ...]]:
    """Slices of documents with their bytes and a list column: ``doc_id``, bytes, list."""
    for batch in in_slices(batches, 2, 1 << 20):
        ids, sizes, packed, more = (c.to_pylist() for c in batch.columns)
        yield ids, [np.frombuffer(pa.decompress(p, n, "zstd", asbytes=True), np.uint8) for p, n in zip(packed, sizes)], more


def _one_of_each(rows: DataFrame, part: str, *columns: str) -> DataFrame:
    """Each ``cover`` with the part that all its strings share, its number of ``uses`` and one of them."""
    one = F.min(F.struct("doc_id", *columns)).alias("one")
    return rows.groupBy(part, "cover").agg(F.count("*").alias("uses"), one).select(part, "cover", "uses", "one.*")


def _mixed_groups(covers: DataFrame, part: str) -> DataFrame:
    """Covers whose part other covers have too, if one of them is an ``edge``: used only once."""
    edge = F.max((F.col("uses") == 1).cast("int"))
    mixed_parts = covers.groupBy(part).agg(F.count("*").alias("kinds"), edge.alias("edges")).where("kinds > 1 AND edges = 1").select(part)
    return covers.join(mixed_parts, part).withColumn("edge", F.col("uses") == 1)


def _runs(batches: Iterator[pa.RecordBatch], threshold: int, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first", "last", "lead", "anchor", "cover"]
    for batch in in_slices(batches, 1):
        ids, found = [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) < threshold:
                continue
            first, last, lead, anchor, cover = text_runs(data, threshold, slice_bytes)
            ids.append(np.full(len(first), -1 if doc_id is None else doc_id))
            unknown = np.full(len(first), doc_id is None)
            found.append((first, last, lead, anchor.view(np.int64), cover.view(np.int64), unknown))
        if found:
            *places, anchor, cover, unknown = (np.concatenate(c) for c in zip(*found))
            columns = [pa.array(np.concatenate(ids), mask=unknown), *(pa.array(p.astype(np.int32)) for p in places)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(anchor), pa.array(cover)], names=names)


def _strips(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The strips of the listed runs. They are cut at fixed distances from the anchor.

    ``core`` ranks the part that all strings of a whole strip share, ``cover`` what they cover of the text.
    """
    furthest = threshold - threshold // 4
    for documents in _restored(batches):
        for doc_id, data, runs in zip(*documents):
            hashes = PrefixHash(data)
            # A row that repeats the doc_id with a shorter text has no such runs.
            runs = [r for r in runs if r["last"] + threshold < len(hashes)]
            if not runs:
                continue
            first, last, lead, edge = (np.array([r[k] for r in runs]) for k in ("first", "last", "lead", "edge"))
            nearest = (first + lead - last) // STRIP
            number = lead // STRIP - nearest + 1
            run = np.repeat(np.arange(len(runs)), number)
            strip = np.arange(len(run)) - np.repeat(np.cumsum(number) - number, number) + nearest[run]
            anchor, low = (first + lead)[run], strip * STRIP
            high = np.minimum(low + STRIP - 1, furthest)
            begin, end = np.maximum(first[run], anchor - high), np.minimum(last[run], anchor - low)
            core = hashes.of(anchor - low, anchor - high + threshold)
            left, right = np.maximum(0, anchor - high), np.minimum(len(hashes) - 1, anchor - low + threshold)
            cover = hashes.of(left, right) + (anchor - left).astype(np.uint64)
            columns = [
                pa.array(np.full(len(run), doc_id)), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(edge[run]),
                pa.array(mixed(core + strip.astype(np.uint64)).view(np.int64)), pa.array(mixed(cover + strip.astype(np.uint64)).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "last", "edge", "core", "cover"])


def _ranked(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Each position of the listed strips with its rank, made of the ranks of the two halves of its string."""
    half = threshold // 2
    for documents in _restored(batches):
        for doc_id, data, strips in zip(*documents):
            hashes = PrefixHash(data)
            strips = [s for s in strips if s["last"] + threshold < len(hashes)]
            if not strips:
                continue
            at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in strips])
            edge = np.repeat([s["edge"] for s in strips], [s["last"] - s["first"] + 1 for s in strips])
            ranks = mixed(hashes.of(at, at + half) * np.uint64(3) + hashes.of(at + half, at + threshold))
            columns = [pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32)), pa.array(edge), pa.array(ranks.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "edge", "rank"])


def _cut(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for documents in _restored(batches):
        rows = []
        for doc_id, data, spans in zip(*documents):
            change = np.zeros(len(data) + 1, np.int32)
            for span in spans or ():
                change[min(span["first"], len(data))] += 1
                change[min(span["last"] + threshold, len(data))] -= 1
            gone = np.cumsum(change)[:-1] > 0
            starts = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            rows.append((doc_id, len(data), int(gone.sum()), starts, data[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = list(zip(*rows)) or [[]] * 5
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
