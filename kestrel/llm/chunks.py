"""Find passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes of each text and ends a chunk wherever it falls below a bound, so
boundaries depend on the last 32 bytes alone and survive insertions elsewhere. Neighbouring chunks are
compared together, as many as make up the least length of a passage, by the digest of their bytes. So
single chunks that also occur elsewhere by chance neither make a passage nor hide one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.corpus import in_slices, whole_text
from kestrel.llm.rolling import PrefixHash
from kestrel.session import ensure_importable

#: Bytes from one boundary to the next, on average.
CHUNK_BYTES = 24
#: Bytes of neighbouring chunks that must occur again together to count as a passage.
PASSAGE_BYTES = 80

_GEAR = np.random.default_rng(2).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: ``h = (h << 1) + gear[byte]``, over the last 32 bytes.

    Runs of 1, 2, 4, 8, 16 and 32 bytes are joined in turn, which gives all positions at once.
    """
    h = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        joined = h.copy()
        joined[span:] += h[:-span] << np.uint32(span)
        h = joined
    return h


def boundaries(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text; the last is the end of the text."""
    ends = np.flatnonzero(gear_hash(data) < np.uint32((1 << 32) // CHUNK_BYTES)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def repeated_passages(documents: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """One row per passage that occurred before: ``doc_id, start, end, first_doc_ids``.

    Takes ``doc_id, text``. ``start`` and ``end`` are bytes of the UTF-8 text. Of equal stretches of
    ``passage_bytes`` or a little more, the one in the smallest document, and there the earliest, is the
    first occurrence and stays; the others make up the passages. ``first_doc_ids`` lists the documents
    with the first occurrences. Null and empty texts have no passages; rows without ``doc_id`` come first
    and are not listed; rows that repeat one are one document.
    """
    ensure_importable(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    stretches = texts.mapInArrow(lambda b: _stretches(b, passage_bytes), "doc_id long, start int, size int, digest long")
    # Both sides of the join read this one shuffle, so they must use the same columns.
    stretches = stretches.repartition("digest")
    first = (
        stretches.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "size")).alias("first"), F.count("*").alias("uses"))
        .where("uses > 1").select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )
    later = (
        stretches.join(first, "digest")
        .where(~(F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("start") == F.col("first_start"))))
        .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"), "first_doc_id")
    )
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (
        later.withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"))
        .drop("passage")
    )


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, text`` with the given passages (``doc_id, start, end``) cut out."""
    ensure_importable(documents.sparkSession)
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).join(cuts, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            kept = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, at, parts = text.encode(), 0, []
                for span in spans or ():
                    parts.append(raw[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, raw[at:]]).decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], names=["doc_id", "text"])

    return texts.select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, text string")


def _stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The shortest stretches of whole chunks with ``least`` bytes: one from each start, and one to each end that none of those reaches.

    Together they cover every part of a text that has ``least`` bytes and is bounded by chunks.
    """
    names = ["doc_id", "start", "size", "digest"]
    for batch in in_slices(batches, 1):
        ids, found = [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) < least or not len(data):
                continue
            ends = boundaries(data)
            starts = np.append(0, ends[:-1])
            to = np.searchsorted(ends, starts + least)
            to = to[to < len(ends)]
            missed = ends >= least
            missed[to] = False
            from_start = starts[np.searchsorted(starts, ends[missed] - least, side="right") - 1]
            starts, ends = np.append(starts[: len(to)], from_start), np.append(ends[to], ends[missed])
            ids += [doc_id] * len(ends)
            found.append((starts, ends - starts, PrefixHash(data).of(starts, ends)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        arrays = [pa.array(c.astype(np.int32)) for c in columns[:2]]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *arrays, pa.array(columns[2].astype(np.uint64).view(np.int64))], names=names)
