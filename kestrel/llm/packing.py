"""Pack tokenized documents into training sequences of a fixed length, keeping their order.

The ids of consecutive documents form one stream, which is cut into sequences. Dynamic
programming picks the cuts that cost least: a padded position costs 1, a cut at the end of a
document nothing, at the end of a sentence ``SENTENCE_CUT`` and anywhere else ``OTHER_CUT``.
The best earlier cut for each position comes from a monotone queue over the last ``length`` ids,
so the search is linear in the number of possible cuts.

Sequences are padded to ``length``, except those whose own length is a power of two.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.corpus import in_slices, whole_text
from kestrel.session import ensure_importable

SENTENCE_CUT = 6
OTHER_CUT = 24
#: Inside long sentences a cut is possible at least every so many ids.
CUT_EVERY = 32
#: Ids searched for cuts at a time; each such block ends a sequence, long documents go on in the next.
BLOCK_IDS = 1 << 18
#: Id that closes every document.
END_ID = 0

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def pack(documents: DataFrame, ranks_file: str, length: int = 1024, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per piece of a document (``doc_id, text``) in a sequence of at most ``length`` ids.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence; ``ids`` holds the piece as little-endian unsigned 32-bit numbers. Documents are
    taken in the order in which the input's partitions hold them, with no shuffle: sequences
    never span partitions. Null and empty texts are documents of the closing id alone; repeated
    rows are packed as often as they occur; an empty input gives no rows.
    """
    ensure_importable(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 32
        for block in _blocks(batches, encode, block_ids):
            packed, first = _pack_block(block, encode.ends_sentence, length, first)
            yield packed

    return rows.mapInArrow(run, PIECES)


#: Part of a document in a block: its id, the ids before the part, all its ids' number, and the part's ids.
Part = tuple[int | None, int, int, np.ndarray]


def _blocks(batches: Iterator[pa.RecordBatch], encode: PieceEncoder, block_ids: int) -> Iterator[list[Part]]:
    """The documents' ids in blocks of ``block_ids``, the last one smaller."""
    held: list[Part] = []
    room = block_ids
    for batch in in_slices(batches, 1):
        for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            tokens = encode(text)
            start = 0
            while start < len(tokens):
                part = tokens[start : start + room]
                held.append((doc_id, start, len(tokens), part))
                start += len(part)
                room -= len(part)
                if not room:
                    yield held
                    held, room = [], block_ids
    if held:
        yield held


class PieceEncoder:
    """Ids of whole texts, each followed by ``END_ID``; words that were seen before are looked up.

    ``ranks_file`` lists the tokens of a byte-level vocabulary. Such a vocabulary never joins a word with
    the blank behind it, so a text may be cut before each blank that a visible character follows.
    Stretches with runs of white space are encoded in one go.
    """

    #: Memory for known words, about; they are forgotten beyond it.
    KNOWN_BYTES = 96 << 20
    #: Characters that are encoded at a time, about.
    STRETCH = 1 << 18
    END_OF_TEXT = "<|endoftext|>"
    #: How the vocabulary splits texts before it merges bytes. White space before a word leaves it the last blank.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    _cut = re.compile(r" (?=\S)")
    _spaced = re.compile(r" (?=\s|\Z)")
    #: White space as the vocabulary sees it, in runs too long for the expression above.
    _long_space = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._end_of_text = array("I", [len(ranks)]).tobytes()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        #: By id: whether the token closes a sentence or a line.
        self.ends_sentence = np.zeros(len(ranks) + 1, bool)
        self.ends_sentence[[rank for token, rank in ranks.items() if token[-1:] in b".!?\n"]] = True

    def _encode(self, text: str) -> bytes:
        ids, start = array("I"), 0
        for space in self._long_space.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids.extend(self._encoding.encode_ordinary(text[start : space.start()]))
            ids.extend(self._space.encode_ordinary(text[space.start() : end]))
            start = end
        ids.extend(self._encoding.encode_ordinary(text[start:]))
        return ids.tobytes()

    def _words(self, words: list[str]) -> bytes:
        """The ids of words that each follow a blank."""
        known = self._known
        if self._known_bytes > self.KNOWN_BYTES:
            known.clear()
            self._known_bytes = 0
        for word in [w for w in {*words} if w not in known]:
            ids = array("I", self._encoding.encode_ordinary(f" {word}")).tobytes() if len(word) < 1000 else self._encode(f" {word}")
            known[word] = ids
            self._known_bytes += 200 + len(word) + len(ids)
        return b"".join(map(known.__getitem__, words))

    def _stretches(self, text: str) -> Iterator[str]:
        """The text in parts that begin where it may be cut."""
        start = 0
        while start < len(text):
            cut = self._cut.search(text, start + self.STRETCH)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def _section(self, text: str) -> bytes:
        parts = []
        for stretch in self._stretches(text):
            if self._spaced.search(stretch):
                parts.append(self._encode(stretch))
            else:
                head, *words = stretch.split(" ")
                parts += self._encode(head), self._words(words)
        return b"".join(parts)

    def __call__(self, text: str) -> np.ndarray:
        ids = self._end_of_text.join(map(self._section, text.split(self.END_OF_TEXT)))
        return np.frombuffer(ids + array("I", [END_ID]).tobytes(), dtype="<u4")


@cache
def encoder(ranks_file: str) -> PieceEncoder:
    """The encoder of a vocabulary, kept for the later tasks of a Python worker."""
    return PieceEncoder(ranks_file)


def cut_points(ends: np.ndarray, sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and what each cut costs.

    ``ends`` are the positions after each document, ``sentence`` those after each sentence. The
    last ``length`` positions may all be cut, so that the rest can be dealt into sequences that
    need no padding.
    """
    total = int(ends[-1])
    cost = np.full(total + 1, OTHER_CUT, dtype=np.int64)
    cost[sentence] = SENTENCE_CUT
    cost[ends] = 0
    possible = np.zeros(total + 1, dtype=bool)
    possible[::CUT_EVERY] = possible[sentence] = possible[ends] = True
    possible[max(0, total - length) :] = True
    points = np.flatnonzero(possible)
    return points, cost[points]


def best_cuts(points: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest way to cut a stream: positions from 0 to its end, at most ``length`` apart."""
    at, price = points.tolist(), costs.tolist()
    where = {p: i for i, p in enumerate(at[-length - 1 :], max(0, len(at) - length - 1))}
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    best, before = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (best + position, index), rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        total, i = queue[0]
        total += length - here
        if here in where:
            for power in powers:
                k = where.get(here - power)
                if k is not None and best[k] < total:
                    total, i = best[k], k
        best[j], before[j] = total + price[j], i
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = before[j]
        cuts.append(at[j])
    return cuts[::-1]


def _pack_block(held: list[Part], ends_sentence: np.ndarray, length: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a block of documents, and the number of the next sequence."""
    ids, before, totals, tokens = zip(*held)
    sizes = np.array([len(part) for part in tokens])
    ends = np.cumsum(sizes)
    stream = np.concatenate(tokens)
    cuts = np.array(best_cuts(*cut_points(ends, np.flatnonzero(ends_sentence[stream]) + 1, length), length))
    # A piece begins wherever a sequence or a document begins.
    begins = np.union1d(cuts[:-1], ends - sizes)
    stops = np.append(begins[1:], ends[-1])
    doc = np.searchsorted(ends, begins, side="right")
    sequence = np.searchsorted(cuts, begins, side="right") - 1
    columns = [
        pa.array([ids[i] for i in doc.tolist()], pa.int64()),
        pa.array(begins - (ends - sizes)[doc] + np.array(before)[doc]),
        pa.array(stops - begins),
        pa.array([stream[a:b].tobytes() for a, b in zip(begins.tolist(), stops.tolist())], pa.binary()),
        pa.array(np.array(totals)[doc]),
        pa.array(sequence + first),
        pa.array(begins - cuts[sequence]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=PIECES.names), first + len(cuts) - 1
