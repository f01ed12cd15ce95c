"""Find personal data in documents: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail and IP addresses, payment cards and phone numbers. Other mentions that look
like one, such as a phone number without its country code, are labelled by a random field over all
mentions of a document. Neighbouring mentions share a potential, and so do distant ones with the
same digits or address, which loopy message passing brings to one label. The potentials are
counted over the whole corpus, with the pattern matches as labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import in_slices, whole_text
from kestrel.session import ensure_importable

KINDS = ("email", "ip", "card", "phone")
PASSES = 10

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What looks like a mention: an address, a number in groups of 3, 3 and 4 digits, or another number.
_MENTION = re.compile(
    r"(?<![^\s<(\"'])[^\s@<>\"']+@[^\s@<>\"']*\w|(?<!\w)\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)|(?<!\w)[0-9][0-9.-]{5,}[0-9](?!\w)"
)
_SHAPES = ("address", "groups", "quad", "card", "number")

Span = tuple[int, int, int]  # kind, start, end


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and digits.isdigit() and _passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start; those of one kind never overlap."""
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((0, start, last))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((1, *m.span()))
    found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def mentions(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], list[int], list[int], list[str]]:
    """What looks like personal data: bounds, shape, label (-1 if no pattern covers it) and key.

    Mentions with the same key stand for the same thing, whatever its punctuation.
    """
    bounds, shapes, labels, keys = [], [], [], []
    by_start = sorted((s, e, kind) for kind, s, e in spans)
    nearest = 0
    for m in _MENTION.finditer(text):
        start, end = m.span()
        while nearest < len(by_start) and by_start[nearest][1] <= start:
            nearest += 1
        over = next((x for x in by_start[nearest : nearest + len(KINDS)] if x[0] < end and start < x[1]), None)
        own = m[0]
        digits = "".join(c for c in own if c.isdigit())
        if "@" in own:
            shape, key = 0, own.lower().rstrip(".")
        elif len(digits) == 10 and re.fullmatch(r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}", own):
            shape, key = 1, digits
        elif own.count(".") == 3:
            shape, key = 2, own
        else:
            shape, key = 3 if _is_card(own) else 4, digits[-10:]
        bounds.append((start, end))
        shapes.append(shape)
        labels.append(over[2] + 1 if over else -1)
        keys.append(key)
    return bounds, shapes, labels, keys


def skip_links(keys: list[str]) -> list[tuple[int, int]]:
    """Links from each mention to the next one with the same key, where others lie between."""
    last: dict[str, int] = {}
    links = []
    for i, key in enumerate(keys):
        if key in last and last[key] < i - 1:
            links.append((last[key], i))
        last[key] = i
    return links


class MentionField:
    """The random field: log potentials of shapes, of neighbours, and of mentions with one key."""

    def __init__(self, counts: dict[tuple[str, int, int], int]) -> None:
        size = len(KINDS) + 1
        shape, chain, same = np.full((len(_SHAPES), size), 0.1), np.ones((size, size)), np.ones(2)
        shape[:, 0] += 1.0  # a shape that is never matched stays unlabelled
        for (table, i, j), n in counts.items():
            {"shape": shape, "chain": chain, "same": same[None, :]}[table][i, j] += n
        self.shape = np.log(shape / shape.sum(axis=1, keepdims=True))
        joint = chain / chain.sum()
        # Neighbours are seldom related; half their association keeps them from outvoting a shape.
        self.chain = 0.5 * np.log(joint / (joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)))
        self.same = np.eye(size) * math.log(same[1] / same[0])

    def labels(self, shapes: list[int], known: list[int], keys: list[str]) -> np.ndarray:
        """The likeliest label of each mention, 0 for none; known labels are fixed."""
        own = self.shape[shapes]
        for i, label in enumerate(known):
            if label >= 0:
                own[i] = np.where(np.arange(own.shape[1]) == label, 0.0, -50.0)
        chain = [(i, i + 1) for i in range(len(shapes) - 1)]
        skip = skip_links(keys)
        tables = np.array([self.same if keys[a] == keys[b] else self.chain for a, b in chain] + [self.same] * len(skip))
        if not len(tables):
            return own.argmax(axis=1)
        ends = np.array(chain + skip)
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(PASSES):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = (tables + (belief[source] - sent[back])[:, :, None]).max(axis=1)
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(axis=1)


def fit(documents: DataFrame) -> MentionField:
    """The random field whose potentials are counted over all documents (``text``)."""
    ensure_importable(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, int, int]] = Counter()
        for batch in in_slices(batches, 0):
            for text in batch.column(0).to_pylist():
                _, shapes, known, keys = mentions(text, pattern_spans(text))
                labels = [max(0, k) for k in known]
                held.update(("shape", s, k) for s, k in zip(shapes, labels))
                held.update(("chain", a, b) for a, b in pairwise(labels))
                held.update(("same", 0, int(labels[a] == labels[b])) for a, b in skip_links(keys))
        names = ["potential", "first", "second"]
        columns = list(zip(*held)) or [[], [], []]
        kinds = (pa.string(), pa.int32(), pa.int32())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(list(held.values()), pa.int64())], names=[*names, "n"])

    counted = documents.select(whole_text().alias("text")).mapInArrow(count, "potential string, first int, second int, n long")
    # One row for each cell of the three small tables of potentials.
    totals = counted.groupBy("potential", "first", "second").agg(F.sum("n").alias("n")).collect()
    return MentionField({(r["potential"], r["first"], r["second"]): r["n"] for r in totals})


def find_personal_data(documents: DataFrame, field: MentionField) -> DataFrame:
    """One row per document (``doc_id, text``): ``pattern_spans`` and ``spans``, arrays of structs.

    Each span has ``kind, start, end`` in code points, end exclusive, by kind in the order of
    ``KINDS`` and then by start. ``spans`` holds the pattern matches and what the field adds. Null and
    empty texts have no spans; repeated rows give theirs again.
    """
    ensure_importable(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            certain, every = [], []
            for text in batch.column(1).to_pylist():
                spans = pattern_spans(text)
                certain.append(_named(spans))
                every.append(_named(sorted(spans + _added(text, spans, field))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(certain, span), pa.array(every, span)], names=["doc_id", "pattern_spans", "spans"]
            )

    kind = "array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(run, f"doc_id long, pattern_spans {kind}, spans {kind}")


def _named(spans: list[Span]) -> list[dict[str, object]]:
    return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]


def _added(text: str, spans: list[Span], field: MentionField) -> list[Span]:
    bounds, shapes, known, keys = mentions(text, spans)
    if all(k >= 0 for k in known):
        return []
    labels = field.labels(shapes, known, keys).tolist()
    return [(label - 1, *b) for b, k, label in zip(bounds, known, labels) if k < 0 and label > 0]
