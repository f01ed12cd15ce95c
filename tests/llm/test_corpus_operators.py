"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import chunks, exact, fuse, jaccard, jobs, licences, mixing, packing, personal, repeats, search, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, kept boolean, node long, mix_copies int"


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh é", k=rng.randint(2, 8))).replace(" ", "") or "x" for _ in range(count)]


def sample_texts():
    """Copies, near copies, shared passages, short, empty and null texts."""
    base, passage = words(1, 120), " ".join(words(2, 70))
    near = base.copy()
    near[60] = "changed"
    texts = [None, "", "one", "one", "two words", " ".join(base), " ".join(base), " ".join(near)]
    texts += [f"{' '.join(words(10 + i, 60))} {passage} {' '.join(words(30 + i, 40))}" for i in range(4)]
    return texts + [" ".join(words(50 + i, 90)) + "." for i in range(6)] + ["ab " * 150, "\n  spaced  \n\n out "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], f"web{i % 2}", True, 1, 1) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(sample_texts())}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_fuse_filter_holds_all_its_keys():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 50, 3000):
        keys = rng.integers(0, 1 << 60, size)
        held = fuse.build(np.concatenate([keys, keys]))
        assert fuse.contains(held, keys).all()
        assert fuse.contains(held, rng.integers(0, 1 << 60, 20_000)).mean() < 0.01


def test_exact_copies(docs, texts, nothing):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = exact.find_copies(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1"))
    assert {tuple(r) for r in found.collect()} == expected
    assert exact.find_copies(nothing, nothing).count() == 0


def test_packed_pieces_restore_every_document(docs, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.tiktoken", length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in texts.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*known.encode(text, add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 64
    assert packing.pack(nothing, f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_packing_handles_long_white_space_and_long_documents(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [" " * 1_000_000, "a b" + "\n" * 300_000 + "c d", "x" + "\t \u3000" * 500, "a  <|endoftext|>  b", " ".join(words(4, 2000))]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{folder}/byte_bpe_50k.tiktoken", block_ids=5000)
    pieces = defaultdict(dict)
    for r in rows.collect():
        assert r.doc_tokens >= r.start + r.length
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
    for i, text in enumerate(texts):
        starts = sorted(pieces[i])
        assert starts == np.cumsum([0, *(len(pieces[i][s]) for s in starts)])[:-1].tolist()
        assert np.concatenate([pieces[i][s] for s in starts]).tolist() == [*known.encode(text, add_special_tokens=False).ids, 0]


def test_best_cuts_cost_least():
    rng = random.Random(3)
    # Sequences of a power of two are free of padding among the last 16 places, where all cuts are possible.
    pad = lambda a, b: 0 if a >= 44 and (b - a) & (b - a - 1) == 0 else 16 - b + a
    for _ in range(30):
        points = [0, *sorted(rng.sample(range(1, 44), 20)), *range(44, 61)]
        costs = [rng.choice((0, 6, 24)) for _ in points]
        best = {0: 0.0}
        for p, cost in zip(points[1:], costs[1:]):
            best[p] = min((best[q] + pad(q, p) + cost for q in points if q < p <= q + 16), default=float("inf"))
        if max(best.values()) < float("inf"):
            cuts, price = packing.best_cuts(np.array(points), np.array(costs), 16), dict(zip(points, costs))
            assert sum(pad(a, b) + price[b] for a, b in zip(cuts, cuts[1:])) == best[60]


def test_near_duplicates(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        w = text.split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in sets if j != i and alike(sets[i], sets[j])} for i in sets}
    roots = {i: i for i in sets}
    for _ in sets:
        roots = {i: min([roots[i], *(roots[j] for j in links[i])]) for i in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (roots[i], len(links[i])) for i in sets}
    assert jaccard.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 5)
    rng, texts = random.Random(3), []
    for seed in range(2):
        base = words(700 + seed, 150)
        for _ in range(40):
            copy = base.copy()
            for at in rng.sample(range(150), rng.randint(0, 4)):
                copy[at] = f"new{rng.random()}"
            texts.append(copy)
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in jaccard.near_duplicates(rows).collect()} == dict(enumerate(links))


def test_nodes_go_only_to_blocks_of_partners(spark):
    chain = spark.createDataFrame([(i, [i, i + 1]) for i in range(50)], "node long, prefixes array<long>")
    dealt = chain.select("node", F.col("node").cast("int").alias("block"))
    found = {r.node: set(r.others) for r in jaccard._partner_blocks(dealt, chain).collect()}
    assert found == {i: {j for j in (i - 1, i + 1) if 0 <= j < 50} for i in range(50)}


def test_repeated_strings(docs, texts, nothing):
    size = 80
    raw = {i: t.encode() for i, t in texts.items()}
    uses = Counter(b[p : p + size] for b in raw.values() for p in range(len(b) - size + 1))
    expected = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for p in range(len(b) - size + 1):
            if uses[b[p : p + size]] > 1:
                gone[p : p + size] = b"\1" * size
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, size).collect()}
    assert found == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_slices_of_long_texts_change_no_repeated_string(spark):
    data = np.frombuffer(" ".join(words(7, 2000)).encode(), np.uint8)
    for one, many in zip(repeats.text_runs(data, 80), repeats.text_runs(data, 80, slice_bytes=300)):
        assert one.tolist() == many.tolist()
    unique = spark.createDataFrame([(1, " ".join(words(7, 2000)))], "doc_id long, text string")
    assert repeats.remove_repeats(unique, 80, slice_bytes=300).first().n_removed == 0


def test_repeated_passages_are_found_and_cut(docs, texts, nothing):
    rows = chunks.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} >= {6, 7, 9, 10, 11}
    assert not {r.doc_id for r in rows} & {0, 1, 2, 3, 4, 5, 8, *range(12, 18)}
    cut = {r.doc_id: r.text for r in chunks.without_passages(docs, chunks.repeated_passages(docs)).collect()}
    assert cut[5] == texts[5] and len(cut[6]) < 40
    assert chunks.repeated_passages(nothing).count() == 0


def test_passages_whose_chunks_also_occur_singly(spark):
    passage = " ".join(words(81, 60)).encode("ascii", "ignore")
    ends = chunks.boundaries(np.frombuffer(passage, np.uint8)).tolist()
    # Each earlier text has one chunk of the passage, after the bytes on which its boundary depends.
    pieces = [passage[max(0, a - 32) : b].decode() for a, b in zip([0, *ends], ends)]
    rows = [(i, f"{' '.join(words(100 + i, 20))} {piece}") for i, piece in enumerate(pieces)]
    rows += [(i, f"{' '.join(words(i, 20))} {passage.decode()} {' '.join(words(i + 10, 20))}") for i in (500, 600)]
    found = [r for r in chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.doc_id == 600]
    assert len(found) == 1 and 500 in found[0].first_doc_ids
    assert found[0].end - found[0].start > len(passage) - 120


def test_top_k_with_ties(spark, nothing):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(60)] + [(i, [1, 1, 1, 1]) for i in range(60, 90)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    expected = set()
    for q, v in rows[::10]:
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked[:10], 1)}
    assert {tuple(r) for r in search.top_k(vectors, vectors.where("vec_id % 10 = 0")).collect()} == expected


def test_personal_data(spark):
    # The addresses and numbers are made up for this test.
    rows = [
        (1, "call +1 (743) 555-3824 or a.b@mail.example.com, 10.0.0.256 and 10.0.0.1"), (2, None), (3, ""), (4, "no data, 12 345"),
        (5, "card 4111 1111 1111 1111 then again (743) 555-3824"), (6, "a@b.c@d.e@f.g x@@y +12"),
    ]  # each kind, bounds of the ranges, and addresses that share a sign
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal.find_personal_data(docs, personal.fit(docs)).collect()}
    kinds = {i: [s.kind for s in r.pattern_spans] for i, r in found.items()}
    assert kinds == {1: ["email", "ip", "phone"], 2: [], 3: [], 4: [], 5: ["card"], 6: ["email", "email"]}
    assert all(set(r.pattern_spans) <= set(r.spans) for r in found.values())
    field = personal.MentionField({("shape", 1, 4): 1, ("shape", 1, 0): 2, ("same", 0, 1): 50})
    keys = ["7435553824", "x", "7435553824"]
    assert field.labels([1, 4, 1], [4, -1, -1], keys).tolist() == [4, 0, 4]  # by the distant mention alone


def test_licence_notices(spark, docs):
    rows = [(1, "Intro line.\nReleased under the MIT license\nmore"), (2, "Licensed under the\nApache License, Version 2.0"), (3, None), (4, "mit")]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence, r.start) for r in sorted(found)] == [(1, "MIT", 12), (2, "Apache-2.0", 0)]
    assert licences.find_notices(docs).count() == 0


def test_licence_notices_inside_lines_and_whole_texts(spark):
    # Documents made up for this test around notices and licence texts, which are wrapped anew as comments.
    inside = "See below. Released under the MIT License. Copyright 2020 Foo"
    header = """Some tool.\n\n# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.\n\nimport os"""
    other = "This project is licensed under the terms of the Foo license"
    whole = licences.licence_texts()
    assert {"MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0"} <= set(whole)
    rows = [(name, "An intro to it. " + "\n# ".join(textwrap.wrap(text, 60)) + "\n\ndef main(): pass") for name, text in whole.items()]
    rows += [("inside", inside), ("header", header), ("other", other), ("two", f"{inside} {inside}")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = defaultdict(list)
    for r in sorted(licences.find_notices(docs).collect(), key=lambda r: (r.doc_id, r.start)):
        found[rows[r.doc_id][0]].append((r.licence, rows[r.doc_id][1][r.start : r.end]))
    assert {name: [licence for licence, _ in found[name]] for name in whole} == {name: [name] for name in whole}
    assert found["inside"] == [("MIT", "Released under the MIT License")] and found["two"] == found["inside"] * 2
    assert [licence for licence, _ in found["header"]] == ["GPL-3.0"] and "other" not in found


def test_mix_follows_shares_and_passes_shortages_on(spark, nothing):
    sizes = {("en", "web1"): 600, ("en", "web2"): 30, ("de", "web1"): 100, ("fr", "book"): 70}
    rows = [(f"{lang}{source}{i}", lang, source) for (lang, source), n in sizes.items() for i in range(n)]
    rows = [(i, "x" * 40, lang, source) for i, (_, lang, source) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"web": 0.8, "book": 0.2, "web/en": 0.5, "web/de": 0.5, "web/en/web1": 0.5, "web/en/web2": 0.5}
    mixed = mixing.mix(docs, shares, budget_share=0.5, max_epochs=1)
    taken = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg({"mix_copies": "sum"}).toDF("lang", "source", "n").collect()}
    # Of 400: book gives its 70 of 80, and web the other 330; de gives its 100 of 165 and en 230; web2 its 30.
    assert taken[("fr", "book")] == 70 and taken[("de", "web1")] == 100 and taken[("en", "web2")] == 30
    assert abs(taken[("en", "web1")] - 200) <= 1
    assert mixing.mix(nothing).count() == 0


def test_mix_gives_unlisted_languages_the_rest(spark):
    langs = ["en"] * 100 + ["de"] * 100 + [None] * 100 + ["it"] * 100 + ["no"] * 100
    docs = spark.createDataFrame([(i, "x" * 40, lang, "web1") for i, lang in enumerate(langs)], "doc_id long, text string, lang string, source string")

    def taken(budget_share):
        mixed = mixing.mix(docs, {"web/en": 0.5, "web/de": 0.5, "web/no": 0.0}, budget_share, max_epochs=1)
        return {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("mix_copies").alias("n")).collect()}

    assert taken(0.2) == {"en": 50, "de": 50, None: 0, "it": 0, "no": 0}
    assert taken(0.6) == {"en": 100, "de": 100, None: 50, "it": 50, "no": 0}
    by_domain = defaultdict(float)
    for path, share in jobs.LANGUAGE_SHARES.items():
        by_domain[path.split("/")[0]] += share
    assert all(total < 0.99 for total in by_domain.values())


def test_toxicity_on_held_out_labels(spark, nothing):
    rng = random.Random(9)
    plain = ["tree", "river", "stone", "cloud", "green", "table", "you", "seven"]
    # Mild insults, put into half of the texts for this test.
    rows = [(i, " ".join(rng.choices(plain, k=30) + (["fool", "rascal"] if i % 2 else [])), i % 2) for i in range(600)] + [(600, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model).withColumn("out", toxicity.held_out(F.col("doc_id"))).where("out").collect()
    assert len(scored) > 80 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id < 600)
    empty = toxicity.fit(nothing, labels.limit(0))
    assert [r.score for r in toxicity.score(docs.limit(2), empty).collect()] == [0.0, 0.0]
