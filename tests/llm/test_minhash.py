"""Weighted MinHash: sampling, similarity, classes against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from tallyline.llm import minhash
from tallyline.operators.graphs import connected_components

EVEN = np.zeros(1 << 16, np.float32)


def brute_similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity with dampened shingle counts as weights."""

    def bag(text: str) -> dict:
        w, out = text.split(), {}
        for i in range(max(1, len(w) - 4)):
            out[tuple(w[i : i + 5])] = out.get(tuple(w[i : i + 5]), 0) + 1
        return {k: 1 + math.log(n) for k, n in out.items()}

    x, y = bag(a), bag(b)
    low = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y)
    return low / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)


def made_up_text(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_similarity_equals_brute_force():
    rng = random.Random(3)
    base = made_up_text(rng, 200)
    left = [" ".join(base)] * 4 + ["a b", "a b c d e a b c d e a b c d e", "", None]
    right = [" ".join(edited(rng, base, k)) for k in (0, 2, 10, 60)] + ["a b", "a b c d e a b", "x", "y"]
    got = minhash.similarities(pa.array(left), pa.array(right), EVEN)
    want = [brute_similarity(a, b) if a else 0 for a, b in zip(left, right, strict=True)]
    assert np.allclose(got, want, atol=1e-6)


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(5)
    base = made_up_text(rng, 300)
    texts = [" ".join(base), " ".join(edited(rng, base, 8)), " ".join(edited(rng, base, 40)), "p q r s t " * 30]
    rarity = np.random.default_rng(0).random(1 << 16).astype(np.float32)
    drawn = minhash.samples(*minhash.shingles(pa.array(texts), rarity), 4000)
    for other in (1, 2, 3):
        true = minhash.similarities(pa.array(texts[:1]), pa.array(texts[other : other + 1]), rarity)[0]
        assert abs((drawn[0] == drawn[other]).mean() - true) < 0.04


def test_classes_hold_near_copies_and_nothing_else(spark):
    rng = random.Random(7)
    texts: list[str | None] = []
    group: list[object] = []
    for g in range(25):
        base = made_up_text(rng, rng.choice([12, 80, 400]))
        for copy in range(rng.choice([1, 1, 2, 6])):
            texts.append(" ".join(edited(rng, base, copy and len(base) // 90)))
            group.append(g)
    texts += ["", "", " \n", None, None, "same words here", "same words here"]
    group += ["empty", "empty", "blank", "null1", "null2", "short", "short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, KEY string")
    got = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(docs).collect()}
    assert got == {i: group.index(g) for i, g in enumerate(group)}
    assert minhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_all_similar_texts_of_a_bucket_are_linked(spark, monkeypatch):
    """Pairs of copies whose pairs are unlike each other share one bucket, so most copies miss all centres."""
    monkeypatch.setattr(minhash, "band_keys", lambda texts, rarity: [[1]] * len(texts))
    monkeypatch.setattr(minhash, "PART", 8)
    rng = random.Random(11)
    rows = []
    for pair in range(30):
        base = made_up_text(rng, 100)
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join([*base, "end"]))]
    base = made_up_text(rng, 100)
    rows += [(100 + k, " ".join([*base, f"end{k}"])) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in minhash.near_duplicate_classes(docs).collect()}
    assert got == {i: 100 if i >= 100 else i - i % 2 for i, _ in rows}


def test_rows_landed_many_times_are_compared_once(spark):
    rng = random.Random(13)
    base = made_up_text(rng, 300)
    similar = [" ".join(base), " ".join(edited(rng, base, 3))]
    rows = [(i, text, "x", "y") for i, text in enumerate(similar) for _ in range(600)] + [(2, "other words", "x", "y")] * 2 + [(3, None, "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string, times string")
    assert {(r.doc_id, r.class_id) for r in minhash.near_duplicate_classes(docs).collect()} == {(0, 0), (1, 0), (2, 2), (3, 3)}
    got = minhash.without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 2, 3, 3]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.root for r in connected_components(frame).collect()}
    assert got == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}
