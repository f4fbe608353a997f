"""Periodic runs against a search over all periods and positions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyline.llm import periods


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying each period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_text(rng: random.Random, kinds: int) -> list[str]:
    """Random words with repeated stretches, some of which hold repeats themselves."""
    out: list[str] = []
    for _ in range(rng.randint(0, 6)):
        out += [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 30))]
        unit = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 40, 70]))]
        if rng.random() < 0.4:
            unit = unit[:3] * rng.randint(4, 9) + unit
        whole = unit * rng.randint(1, 7)
        out += whole[rng.randrange(len(unit)) : len(whole) - rng.randrange(len(unit))]
    return out


@pytest.mark.parametrize("kinds", [1, 2, 3, 50])
def test_all_runs_are_found(kinds):
    rng = random.Random(kinds)
    texts = [periodic_text(rng, kinds) for _ in range(150)]
    codes = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    offsets = np.cumsum([0, *map(len, texts)])
    runs = periods.periodic_runs(np.array([codes[w] for t in texts for w in t], np.int32), offsets)
    for i, text in enumerate(texts):
        got = [(s, e - s, p) for _, s, e, p in runs[runs[:, 0] == i].tolist()]
        assert got == all_runs(text)


def test_self_similar_words():
    """Sequences on which sums of powers collide, and the one with the most runs for its length."""
    signs = [bin(i).count("1") % 2 for i in range(4096)]
    golden = "a"
    for _ in range(14):
        golden = golden.replace("b", "c").replace("a", "ab").replace("c", "a")
    for text in (signs, signs[:100] * 9, [ord(c) for c in golden]):
        got = periods.periodic_runs(np.array(text, np.int32), np.array([0, len(text)]))
        assert [(s, e - s, p) for _, s, e, p in got.tolist()] == all_runs(text)


def test_texts_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [" \n".join(periodic_text(rng, 4)) for _ in range(40)] + [None, "", " \t\n", "one", "a " * 50_000, "é x " * 7, "a a a a", "a a a a a a"]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(0, texts[0], "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Runs` string, start int")
    got = periods.collapse_runs(docs)
    assert got.columns == ["doc_id", "start", "n_words", "runs", "collapsed"]
    found = got.collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == collapsed(words, runs)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
