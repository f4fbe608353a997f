"""Removal of repeated word windows against a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyline.llm import substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def made_up_texts(seed: int, vocabulary: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    passages = [[word() for _ in range(rng.randint(5, 60))] for _ in range(12)]
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 80, "a " * 34 + "b", "x y\u0085z " * 40, "a b " * 60]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 50))] for _ in range(4)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(x for p in parts for x in p))
    return texts + texts[-3:]


@pytest.mark.parametrize(("window", "vocabulary"), [(35, 5000), (6, 300), (35, 3), (1, 4000)])
def test_matches_brute_force(spark, window, vocabulary):
    texts = made_up_texts(window, vocabulary)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_Words string")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substrings.remove_repeats(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, window)


def test_empty_table_and_repeated_null_keys(spark):
    docs = spark.createDataFrame([(None, "p q r s")] * 3 + [(None, None)] * 2, "doc_id long, text string")
    got = substrings.remove_repeats(docs, 3)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted((r.text, r.n_removed) for r in got.collect()) == [("", 0)] * 2 + [("", 4)] * 3
    assert substrings.remove_repeats(docs.limit(0), 3).count() == 0


def test_names_repeat_wherever_their_context_does():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 5, 4000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.zeros(4000, bool)
    first[[0, 1000, 1700]] = True
    edges = np.append(np.flatnonzero(first), 4000)
    names, low, high = substrings.name_symbols(words, first, 4)
    where: dict[tuple, set] = {}
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        inside = (low >= a) & (high <= b)
        for name, i, j in zip(names[inside], low[inside], high[inside], strict=True):
            where.setdefault(tuple(words[i:j]), set()).add(int(name))
    for context, found in list(where.items())[:300]:
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            for i in range(a, b - len(context) + 1):
                if tuple(words[i : i + len(context)]) == context:
                    at = (low == i) & (high == i + len(context))
                    assert found & set(names[at].tolist())
