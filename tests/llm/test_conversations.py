"""The prefix tree against one built in Python from every prefix.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyline.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"


def expected(turns: list[tuple], more: list[int] = ()) -> list[tuple]:
    members: dict[int, list] = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            members.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in members.items()}
    prefixes: dict[tuple, list[int]] = {}
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            prefixes.setdefault(path[:depth], []).append(conv)

    def below(path: tuple) -> list[tuple]:
        return [p for p in prefixes if p[: len(path)] == path]

    out = []
    for path, convs in prefixes.items():
        leaves = [p for p in below(path) if not any(q[:-1] == p and q for q in prefixes)]
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == path)
        saved = sum((len(prefixes[p]) - 1) * (len(p[-1][1]) if p else 0) for p in below(path))
        children = sum(1 for p in prefixes if p and p[:-1] == path)
        parent = min(prefixes[path[:-1]]) if path else None
        out.append((min(convs), len(path), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for conv in rng.sample(range(20_000), n):
        texts = ["same start"] * rng.choice([0, 1, 4, 4, 4]) + [f"é{rng.randrange(3)}" for _ in range(rng.randrange(5))]
        rows += [(conv, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(texts)]
    return rows


@pytest.mark.parametrize("container", [2000, 20, 1])
def test_matches_all_prefixes(spark, monkeypatch, container):
    """Small containers burst several times."""
    monkeypatch.setattr(conversations, "CONTAINER", container)
    turns = made_up(random.Random(8), 250) + [(None, 1, "user", "x"), (30_000, None, None, None), (30_000, 1, "user", ""), (30_001, None, "", None)]
    docs = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    more = spark.createDataFrame([(40_000,), (40_001,), (30_000,), (None,)], "conv_id long")
    got = conversations.prefix_tree(docs, more)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(turns, [40_000, 40_001, 30_000])


def test_copies_of_one_conversation_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(conversations, "ID_BLOCK", 7)
    monkeypatch.setattr(conversations, "CONTAINER", 1)
    turns = [(c, t, "user", f"hello {t}") for c in range(90) for t in range(3)] + [(100, 0, "user", "hello 0"), (101, 0, "user", "bye")]
    docs = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    assert sorted(map(tuple, conversations.prefix_tree(docs).collect()), key=repr) == expected(turns)
    assert conversations.prefix_tree(docs.limit(0)).count() == 0
