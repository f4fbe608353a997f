"""Exact copies against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyline.llm import copies


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    groups: dict[str, list[tuple]] = {}
    for key, text in rows:
        bare = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(bare, []).append((-len(text or ""), key is None, key or 0, key))
    out = []
    for bare, members in groups.items():
        members.sort()
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("piece", [1000, 7])
def test_matches_a_plain_grouping(spark, monkeypatch, piece):
    """With small pieces, the larger groups are put together from several."""
    monkeypatch.setattr(copies, "PIECE", piece)
    rng = random.Random(3)
    same = "templates share their first words "
    texts = [same + str(i) for i in range(30)] + [None, "", " \n", " ", "é\tà", "a", "A", "x" * 100_000]
    rows = []
    for i in range(600):
        text = texts[0] if i % 3 == 0 else rng.choice(texts)
        if text and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice([" ", "\n", "\r\n", "\x0b"]) * rng.randint(1, 2) + text[at:]
        rows.append((i, text))
    rows += rows[:20] + [(None, "a"), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "x", 1, 2.0) for i, t in rows], "doc_id long, text string, hash string, `row` int, Kept double")
    got = copies.find_copies(docs)
    assert got.columns == ["doc_id", "hash", "row", "keep_id", "group_size", "kept", "text_sha256"]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got.collect()]
    assert sorted(found, key=repr) == expected(rows)


def test_texts_move_once_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert copies.find_copies(docs.limit(0)).count() == 0
    assert [tuple(r)[:4] for r in copies.find_copies(docs).collect()] == [(1, 1, 1, True)]
