"""Importance resampling: what it prefers, exact sample sizes, odd rows."""

from __future__ import annotations

import random

import pytest

from tallyline.llm import importance


def made_up_documents(spark, n: int):
    rng = random.Random(8)
    good = [f"calm{k}" for k in range(60)]
    rows = []
    for i in range(n):
        words = rng.choices(good, k=rng.randint(20, 200))
        if i % 5 == 0:  # junk: doubled words or signs
            words = [w for w in words for _ in range(6)] if i % 2 else [w + rng.choice(["%%", "&&"]) for w in words]
        rows.append((i, " ".join(words), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, log_weight string")


def test_sample_holds_texts_like_the_target(spark):
    docs = made_up_documents(spark, 1000)
    target = docs.where("doc_id % 5 != 0 and doc_id < 300")
    got = importance.sample_by_importance(docs, target, share=0.75)
    assert got.columns == ["doc_id", "log_weight"]
    ids = [r.doc_id for r in got.collect()]
    assert len(ids) == 750 == len(set(ids))
    assert sum(i % 5 == 0 for i in ids) <= 15
    assert sorted(ids) == sorted(r.doc_id for r in importance.sample_by_importance(docs, target, share=0.75).collect())


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (None, "a b"), (3, "a b c"), (3, "a b c"), (4, "z " * 50_000)], "doc_id long, text string"
    )
    got = importance.sample_by_importance(docs, docs, share=1.0)
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 3, 3, 4]
    assert importance.sample_by_importance(docs.limit(0), docs, share=0.5).count() == 0


@pytest.mark.parametrize("rank", [1, 2, 500, 1999, 2000])
def test_key_of_rank_is_exact(spark, rank):
    rng = random.Random(rank)
    keys = [rng.choice([rng.gauss(0, 1), 5.0, 1e6 * rng.random()]) for _ in range(2000)]
    frame = spark.createDataFrame([(k,) for k in keys], "key double")
    assert importance._key_of_rank(frame, rank) == sorted(keys, reverse=True)[rank - 1]
