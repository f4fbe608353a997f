"""Toxicity scores: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.llm import toxicity

#: Made-up insults; no real language is needed to test the method.
INSULTS = ["blorgish", "snarkle", "wumpface", "grubnik"]
PLAIN = "the of and house river walks slowly under green light every morning with old friends near water".split()


def made_up_documents(spark, n: int):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [rng.choice(PLAIN) if rng.random() < 0.6 else "".join(rng.choices("aeiourstln", k=7)) for _ in range(rng.randint(20, 300))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    rows = made_up_documents(spark, 800)
    held_out = F.col("doc_id") % 5 == 1
    model = toxicity.learn(rows.drop("toxic"), rows.select("doc_id", "toxic"), ~held_out)
    scored = toxicity.score_toxicity(rows.where(held_out), model).collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    assert len(scored) == 160 and right >= 156
    assert all(0 <= r.score <= 1 for r in scored)


def test_an_insult_counts_wherever_it_stands(spark):
    rng = random.Random(17)
    rows = made_up_documents(spark, 800)
    model = toxicity.learn(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    texts = []
    for i in range(300):
        words = [rng.choice(PLAIN) if rng.random() < 0.6 else "".join(rng.choices("aeiourstln", k=7)) for _ in range(rng.randint(20, 60))]
        insult = INSULTS[i % 4]
        texts += [" ".join([insult, *words]), " ".join([*words[:9], insult, *words[9:]]), " ".join([*words, insult])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    first, middle, last = (sum(scores[i] for i in range(place, 900, 3)) / 300 for place in range(3))
    assert abs(first - middle) < 0.05 and abs(last - middle) < 0.05


def test_odd_rows(spark):
    rows = made_up_documents(spark, 200)
    labels = rows.select("doc_id", "toxic").unionAll(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    model = toxicity.learn(rows.drop("toxic"), labels)
    insult = "x " * 50_000 + "blorgish snarkle wumpface " + "y " * 50_000
    odd = spark.createDataFrame(
        [(1, None, "a"), (1, "", "a"), (None, "é" * 200, None), (2, insult, "b"), (2, insult, "b")], "doc_id long, text string, Score string"
    )
    got = toxicity.score_toxicity(odd, model)
    assert got.columns == ["doc_id", "score"]
    scores = sorted(r.score for r in got.collect())
    assert len(scores) == 5 and scores[2] < 0.5 < scores[3]
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0
    assert toxicity.learn(rows.drop("toxic"), labels.limit(0)) is None
    assert {r.score for r in toxicity.score_toxicity(odd, None).collect()} == {0.0}
