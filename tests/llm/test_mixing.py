"""Poisson replication: target shares, whole rows, repeatable draws."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tallyline.llm import mixing


def test_sources_reach_their_targets(spark):
    sizes = {"big": 12_000, "small": 750, None: 3000}
    rows = [(i, "word " * 4, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, exponent=0.5)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    weights = {s: math.sqrt(n) for s, n in sizes.items()}
    for source, weight in weights.items():
        wanted = weight / sum(weights.values()) * len(rows)
        assert abs(counts[source] - wanted) < 5 * math.sqrt(wanted)
    repeated = Counter(r.n for r in got.where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    mean = weights["small"] / sum(weights.values()) * len(rows) / 750
    for k in range(1, 7):
        chance = math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(repeated[k] - 750 * chance) < 5 * math.sqrt(750 * chance) + 1
    order = [r.doc_id for r in got.select("doc_id").limit(200).collect()]
    assert order != sorted(order)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a", "x"), (None, "", "a", "y"), (2, "t" * 100_000, None, None), (2, "t" * 100_000, None, None)],
        "doc_id long, text string, source string, COPY string",
    )
    got = mixing.mix_sources(docs)
    assert got.columns == ["doc_id", "text", "source", "copy"]
    by_row = Counter((r.doc_id, r.copy) for r in got.where("doc_id = 2").collect())
    assert all(n == 2 for n in by_row.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_and_sources_without_text(spark):
    """A rate above the mean drawn at once, and clashing column names."""
    rows = [(i, "word " * 40, "big", 1) for i in range(20_000)] + [(30_000 + i, "word " * 40, "tiny", 1) for i in range(20)]
    rows += [(40_000 + i, None, "silent", 1) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = mixing.mix_sources(docs, exponent=0.0)
    assert got.columns == ["doc_id", "text", "source", "copies", "copy"]
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["tiny"] - 10_010) < 5 * math.sqrt(10_010) and abs(counts["big"] - 10_010) < 5 * math.sqrt(10_010)
    assert abs(counts["silent"] - 500) < 5 * math.sqrt(500)
