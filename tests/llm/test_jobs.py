"""The registered jobs on whole tables: brute force, known labels, and odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tallyline.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, data_root):
    rows = jobs.documents(spark, f"{data_root}/sf0.01", "doc_id", "text", "lang").collect()
    return {r.doc_id: r for r in rows}


def test_repeated_passages_match_brute_force(spark, sf001, documents):
    split = {i: WORD.findall(r.text) for i, r in documents.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    for row in jobs.repeated_passages_job(spark, sf001).collect():
        w = split[row.doc_id]
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_near_duplicates_lose_no_clear_link(spark, sf001, documents):
    classes = {r.doc_id: r.class_id for r in jobs.near_duplicates_job(spark, sf001).collect()}
    sets = {}
    for i, r in documents.items():
        w = WORD.findall(r.text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    holders = defaultdict(list)
    for i, found in sets.items():
        for shingle in found:
            holders[shingle].append(i)
    best: dict[int, float] = defaultdict(float)
    linked = missed = 0
    for a, b in {(a, b) for group in holders.values() if len(group) < 40 for a in group for b in group if a < b}:
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        best[a], best[b] = max(best[a], similarity), max(best[b], similarity)
        if similarity >= 0.82:
            linked += 1
            missed += classes[a] != classes[b]
    assert linked > 50 and missed <= 0.02 * linked
    sizes = Counter(classes.values())
    assert all(best[i] > 0.75 for i, c in classes.items() if sizes[c] > 1)


def test_leaks_are_the_documents_that_share_passages(spark, sf001, documents):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    holders = defaultdict(set)
    for item in items:
        w = WORD.findall(item.text)
        for k in range(len(w) - 5):
            holders[tuple(w[k : k + 6])].add(item.item_id)
    shared = {
        (i, item)
        for i, r in documents.items()
        for w in [WORD.findall(r.text)]
        for k in range(len(w) - 5)
        for item in holders.get(tuple(w[k : k + 6]), ())
    }
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks_job(spark, sf001).collect()}
    assert found <= shared and len(shared - found) <= 0.05 * len(shared)


def test_held_out_languages_and_toxicity(spark, data_root, documents):
    if os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")):
        found = jobs.languages_job(spark, f"{data_root}/sf0.01").collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
        held_out = [r for r in found if r.held_out]
        assert sum(r.lang_pred == documents[r.doc_id].lang for r in held_out) >= 0.97 * len(held_out)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    scored = [r for r in jobs.toxicity_scores_job(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored)
    assert sum(r.predicted for r in scored if not labels[r.doc_id]) <= 0.01 * len(scored)


def test_quality_verdicts_and_sample_prefer_good_texts(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = {r.doc_id for r in jobs.quality_verdicts_job(spark, tables).collect() if r.kept}
    drawn = {r.doc_id for r in jobs.importance_sample_job(spark, tables).collect()}
    for chosen in (kept, drawn):
        good, bad = ([i in chosen for i, q in labels.items() if q == quality] for quality in (1, 0))
        assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.4 * len(bad)


def test_every_job_takes_odd_rows(spark, odd):
    rows = jobs.documents(spark, odd).count()
    whole = [jobs.near_duplicates_job, jobs.repeated_passages_job, jobs.repeated_lines_job, jobs.quality_verdicts_job, jobs.toxicity_scores_job]
    for job in whole:
        assert job(spark, odd).count() == rows, job.__name__
    for job in (jobs.benchmark_leaks_job, jobs.importance_sample_job, jobs.source_mix_job):
        assert 0 < job(spark, odd).count() < 2 * rows, job.__name__
