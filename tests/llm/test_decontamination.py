"""Benchmark leaks: planted passages are found, others are not."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, strategies as st

from tallyline.llm import decontamination


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(30 if rng.random() < 0.4 else 4000)}" for _ in range(n)]


def test_planted_items_are_found(spark):
    rng = random.Random(2)
    items = [made_up_words(rng, rng.randint(15, 60)) for _ in range(30)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, " "), (None, "x")], "item_id long, text string")
    rows, want = [], {}
    for d in range(240):
        text, hit = made_up_words(rng, rng.choice([5, 80, 600])), []
        if d % 3 == 0:
            item = rng.randrange(30)
            leak = [w.upper() if rng.random() < 0.3 else w for w in items[item]]
            if d % 2:  # paraphrased: every eighth word is another one
                leak = [f"other{k}" if k % 8 == 3 else w for k, w in enumerate(leak)]
            at = rng.randrange(len(text))
            text, hit = text[:at] + leak + text[at:], [item]
        rows.append((d, " ".join(text), "x"))
        want[d] = hit
    docs = spark.createDataFrame(rows + [(500, None, "x"), (501, "", "x")], "doc_id long, text string, Leaked_Items string")
    found = decontamination.find_leaks(docs, benchmark)
    assert found.columns == ["doc_id", "leaked_items"]
    got = {r.doc_id: r.leaked_items for r in found.collect()}
    want |= {500: [], 501: []}
    assert got.keys() == want.keys()
    assert sum(got[d] != w for d, w in want.items()) <= 3
    assert all(set(got[d]) <= set(w) for d, w in want.items())
    kept = decontamination.find_leaks(docs, benchmark.limit(0), keep_text=True)
    assert kept.columns == ["doc_id", "text", "leaked_items"] and kept.where("size(leaked_items) > 0").count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_item_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(4000)}" for _ in range(12 if i == 0 else 40)] for i in range(200)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = []
    for d in range(300):
        text = [f"w{rng.randrange(4000)}" for _ in range(80)]
        rows.append((d, " ".join(text[:40] + (items[0] if d % 3 == 0 else []) + text[40:])))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id: r.leaked_items for r in found.collect()} == {d: [0] if d % 3 == 0 else [] for d, _ in rows}


def test_each_of_many_items_finds_itself(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(20000)}" for _ in range(30))) for i in range(4000)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.find_leaks(benchmark, benchmark.select("item_id", "text"))
    assert {r.item_id: r.leaked_items for r in found.collect()} == {i: [i] for i, _ in rows}


def plainly_holds(item: list[str], text: list[str]) -> bool:
    """The rule applied to every stretch of the text."""
    item, text = ([w.lower().encode() for w in words] for words in (item, text))
    answer = item[-max(3, len(item) // 4) :]
    if decontamination.common_words(item, text) < 0.7 * len(item):
        return False
    for start in range(len(text)):
        part = text[start : start + int(1.25 * len(item))]
        if decontamination.common_words(item, part) >= max(0.7 * len(item), min(8, len(item))) and decontamination.common_words(answer, part) >= 0.5 * len(answer):
            return True
    return False


def test_paraphrases_against_the_plain_rule(spark):
    """Every fourth word or so is another one, some are left out or added, so few words stay in a row."""
    rng = random.Random(21)
    items = [made_up_words(rng, rng.randint(12, 70)) for _ in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = []
    for d in range(200):
        item, leak = items[rng.randrange(100)], []
        for k, word in enumerate(item):
            leak += [f"other{k}"] if k % 4 == d % 4 else [] if rng.random() < 0.02 else [word, "very"] if rng.random() < 0.02 else [word]
        text = made_up_words(rng, rng.choice([30, 200]))
        rows.append(text[:17] + leak + text[17:])
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(rows)], "doc_id long, text string")
    got = {(r.doc_id, i) for r in decontamination.find_leaks(docs, benchmark).collect() for i in r.leaked_items}
    want = {(d, i) for d, text in enumerate(rows) for i, item in enumerate(items) if len(set(item) & set(text)) >= 8 and plainly_holds(item, text)}
    assert got <= want and len(want) > 120
    assert len(got) >= 0.97 * len(want)


def test_short_items_are_found_only_as_they_stand(spark):
    benchmark = spark.createDataFrame([(1, "What is the answer"), (2, "the largest planet in our solar system is Jupiter"), (3, "yes")], "item_id long, text string")
    texts = {
        "what she told us is that the house by the river was sold before anyone could give an answer": [],
        "they asked WHAT IS THE ANSWER again": [1],
        "is the answer what": [],
        "the largest planet in our solar system is Jupiter": [2],
        "largest of all is the planet that we see in the evening, and our solar system is said to have Jupiter": [],
        "yes": [3],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.leaked_items for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == dict(enumerate(texts.values()))


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12), st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=12))
def test_common_words_equals_the_textbook_table(item, region):
    table = np.zeros((len(item) + 1, len(region) + 1), int)
    for i, x in enumerate(item):
        for j, y in enumerate(region):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert decontamination.common_words(item, region) == table[-1, -1]
