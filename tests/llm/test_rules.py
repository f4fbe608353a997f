"""Text statistics against plain Python, and learnt decision lists."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyline.llm import rules

SEPARATOR = re.compile(r"[\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in SEPARATOR.split(text) if w]
    lines = [line for line in text.split("\n") if SEPARATOR.sub("", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a " * 300, "🙂 x\u0085y #|<\n\n \nq\nq\n q\r\nq\r", "x" * 100_000]
    for _ in range(150):
        texts.append("".join(f"w{rng.randrange(rng.choice([3, 40]))}{rng.choice([' ', ' ', '  ', chr(10), chr(12)])}" for _ in range(rng.randint(1, 90))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_Words string")
    got = rules.text_statistics(docs)
    assert got.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: expected(t) for i, t in enumerate(texts)}
    assert rules.text_statistics(docs.limit(0)).count() == 0


def test_learnt_rules_tell_texts_apart(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        n = rng.randint(20, 400)
        kind = rng.choice(["good"] * 8 + ["symbols", "long words"])
        symbols = n * rng.uniform(0.6, 1) if kind == "symbols" else n * rng.uniform(0, 0.3)
        chars = n * (rng.uniform(14, 20) if kind == "long words" else rng.uniform(4, 8))
        rows.append((i, n, int(chars), int(symbols), 0, 0, int(kind == "good")))
    fields = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality int"
    frame = spark.createDataFrame(rows + [(None,) * 7], fields)
    learnt = rules.learn_rules(frame.where("doc_id is null or doc_id < 1000"))
    assert {c[0] for r in learnt for c in r.conditions} >= {"symbols per word", "mean word length"}
    judged = frame.where("doc_id >= 1000").withColumn("kept", rules.verdict(learnt)).collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.95 * len(judged)
    assert rules.learn_rules(frame.limit(0)) == [rules.Rule((), True)]
