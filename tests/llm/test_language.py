"""Language identification: the forward algorithm, and held-out accuracy."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import language

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")


def _hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * int(language.BASE) + ord(letter) + 1) % (1 << 64)
    return value


def test_scores_sum_over_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.05, "ab": 0.15, "b": 0.1, "▁ab": 0.05, "ba": 0.2, "aba": 0.15}
    order = sorted(pieces, key=_hash)
    model = language.LanguageModel(
        ("x", "y"), np.array([_hash(p) for p in order], np.uint64), np.array([[pieces[p], 1 / 8] for p in order] + [[0, 0]]), 3
    )

    @cache
    def total(word: str, column: int) -> float:
        if not word:
            return 1.0
        sizes = [k for k in range(1, len(word) + 1) if word[:k] in pieces]
        found = sum((pieces[word[:k]] if column == 0 else 1 / 8) * total(word[k:], column) for k in sizes)
        return found + language.UNKNOWN * total(word[1:], column)

    words = ["a", "ab", "abab", "bbabaab", "zab", "abababababa", "", "ab" * 11 + "a", "ab" * 12, "aab" * 13 + "z" + "ba" * 4, "aba" * 40]
    got = language.word_scores(pa.array(words), model)
    assert np.allclose(got, [[np.log(total("▁" + w, c)) for c in (0, 1)] for w in words])


#: Made-up languages: syllables that only partly differ.
SYLLABLES = {"aa": ["the", "ing", "and", "er", "on"], "bb": ["der", "sch", "und", "er", "ein"], "cc": ["que", "ción", "los", "en", "on"]}


@needs_vocabulary
def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows + [(900, "x", None), (901, None, "aa"), (None, "the and", "aa")], "doc_id long, text string, lang string")
    model = language.learn(docs, FILE, F.col("doc_id") % 3 != 1, rounds=2)
    held_out = language.identify(docs.where("doc_id % 3 = 1 and doc_id < 900"), model).collect()
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.98 * len(held_out)
    odd = spark.createDataFrame(
        [(1, None, "s"), (2, "", "s"), (3, "12 %&  ", "s"), (4, "undschein" * 9000, "s"), (4, "undschein" * 9000, "s")],
        "doc_id long, text string, SCORE string",
    )
    got = language.identify(odd, model)
    assert got.columns == ["doc_id", "lang_pred", "score"]
    assert sorted((r.doc_id, r.lang_pred) for r in got.collect()) == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (4, "bb")]
    assert language.learn(docs.limit(0), FILE) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}
