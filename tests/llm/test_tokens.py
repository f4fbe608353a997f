"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tallyline.llm import tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")

# Made-up texts with odd spacing, scripts, contractions and special strings.
ODD = [
    None, "", " ", "\n\n \t x", "it's  we'll  I'D", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext",
    "naïve café ÀÉ 東京 🙂🙂  x　y z\x85w\x1c\x1d q", "x" * 5000, "1234567 ½ Ⅷ ٣", "é ​﻿\x00�",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(FILE)


def test_matches_library_on_odd_texts(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens string")
    got = tokens.count_tokens(docs, FILE, limit=10)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    for row in got.collect():
        text = ODD[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 10), repr(text)
    assert got.count() == len(rows)
    assert tokens.count_tokens(docs.limit(0), FILE).count() == 0


@given(st.text(max_size=60))
@settings(max_examples=1500, deadline=None)
def test_counter_equals_library(text):
    with open(FILE, encoding="utf-8") as file:
        definition = file.read()
    test_counter_equals_library.counter = counter = getattr(
        test_counter_equals_library, "counter", None
    ) or tokens._Counter(definition, tokens.whole_tokens(definition))
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
