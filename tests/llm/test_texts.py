"""Word splitting and hashing of Arrow texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from tallyline.llm import texts


@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab  é \t\n\x0b\x1c", max_size=30)), max_size=8))
@settings(max_examples=300, deadline=None)
def test_words_match_the_pattern(rows):
    codes, vocabulary, offsets = texts.words(pa.array(rows, pa.string()))
    for i, row in enumerate(rows):
        assert vocabulary.take(pa.array(codes[offsets[i] : offsets[i + 1]])).to_pylist() == re.findall(r"[^\x20\x09-\x0D]+", row or "")


def test_hashes_depend_on_the_string_alone():
    # Made-up strings: near anagrams, shared beginnings, one longer than a block.
    strings = [f"w{i}" for i in range(60_000)] + ["ab", "ba", "", "a", "aa", "x" * 400_000, "x" * 400_001, "ü", "ab ", " ab"]
    whole = texts.string_hashes(pa.array(strings))
    assert len(np.unique(whole)) == len(strings)
    assert np.array_equal(texts.string_hashes(pa.array(strings).slice(59_990)), whole[59_990:])
    assert np.array_equal(texts.string_hashes(pa.array(strings[-12:], pa.large_string())), whole[-12:])


def test_slices_bound_the_text_of_a_piece():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (3, 3, 3, 50, 1)] + [None]})
    assert [p.num_rows for p in texts.slices(batch, "text", limit=6)] == [2, 1, 1, 2]
