"""Exact token counts for byte-level BPE tokenizers.

Most words of ordinary text are whole tokens.  Which vocabulary entries encode
alone as one token is established once, with the tokenizer itself; texts are
then split into pre-tokens, the whole ones count as one each, and only the
others go through the merges, each distinct one once per task.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tallyline.llm.texts import with_text_results

#: The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes, standing alone, as one token."""
    tokenizer = Tokenizer.from_str(definition)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = range(tokenizer.get_vocab_size())
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)]
    single = [s for s in strings if s and s not in special and PRE_TOKEN.fullmatch(s) and "�" not in s]
    encoded = tokenizer.encode_batch(single, add_special_tokens=False)
    return [s for s, e in zip(single, encoded, strict=True) if len(e.ids) == 1 and PRE_TOKEN.findall(s) == [s]]


class _Counter:
    """Tokens of whole texts; holds the counts of pre-tokens seen by a task."""

    def __init__(self, definition: str, whole: list[str]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = whole
        self.known = dict.fromkeys(whole, 1)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def merge(self, pieces: list[str]) -> None:
        """Learn the token counts of pre-tokens that are not whole tokens."""
        for start in range(0, len(pieces), 10_000):
            part = pieces[start : start + 10_000]
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part))
            self.known.update(zip(part, counts.tolist(), strict=True))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            pieces = PRE_TOKEN.findall(part)
            counts = list(map(self.known.get, pieces))
            if None in counts:
                self.merge(list({p for p, n in zip(pieces, counts, strict=True) if n is None}))
                counts = map(self.known.__getitem__, pieces)
            total += sum(counts)
        if len(self.known) > REMEMBERED + len(self.whole):
            self.known = dict.fromkeys(self.whole, 1)
        return total

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        return {
            "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
            "n_tokens": pa.array([self.count(t) for t in texts.to_pylist()], pa.int64()),
        }


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Token counts of every whole text, as the tokenizer's library gives them.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE
    without normalizer, readable by the driver program.  Returns the columns
    of ``docs`` except the text, and ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``.  No begin or end tokens are added; special strings inside a
    text count as one token.  Null and empty texts have 0 tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    described = json.loads(definition)
    splitter = described.get("pre_tokenizer") or {}
    if described.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    whole = whole_tokens(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole))
    counted = with_text_results(docs, lambda: _Counter(*shared.value), "n_bytes long, n_tokens long", text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
