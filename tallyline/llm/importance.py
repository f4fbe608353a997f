"""Selecting texts that resemble good ones, by importance resampling.

Two generative models over hashed n-grams, one of target texts and one of the
whole corpus, give each text the logarithm of its importance weight (Xie et
al., 2023).  Adding Gumbel noise and taking the largest keys draws texts without
replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.frequencies import corpus_sums
from tallyline.llm.texts import mixed, with_text_results, word_hashes
from tallyline.sources.workspace import checkpoint_root

GRAMS = 1 << 14
#: Length in n-grams to which every text's weight refers, so that long texts are not extreme.
REFERENCE_LENGTH = 100
INTERVALS = 1000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs, and the text of each.

    Runs of signs are words of their own.  A doubled word is one kind of pair,
    whatever the word.
    """
    apart = pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 ")
    hashes, offsets = word_hashes(apart)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same_text = owner[1:] == owner[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(0), mixed(hashes[:-1] * np.uint64(3) + hashes[1:]))[same_text]
    found = np.concatenate([hashes, pairs]) >> np.uint64(50)
    return found.astype(np.int64), np.concatenate([owner, owner[1:][same_text]])


def _gram_counts(texts: pa.Array) -> np.ndarray:
    return np.bincount(_grams(texts)[0], minlength=GRAMS)


def gram_ratios(docs: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """Logarithm of each n-gram bucket's probability in the target texts over that in all texts."""
    wanted, raw = (corpus_sums(d, _gram_counts, GRAMS, text) + 1.0 for d in (target, docs))
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def good_documents(docs: DataFrame, labels: DataFrame, most: int = 5000) -> DataFrame:
    """Up to ``most`` documents with ``quality`` 1 in ``labels``, chosen by a hash of ``doc_id``."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return docs.join(F.broadcast(good.orderBy(F.xxhash64("doc_id")).limit(most)), "doc_id", "left_semi")


def _key_of_rank(keys: DataFrame, rank: int) -> float:
    """The ``rank``-th largest ``key``, by counting keys in ever smaller intervals."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        place = F.least(F.floor((F.col("key") - low) / (high - low) * INTERVALS), F.lit(INTERVALS - 1))
        inside = keys.where(F.col("key").between(low, high)).groupBy(place.alias("place"))
        for part in sorted(inside.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect(), reverse=True):
            if rank <= part.n:
                low, high = part.low, part.high
                break
            rank -= part.n
    return low


def sample_by_importance(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 1, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """A sample of ``share`` of the texts with words, likelier the more they resemble ``target``.

    Returns the columns of ``docs`` except the text, with ``log_weight``.
    Null texts and texts without words are never drawn.  Rows that agree in
    ``id`` and text are drawn together.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gram_ratios(docs, target, text))

    def make():
        def weigh(texts: pa.Array) -> dict[str, object]:
            grams, owner = _grams(texts)
            count = np.bincount(owner, minlength=len(texts))
            total = np.bincount(owner, shared.value[grams], minlength=len(texts))
            return {"log_weight": pa.array(total / np.maximum(count, 1) * REFERENCE_LENGTH, mask=count == 0)}

        return weigh

    chance: Column = (F.pmod(F.xxhash64(F.lit(seed), id, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = docs.withColumn("sampling key", -F.log(-F.log(chance)))
    weighed = with_text_results(noisy, make, "log_weight double", text).where("log_weight is not null")
    keyed = weighed.withColumn("sampling key", F.col("log_weight") + F.col("sampling key")).checkpoint()
    size = round(share * keyed.count())
    if size == 0:
        return keyed.limit(0).drop("sampling key")
    least = _key_of_rank(keyed.select(F.col("sampling key").alias("key")), size)
    return keyed.where(F.col("sampling key") >= least).drop("sampling key")
