"""Statistics of all texts of a corpus, in tables of fixed size.

Words are hashed into a fixed number of buckets, so the counts fit in memory
whatever the corpus holds.  Rare words that share a bucket look a little less
rare; the weights derived from the counts are logarithmic and hardly change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyline.llm.texts import slices, word_hashes

BUCKETS = 1 << 16
SECTION = 1 << 12


def corpus_sums(docs: DataFrame, measure: Callable[[pa.Array], np.ndarray], size: int, text: str = "text") -> np.ndarray:
    """Sum of ``measure`` (``size`` whole numbers for an array of texts) over all texts.

    Each task sends its sums, in sections that are added up apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for piece in slices(batch, text):
                found += measure(piece.column(text))
        sections = np.split(found, range(SECTION, size, SECTION))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sections)), pa.int32()), pa.array([s.tobytes() for s in sections], pa.binary())], ["section", "counts"]
        )

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in parts["counts"].to_pylist())
        return pa.table({"section": parts["section"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    fields = "section int, counts binary"
    sums = docs.select(F.col(text).cast("string").alias(text)).mapInArrow(count, fields).groupBy("section").applyInArrow(add, fields)
    sections = [np.frombuffer(r.counts, np.int64) for r in sorted(sums.collect())]
    return np.concatenate(sections) if sections else np.zeros(size, np.int64)


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each word hash."""
    return (hashes >> np.uint64(48)).astype(np.int32)


def inverse_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """``ln((documents + 1) / (documents with the bucket's words + 1))`` for each bucket, over all documents."""

    def holding(texts: pa.Array) -> np.ndarray:
        hashes, offsets = word_hashes(texts)
        places = buckets(hashes).astype(np.uint16)
        order = np.argsort(places, kind="stable")
        places, owner = places[order], np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])
        return np.append(np.bincount(places[new], minlength=BUCKETS), len(texts))

    found = corpus_sums(docs, holding, BUCKETS + 1, text)
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32)
