"""Arrow helpers shared by the operators that read whole texts in Python tasks.

Spark partitions the rows and ships them as Arrow batches; the helpers cut a
batch into pieces of bounded size, so a task's memory follows the longest
single text rather than the batch, and turn texts into word arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 18
#: For each base of the string hash, a random value for each byte.
LETTER_VALUES = {
    base: np.random.default_rng(base % 1000).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    for base in (0xD6E8FEB86659FD93, 0xA0761D6478BD642B)
}


def slices(batch: pa.RecordBatch, *texts: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` with at most ``limit`` bytes in the columns ``texts``.

    A single longer row forms its own piece.
    """
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(t)), 0).to_numpy(zero_copy_only=False) for t in texts)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text.

    Returns the words as codes into a vocabulary, the vocabulary, and the
    offsets of each text's words (one more than there are texts).  A null text
    has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    counts = np.concatenate(([0], np.cumsum(real)))
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, counts[ends.astype(np.int64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, a different one for each input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    steps = np.full((2, size), base, np.uint64)
    steps[1], steps[:, 0] = pow(base, -1, 1 << 64), 1
    return tuple(np.cumprod(steps, axis=1))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process.

    Two polynomial hashes over the strings' bytes, computed for many strings at
    once and mixed into one value.
    """
    found = np.zeros(len(strings), np.uint64)
    if not len(strings):
        return found
    _, offsets, data = strings.buffers()
    width = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    ends = np.frombuffer(offsets, width)[strings.offset :][: len(strings) + 1].astype(np.int64)
    start = 0
    while start < len(strings):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + HASH_BYTES, side="right")) - 1)
        places = ends[start : stop + 1] - ends[start]
        part = np.frombuffer(data, np.uint8)[ends[start] : ends[stop]] if places[-1] else np.zeros(0, np.uint8)
        size = max(HASH_BYTES, 1 << int(places[-1]).bit_length())
        for base, letters in LETTER_VALUES.items():
            powers, inverses = _powers(base, size)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(letters[part] * powers[: len(part)])))
            found[start:stop] = mixed(found[start:stop]) + (sums[places[1:]] - sums[places[:-1]]) * inverses[places[:-1]]
        start = stop
    return mixed(found)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and the offsets of each text's words."""
    codes, vocabulary, offsets = words(texts)
    return string_hashes(vocabulary)[codes], offsets


def per_text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one or more columns) over each text's words; 0 for none."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0)
    return sums


def with_text_results(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.Array], dict[str, object]]],
    fields: str,
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``docs``, without its text unless ``keep_text``, with columns computed from whole texts.

    ``make`` runs once per task and returns a function from an array of texts
    to one array per field of ``fields``.  Columns of ``docs`` whose names
    clash with a result (in any letter case) give way to it.
    """
    added = StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names} | (set() if keep_text else {text.lower()})
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    source = docs if keep_text else docs.select(*[docs[f"`{f.name}`"] for f in kept], docs[text].cast("string").alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for piece in slices(batch, text):
                found = compute(piece.column(text))
                columns = [piece.column(f.name) for f in kept] + [pa.array(found[n]) for n in added.names]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + added.names)

    return source.mapInArrow(run, StructType([*kept, *added]))
