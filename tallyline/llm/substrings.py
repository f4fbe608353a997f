"""Removal of long word sequences that occur more than once in a corpus.

The search follows recompression: runs of one word get a common name, then
rounds of pair naming merge neighbouring symbols.  A name depends only on the
words it covers and on a few words around them (its context), so wherever the
same words occur, their interior gets the same names.  A window holding the
whole context of a name that occurs once in the corpus therefore cannot be
repeated.  Only the other windows are compared, by a 96-bit hash of their words.

Whether a name or window occurs elsewhere is settled by two exchanges.  The
corpus is cut into chunks of a few megabytes by a hash of its rows.  A chunk
sends each distinct hash once, packed by hash range, and gets one bit back.  A
passage that fills a third of all documents thus costs one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyline.llm.texts import mixed, string_hashes, words

CHUNK_BYTES = 4 << 20
#: Text for which there is one hash range.
RANGE_BYTES = 16 << 20
NAMES, WINDOWS = 0, 1
PARCEL = "part int, kind int, chunk int, packed binary"
SENT = {NAMES: np.dtype("<u4"), WINDOWS: np.dtype([("high", "<u8"), ("low", "<u4")])}
NOWHERE = 1 << 40


def name_symbols(hashes: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols left after ``rounds`` of pair naming, with their contexts.

    ``first`` marks words that begin a text.  The context ``[low, high)`` of a
    symbol is a range of word positions: the same words elsewhere get the same
    name.  It reaches outside the text where the text's end decided the name.
    """
    n = len(hashes)
    begins = np.ones(n, bool)
    begins[1:] = (hashes[1:] != hashes[:-1]) | first[1:]
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    run = (end - start).astype(np.uint64)
    names = np.where(run > 1, mixed(hashes[start] + run * np.uint64(0x9E3779B97F4A7C15)), hashes[start])
    low, high, first = start - 1, end + 1, first[start]
    for turn in range(rounds):
        left = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        last = np.append(first[1:], True)
        pair = np.zeros(len(names), bool)
        pair[:-1] = left[:-1] & ~left[1:] & ~first[1:]
        # A symbol stays single because of one neighbour, or of the text's end.
        before = np.where(first, -NOWHERE, np.append(-NOWHERE, low[:-1]))
        after = np.where(last, NOWHERE, np.append(high[1:], NOWHERE))
        following = np.append(names[1:], np.uint64(0))
        low = np.where(left, low, np.minimum(low, before))
        high = np.where(left, np.maximum(high, after), high)
        names = np.where(pair, mixed(mixed(names) * np.uint64(3) + following), names)
        kept = np.ones(len(names), bool)
        kept[1:] = ~pair[:-1]
        names, low, high, first = names[kept], low[kept], high[kept], first[kept]
    return names, low, high


def window_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A 96-bit hash of the ``window`` words from each of the ``starts``."""
    found = np.empty(len(starts), SENT[WINDOWS])
    for part, base in (("high", 0xD6E8FEB86659FD93), ("low", 0xA0761D6478BD642F)):
        steps = np.full(len(hashes) + 1, base, np.uint64)
        steps[0] = 1
        back = np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
        back[0] = 1
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes ^ np.uint64(base)) * np.cumprod(steps)[:-1]))
        value = mixed((sums[starts + window] - sums[starts]) * np.cumprod(back)[starts])
        found[part] = value if part == "high" else value >> np.uint64(32)
    return found


class _Chunk:
    """The words of one chunk and what is known about their repeats."""

    def __init__(self, texts: pa.Array, window: int, rounds: int) -> None:
        self.codes, self.vocabulary, self.offsets = words(texts)
        self.hashes = string_hashes(self.vocabulary)[self.codes]
        self.window = window
        n = len(self.hashes)
        lengths = np.diff(self.offsets)
        self.text_start = np.repeat(self.offsets[:-1], lengths)
        self.text_end = np.repeat(self.offsets[1:], lengths)
        first = np.arange(n) == self.text_start
        names, low, high = name_symbols(self.hashes, first, rounds) if n else (self.hashes,) * 3
        inside = (high - low <= window) & (low >= 0) & (high <= n)
        names, low, high = names[inside], low[inside].astype(np.int64), high[inside].astype(np.int64)
        inside = (low >= self.text_start[low]) & (high <= self.text_end[low]) if n else np.zeros(0, bool)
        self.names, self.low, self.high = names[inside], low[inside], high[inside]

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold no context of an unshared name."""
        n = len(self.hashes)
        low, high = self.low[~shared], self.high[~shared]
        begins = np.maximum(high - self.window, self.text_start[low])
        held = np.cumsum(np.bincount(begins, minlength=n + 1) - np.bincount(low + 1, minlength=n + 1))
        fits = np.arange(n) + self.window <= self.text_end
        return np.flatnonzero((held[:-1] == 0) & fits)

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Marks the words of the windows that begin at ``starts``."""
        steps = np.zeros(len(self.hashes) + 1, np.int32)
        steps[starts] += 1
        steps[starts + self.window] -= 1
        return np.cumsum(steps[:-1]) > 0


def _ordered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values``, and which of them then equal the one before."""
    order = np.lexsort((values["low"], values["high"])) if values.dtype.names else np.argsort(values)
    again = np.zeros(len(values), bool)
    again[1:] = values[order[1:]] == values[order[:-1]]
    return order, again


def _bounds(distinct: np.ndarray, parts: int) -> np.ndarray:
    """Where each hash range begins and ends among sorted hashes."""
    top = (distinct["high"] if distinct.dtype.names else distinct) >> np.uint64(32)
    return np.searchsorted(top, np.array([(p << 32) // parts for p in range(parts)] + [1 << 32], np.uint64))


def _parcels(kind: int, chunk: int, values: np.ndarray, parts: int) -> pa.Table:
    """One row for each hash range that holds any of a chunk's distinct values."""
    order, again = _ordered(values)
    distinct = values[order[~again]]
    bounds = _bounds(distinct, parts)
    sent = distinct.astype(SENT[kind]) if kind == WINDOWS else (distinct & np.uint64(0xFFFFFFFF)).astype("<u4")
    filled = np.flatnonzero(np.diff(bounds))
    return pa.table(
        {
            "part": pa.array(filled, pa.int32()),
            "kind": pa.array(np.full(len(filled), kind), pa.int32()),
            "chunk": pa.array(np.full(len(filled), chunk), pa.int32()),
            "packed": pa.array([sent[bounds[p] : bounds[p + 1]].tobytes() for p in filled], pa.binary()),
        }
    )


def _answers(parcels: pa.Table) -> pa.Table:
    """For one hash range: a bit for each value sent, set if several chunks sent it."""
    kind = parcels["kind"][0].as_py()
    sent = [np.frombuffer(b, SENT[kind]) for b in parcels["packed"].to_pylist()]
    values = np.concatenate(sent)
    order, again = _ordered(values)
    shared = np.zeros(len(values), bool)
    shared[order] = again | np.append(again[1:], False)
    ends = np.cumsum([len(s) for s in sent])
    bits = [np.packbits(part).tobytes() for part in np.split(shared, ends[:-1])]
    return parcels.set_column(3, "packed", pa.array(bits, pa.binary()))


def _shared(kind: int, values: np.ndarray, answers: pa.Table, parts: int) -> np.ndarray:
    """Which of a chunk's values occur more than once, here or in other chunks."""
    order, again = _ordered(values)
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(~again) - 1
    distinct = values[order[~again]]
    several = np.bincount(places, minlength=len(distinct)) > 1
    bounds = _bounds(distinct, parts)
    rows = answers.filter(pc.equal(answers["kind"], kind))
    for part, packed in zip(rows["part"].to_pylist(), rows["packed"].to_pylist(), strict=True):
        size = bounds[part + 1] - bounds[part]
        several[bounds[part] : bounds[part + 1]] |= np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)
    return several[places]


def remove_repeats(docs: DataFrame, window: int = 35, rounds: int = 6, text: str = "text") -> DataFrame:
    """Remove every word covered by a word window that occurs more than once.

    Words are ``[^\\x20\\x09-\\x0D]+``.  A window is ``window`` consecutive words
    of one text; it counts as repeated if its words also start anywhere else,
    the same text included, judged on the texts as given.  Every copy is
    removed.  Returns the columns of ``docs`` with the remaining words joined
    by single spaces as the text, and ``n_words`` and ``n_removed``, which
    replace columns of those names.  Null texts have no words and become empty.

    ``docs`` is read twice: once to size the chunks, once to deal them out.
    """
    spark = docs.sparkSession
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    kept = [f for f in docs.schema if f.name.lower() not in {"n_words", "n_removed"}]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept]).withColumn(text, F.col(text).cast("string"))
    size = source.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(32, size // RANGE_BYTES)
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // CHUNK_BYTES)
    # Arrow needs names that are unique, so the columns travel under numbers.
    dealt = source.select(
        F.pmod(F.xxhash64(*[F.col(f"`{f.name}`") for f in kept if f.name == text or f.name.lower() == "doc_id"]), F.lit(chunks))
        .cast("int")
        .alias("chunk"),
        *[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)],
    )
    text_at = f"c{[f.name.lower() for f in kept].index(text.lower())}"

    def send_names(key: tuple, table: pa.Table) -> pa.Table:
        own = _Chunk(table[text_at].combine_chunks(), window, rounds)
        return _parcels(NAMES, key[0].as_py(), own.names, parts)

    def compare(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(table[text_at].combine_chunks(), window, rounds)
        starts = own.candidates(_shared(NAMES, own.names, answers, parts))
        return _parcels(WINDOWS, key[0].as_py(), window_hashes(own.hashes, starts, window), parts)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(table[text_at].combine_chunks(), window, rounds)
        starts = own.candidates(_shared(NAMES, own.names, answers, parts))
        repeated = _shared(WINDOWS, window_hashes(own.hashes, starts, window), answers, parts)
        gone = own.covered(starts[repeated])
        left = np.append(0, np.cumsum(~gone))[own.offsets]
        remaining = pa.ListArray.from_arrays(pa.array(left, pa.int32()), own.vocabulary.take(pa.array(own.codes[~gone])))
        columns = {f"c{i}": table[f"c{i}"] for i in range(len(kept))}
        columns[text_at] = pc.binary_join(remaining, " ")
        total = np.diff(own.offsets)
        return pa.table(columns | {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(total - np.diff(left), pa.int64())})

    by_chunk = dealt.groupBy("chunk")
    names = by_chunk.applyInArrow(send_names, PARCEL).groupBy("part").applyInArrow(_answers, PARCEL)
    windows = by_chunk.cogroup(names.groupBy("chunk")).applyInArrow(compare, PARCEL)
    answers = names.unionAll(windows.groupBy("part").applyInArrow(_answers, PARCEL))
    result = StructType(
        [StructField(f"c{i}", StringType() if f"c{i}" == text_at else f.dataType) for i, f in enumerate(kept)] + added
    )
    done = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(cut, result)
    return done.toDF(*[f.name for f in kept], "n_words", "n_removed")
