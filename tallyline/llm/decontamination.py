"""Documents that hold benchmark items, word for word or paraphrased.

Benchmark items are cut into passages, whose TF-IDF matrix is reduced to a latent
space of fixed size by a randomised singular value decomposition (Halko et al.,
2011), with the products of the large matrix computed in Spark tasks.  Every
passage of every document that shares enough words with the benchmark is folded
into that space, and items with a high cosine are candidates.  So are items that
share five words in a row, which finds literal copies however large the benchmark
is.  Candidates are confirmed by the longest common subsequence of words, for the
whole item and for its end, which holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallyline.llm.frequencies import BUCKETS, buckets, corpus_sums, inverse_frequencies
from tallyline.llm.texts import mixed, string_hashes, with_text_results, words

PASSAGE, STEP = 32, 12
#: Directions of the latent space, further ones during its search, and products with the large matrix.
RANK, SPARE, ROUNDS = 96, 8, 3
#: Cosine from which a document and an item are compared, and the share of the item's vector that the document must cover.
COSINE, COVERED = 0.5, 0.4
#: Words in a row that make an item a candidate.
LITERAL = 5
#: Shares of an item's words, and of its last words, that must appear in order.
COMMON, COMMON_ANSWER = 0.7, 0.5
#: Words of an item that must appear in any case, and how far they may be spread, in lengths of the item.
FEWEST, SPREAD = 8, 1.25
ITEMS_PER_SCAN = 4000
#: For words that all items hold.
LEAST_RARITY = np.float32(0.1)
FIXED_POINT = float(1 << 24)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in lower case, and the offsets of each text's words."""
    codes, vocabulary, offsets = words(pc.utf8_lower(texts))
    return string_hashes(vocabulary)[codes], offsets


def passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``[start, end)`` pairs of all passages, and the text each belongs to.

    Passages are ``PASSAGE`` words long and start every ``STEP`` words; the last
    one of a text may be shorter.
    """
    lengths = np.diff(offsets)
    count = np.where(lengths > 0, 1 + -(-np.maximum(lengths - PASSAGE, 0) // STEP), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    start = offsets[:-1][owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    return np.stack([start, np.minimum(start + PASSAGE, offsets[1:][owner])], axis=1), owner


def _projected(rows: np.ndarray, spans: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums of the table's rows for each span's words; the table's last row is zero."""
    at = spans[:, :1] + np.arange(PASSAGE)
    chosen = np.where(at < spans[:, 1:], rows[np.minimum(at, len(rows) - 1)] if len(rows) else 0, len(table) - 1)
    return table[chosen].sum(axis=1)


def _weighted(rows: np.ndarray, spans: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Distinct words of each passage, their TF-IDF weights scaled to a norm of one, and the norm before."""
    for start, end in spans:
        held, times = np.unique(rows[start:end], return_counts=True)
        norm = np.linalg.norm(times * weights[held])
        yield held, times * weights[held] / norm, norm


def common_words(item: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit for each word of ``item``."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in region:
        if found := where.get(word, 0) & free:
            free = ((free + found) | (free - found)) & full
    return len(item) - free.bit_count()


def latent_basis(items: DataFrame, rarity: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Directions (as columns, over the word buckets ``held``) along which the items' passages differ most.

    Each round multiplies the passage matrix and its transpose with a narrow
    matrix in Spark tasks; only products of fixed size reach the driver program.
    """
    row = np.zeros(BUCKETS, np.int32)
    row[held] = np.arange(len(held))
    weights = rarity[held]
    width = min(RANK + SPARE, len(held))
    narrow = np.linalg.qr(np.random.default_rng(0).standard_normal((len(held), width)))[0]
    for _ in range(ROUNDS):

        def products(texts: pa.Array, narrow: np.ndarray = narrow) -> np.ndarray:
            hashes, offsets = hashed_words(texts)
            total = np.zeros(narrow.shape)
            for words_held, weight, _ in _weighted(row[buckets(hashes)], passages(offsets)[0], weights):
                total[words_held] += np.outer(weight, weight @ narrow[words_held])
            return np.rint(total * FIXED_POINT).astype(np.int64).ravel()

        product = corpus_sums(items, products, narrow.size).reshape(narrow.shape) / FIXED_POINT
        values, turned = np.linalg.eigh(narrow.T @ product)
        strongest = narrow @ turned[:, ::-1][:, :RANK]
        narrow = np.linalg.qr(product)[0]
    return strongest[:, values[::-1][:RANK] > 1e-6].astype(np.float32)


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items as words, as vectors of the latent space and as hashes of words in a row.

    ``row`` maps a word bucket to its row of ``table``, and ``most`` is the largest
    share of an item's passage that one word of the bucket can cover.  ``literal``
    holds, for each length, sorted hashes with their items and places.
    """

    ids: list[int]
    words: list[list[bytes]]
    row: np.ndarray
    most: np.ndarray
    table: np.ndarray
    owner: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    literal: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _in_a_row(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` neighbouring words of one text, and where they begin."""
    at = np.flatnonzero(np.arange(len(hashes)) + length <= np.repeat(offsets[1:], np.diff(offsets)))
    found = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        found[: len(hashes) - k] = found[: len(hashes) - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]
    return mixed(found[at]), at


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-6))


def build_index(ids: list[int], texts: list[str], rarity: np.ndarray, held: np.ndarray, basis: np.ndarray) -> ItemIndex:
    """Fold the items into the latent space, and hash all their stretches of ``LITERAL`` words."""
    hashes, offsets = hashed_words(pa.array(texts, pa.string()))
    places = buckets(hashes)
    spans, owner = passages(offsets)
    row, most = np.full(BUCKETS, len(held), np.int32), np.zeros(BUCKETS, np.float32)
    row[held] = np.arange(len(held))
    for words_held, weight, norm in _weighted(places, spans, rarity):
        np.maximum.at(most, words_held, weight * rarity[words_held] / norm)
    table = np.concatenate([rarity[held][:, None] * basis, np.zeros((1, basis.shape[1]), np.float32)])
    literal = {}
    lengths = np.minimum(np.diff(offsets), LITERAL)
    for length in np.unique(lengths).tolist():
        found, at = _in_a_row(hashes, offsets, length)
        item = np.searchsorted(offsets, at, side="right") - 1
        own = lengths[item] == length
        order = np.argsort(found[own], kind="stable")
        literal[length] = found[own][order], item[own][order], (at - offsets[item])[own][order]
    split = [t.lower().encode().split() for t in texts]
    vectors = _projected(row[places], spans, table)
    lengths = _lengths(vectors)
    return ItemIndex(ids, split, row, most, table, owner, vectors / lengths[:, None], lengths, literal)


def holds(item: list[bytes], region: list[bytes]) -> bool:
    """Whether a stretch of ``region`` holds enough of the item's words, and of its last words, in order."""
    needed = max(COMMON * len(item), min(len(item), FEWEST))
    if common_words(item, region) < needed:
        return False
    answer = item[-max(3, len(item) // 4) :]
    reach = int(SPREAD * len(item))
    own = set(item)
    for start in range(len(region)):
        if region[start] in own:
            part = region[start : start + reach]
            if common_words(item, part) >= needed and common_words(answer, part) >= COMMON_ANSWER * len(answer):
                return True
    return False


class _Searcher:
    def __init__(self, indexes: list[ItemIndex]) -> None:
        self.indexes = indexes

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        hashes, offsets = hashed_words(texts)
        found = [set() for _ in range(len(texts))]
        split: dict[int, list[bytes]] = {}
        for index in self.indexes:
            for text, item, low, high in sorted({*self.literal(index, hashes, offsets), *self.similar(index, hashes, offsets)}):
                if index.ids[item] in found[text]:
                    continue
                if text not in split:
                    split = {text: texts[text].as_py().lower().encode().split()}
                reach = int(SPREAD * len(index.words[item]))
                if holds(index.words[item], split[text][max(0, low - reach) : high + reach]):
                    found[text].add(index.ids[item])
        return {"leaked_items": pa.array([sorted(f) for f in found], pa.list_(pa.int64()))}

    def literal(self, index: ItemIndex, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item and place of each stretch of words that is also in an item."""
        for length, (known, items, places) in index.literal.items():
            found, at = _in_a_row(hashes, offsets, length)
            likely = np.zeros(1 << 20, bool)
            likely[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(likely[found >> np.uint64(44)])
            first, last = (np.searchsorted(known, found[maybe], side=side) for side in ("left", "right"))
            for k in np.flatnonzero(last > first).tolist():
                word = int(at[maybe[k]])
                text = int(np.searchsorted(offsets, word, side="right")) - 1
                for entry in range(first[k], last[k]):
                    begin = max(0, word - int(offsets[text]) - int(places[entry]))
                    yield text, int(items[entry]), begin, begin + len(index.words[items[entry]])

    def similar(self, index: ItemIndex, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item and place of each passage with a high cosine to a passage of an item."""
        places = buckets(hashes)
        spans, owner = passages(offsets)
        most = np.concatenate(([0], np.cumsum(index.most[places], dtype=np.float64)))
        # No item's passage can be covered by more than the sum of what each word covers at most.
        near = np.flatnonzero(most[spans[:, 1]] - most[spans[:, 0]] >= COVERED)
        rows = index.row[places]
        for part in np.array_split(near, len(near) // 1000 + 1):
            vectors = _projected(rows, spans[part], index.table)
            along = vectors @ index.vectors.T
            close = (along >= COSINE * _lengths(vectors)[:, None]) & (along >= COVERED * index.lengths)
            for at, passage in zip(*np.nonzero(close), strict=True):
                text = int(owner[part[at]])
                start, end = (spans[part[at]] - offsets[text]).tolist()
                yield text, int(index.owner[passage]), start, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``leaked_items``: the ids of the benchmark items found in each whole text.

    ``benchmark`` holds ``item_id`` (an integer) and ``text``.  It is the query
    set: blocks of ``ITEMS_PER_SCAN`` items pass through the driver program, and
    each adds a pass over the texts.  An item counts as found if ``COMMON`` of its
    words (at least ``FEWEST``, or all of a shorter item) and ``COMMON_ANSWER`` of its last quarter
    stand in order within ``SPREAD`` times its length, in any letter case.  Null
    and empty texts and items match nothing.  The text is returned only with
    ``keep_text``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text rlike '[^ \\t-\\r]'").dropna().distinct()
    # Words are weighted by the benchmark alone, so an item that leaks often weighs no less.
    rarity = np.maximum(inverse_frequencies(items.select(F.lower("text").alias("text"))), LEAST_RARITY) ** 2
    held = np.flatnonzero(rarity < rarity.max(initial=0))
    found, columns = docs, []
    if len(held):
        basis = latent_basis(items, rarity, held)
        waiting = []
        for row in items.orderBy("item_id", "text").toLocalIterator():
            waiting.append(row)
            if len(waiting) == ITEMS_PER_SCAN:
                found = _scanned(found, waiting, (rarity, held, basis), text, columns)
                waiting = []
        if waiting:
            found = _scanned(found, waiting, (rarity, held, basis), text, columns)
    union = F.array_distinct(F.concat(*columns)) if columns else F.array().cast("array<bigint>")
    return found.drop("leaked_items").withColumn("leaked_items", union).drop(*columns, *([] if keep_text else [text]))


def _scanned(docs: DataFrame, items: list, space: tuple[np.ndarray, ...], text: str, columns: list[str]) -> DataFrame:
    """``docs`` with one more column of leaked items, whose name is added to ``columns``."""
    shared = docs.sparkSession.sparkContext.broadcast([build_index([r.item_id for r in items], [r.text for r in items], *space)])
    found = with_text_results(docs, lambda: _Searcher(shared.value), "leaked_items array<bigint>", text, keep_text=True)
    columns.append(f"leaked items {len(columns)}")
    return found.withColumnRenamed("leaked_items", columns[-1])
