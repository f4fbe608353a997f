"""Periodic runs in texts: passages that repeat a few words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are identical)
that holds its smallest period at least four times and cannot be extended.  The
search uses string synchronising sets (Kempa and Kociumaka, 2019).  At each
scale, a power of two, every fragment of that many words has a hashed name, and
positions where a name is the smallest around are selected.  The choice depends
on nearby words only, so a passage that occurs twice has the same positions in
both places.  Two neighbouring positions with equal words behind them propose
their distance as a period, and the words around them are compared.  Regions
whose period is small for the scale select nothing; their runs are known from
smaller scales, and the smallest periods are found by comparing words directly.
The work grows with the number of words times the number of scales.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyline.llm.texts import mixed, with_text_results, words

#: Times that a run holds its period, at least, and words in a run at least.
REPEATS, MIN_WORDS = 4, 6
#: Words in a fragment at the first scale; shorter periods are found directly.
FIRST_SCALE = 8
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(equal: np.ndarray, begins: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``[start, end)`` of the stretches of true values with ``least`` values or more.

    ``begins`` marks values that cannot continue the stretch before them;
    ``least`` holds one number for each value.
    """
    before = np.zeros(len(equal), bool)
    before[1:] = equal[:-1] & ~begins[1:]
    start = np.flatnonzero(equal & ~before)
    after = np.zeros(len(equal), bool)
    after[:-1] = equal[1:] & ~begins[1:]
    end = np.flatnonzero(equal & ~after) + 1
    long = end - start >= least[start]
    return start[long], end[long]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values; fewer at the end."""
    padded = np.full(-(-len(values) // width) * width + width, NONE)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: len(values)], up[width - 1 : width - 1 + len(values)])


class _Scale:
    """The texts that are long enough for one scale, their words and the names of their fragments."""

    def __init__(self, size: int, codes: np.ndarray, names: np.ndarray, texts: np.ndarray, lengths: np.ndarray) -> None:
        self.size, self.codes, self.names, self.texts, self.lengths = size, codes, names, texts, lengths
        self.start = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(texts)), lengths)

    def next(self) -> _Scale:
        """Fragments of twice the size, in texts that can hold a run at that scale."""
        names = self.doubled()
        long = self.lengths >= REPEATS * 2 * self.size
        if long.all():
            return _Scale(2 * self.size, self.codes, names, self.texts, self.lengths)
        kept = long[self.owner]
        return _Scale(2 * self.size, self.codes[kept], names[kept], self.texts[long], self.lengths[long])

    def doubled(self) -> np.ndarray:
        following = np.zeros_like(self.names)
        following[: -self.size] = self.names[self.size :]
        return mixed(mixed(self.names) * np.uint64(3) + following)

    def synchronised(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The selected positions and the names of the words behind them, two fragments long."""
        names = self.names.copy()
        place = np.full(max(int(runs[:, 0].max(initial=0)), int(self.texts.max())) + 1, -1)
        place[self.texts] = np.arange(len(self.texts))
        text, start, end, period = runs[(runs[:, 3] * REPEATS <= self.size) & (runs[:, 2] - runs[:, 1] >= self.size)].T
        here = place[text] >= 0
        first = self.start[place[text[here]]]
        n = len(names)
        periodic = np.bincount(first + start[here], minlength=n + 1) - np.bincount(first + end[here] - self.size + 1, minlength=n + 1)
        names[np.cumsum(periodic[:n]) > 0] = NONE
        least = _window_minima(names, self.size + 1)
        last = np.full(n, NONE)
        last[: -self.size] = names[self.size :]
        room = (self.start + self.lengths)[self.owner] - np.arange(n) >= 2 * self.size
        chosen = np.flatnonzero(room & (least != NONE) & ((names == least) | (last == least)))
        return chosen, self.doubled()[chosen]

    def compared(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Runs with the proposed periods around the positions ``at``, as text, start, end and period."""
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        text = self.owner[at]
        low = np.maximum(self.start[text], at - 2 * period)
        high = np.minimum((self.start + self.lengths)[text] - period, at + 2 * self.size + 2 * period)
        new = np.ones(len(at), bool)
        new[1:] = (period[1:] != period[:-1]) | (text[1:] != text[:-1]) | (low[1:] > high[:-1])
        first = np.flatnonzero(new)
        low, high, period = low[first], high[np.append(first[1:], len(at)) - 1], period[first]
        size = high - low
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(low - begin, size)
        shift = np.repeat(period, size)
        begins = np.zeros(len(place), bool)
        begins[begin] = True
        start, end = _stretches(self.codes[place] == self.codes[place + shift], begins, (REPEATS - 1) * shift)
        found, shift = place[start], shift[start]
        inside = found - self.start[self.owner[found]]
        return np.stack([self.texts[self.owner[found]], inside, inside + end - start + shift, shift], axis=1)


def periodic_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of the texts: rows of text, start, end and smallest period, in this order.

    ``codes`` are the texts' words as numbers, ``offsets`` where each text begins.
    """
    lengths = np.diff(offsets)
    filled = np.flatnonzero(lengths >= REPEATS)
    if not len(filled):
        return np.zeros((0, 4), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    found = []
    for period in range(1, FIRST_SCALE):
        equal = (codes[period:] == codes[:-period]) & (owner[period:] == owner[:-period])
        begins = np.zeros(len(equal), bool)
        begins[1:] = owner[1 : len(equal)] != owner[: len(equal) - 1]
        start, end = _stretches(equal, begins, np.full(len(equal), (REPEATS - 1) * period))
        first = offsets[owner[start]]
        found.append(np.stack([owner[start], start - first, end - first + period, np.full(len(start), period)], axis=1))
    scale = _Scale(1, codes, mixed(codes.astype(np.uint64) + np.uint64(1)), np.arange(len(lengths)), lengths)
    while len(scale.texts):
        if scale.size >= FIRST_SCALE:
            at, behind = scale.synchronised(np.concatenate(found))
            order = np.lexsort((at, behind))
            at, behind = at[order], behind[order]
            period = at[1:] - at[:-1]
            pairs = (behind[1:] == behind[:-1]) & (period >= scale.size) & (period < 2 * scale.size)
            pairs &= scale.owner[at[1:]] == scale.owner[at[:-1]]
            if pairs.any():
                found.append(scale.compared(at[:-1][pairs], period[pairs]))
        scale = scale.next()
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has all multiples of its smallest period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new & (runs[:, 2] - runs[:, 1] >= MIN_WORDS)]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(texts: pa.Array) -> dict[str, object]:
    codes, vocabulary, offsets = words(texts)
    runs = periodic_runs(codes, offsets)
    text, start, end, period = runs.T
    first = offsets[text]
    n = len(codes)
    gone = np.cumsum((np.bincount(first + start + period, minlength=n + 1) - np.bincount(first + end, minlength=n + 1))[:n]) > 0
    left = np.append(0, np.cumsum(~gone))[offsets]
    remaining = pa.ListArray.from_arrays(pa.array(left, pa.int32()), vocabulary.take(pa.array(codes[~gone])))
    fields = [pa.array(values, pa.int64()) for values in (start, end - start, period)]
    ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return {
        "n_words": pa.array(np.diff(offsets), pa.int64()),
        "runs": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
        "collapsed": pc.binary_join(remaining, " "),
    }


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the periodic runs of each text, and cut each run down to its first period.

    Returns the columns of ``docs`` except the text, with ``n_words``, ``runs``
    (start in words from 0, length and smallest period, ordered by start and
    period) and ``collapsed``, the remaining words joined by single spaces.
    These replace columns of their names.  Words are ``[^\\x20\\x09-\\x0D]+``.
    Null and empty texts have no words and no runs, and collapse to an empty text.
    """
    fields = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_text_results(docs, lambda: _collapse, fields, text)
