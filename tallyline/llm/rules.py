"""Quality rules learnt as an ordered decision list.

A text's statistics come from DataFrame expressions.  Sequential covering
learns from labelled texts: it grows a conjunction of thresholds that singles
out one class, prunes it on texts set aside, adds it to the list, and goes on
with the texts that no rule covers yet.  The list becomes one ordered Spark
conditional expression that people can read and edit.  The learner sees only
counts of texts per combination of threshold intervals, aggregated by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.columns import let, places

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
INTERVALS = 10

#: What rules may look at, as expressions over the statistics.
MEASURES = {
    "words": "n_words",
    "mean word length": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur at least twice in the text."""
    hashes = F.transform(places(0, F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])),
        )
        # Each window adds its words beyond those of the window before it.
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(at - s["last"], F.lit(WINDOW))).alias("n"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start, step, lambda s: s["n"])

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(ordered, covered))

    return let(hashes, count)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` except the text, and statistics of each whole text.

    Words are ``[^\\x20\\x09-\\x0D]+``.  ``n_words``; ``word_chars``: characters in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with
    a word that equal an earlier line; ``n_repeat_words``: words in five-word
    windows that occur at least twice in the text.  Null texts have none of them.
    Columns of ``docs`` with these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    without = lambda letters: F.length(F.translate(value, letters, ""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    words = F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "")
    measured = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias(names[0]),
            without(SPACE).cast("long").alias(names[1]),
            (F.length(value) - without(SYMBOLS)).cast("long").alias(names[2]),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias(names[3]),
            _repeated_words(w).cast("long").alias(names[4]),
        ),
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*names, text.lower()}]
    # A generator keeps the statistics from being computed again for each use.
    return docs.select(*kept, F.inline(F.array(measured)))


@dataclass(frozen=True)
class Rule:
    """A text is kept or not if all ``(measure, lower bound, upper bound)`` hold: lower <= value < upper."""

    conditions: tuple[tuple[str, float, float], ...]
    kept: bool

    def condition(self) -> Column:
        tests = []
        for measure, low, high in self.conditions:
            value = F.expr(MEASURES[measure])
            tests += [value >= low] * (low > float("-inf")) + [value < high] * (high < float("inf"))
        return reduce(Column.__and__, tests, F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression over the statistics; the first that holds decides."""
    *ordered, last = rules
    if not ordered:
        return F.lit(last.kept)
    chain = F.when(ordered[0].condition(), ordered[0].kept)
    for rule in ordered[1:]:
        chain = chain.when(rule.condition(), rule.kept)
    return chain.otherwise(last.kept)


class _Cells:
    """Counts of labelled texts per combination of threshold intervals."""

    def __init__(self, rows: list[tuple[tuple[int, ...], bool, int, int]]) -> None:
        self.rows = rows

    def covered(self, box: dict[int, tuple[int, int]], held: bool) -> tuple[int, int]:
        """Texts of both classes inside the box, among those set aside or the others."""
        good = bad = 0
        for cell, aside, g, b in self.rows:
            if aside == held and all(low <= cell[m] < high for m, (low, high) in box.items()):
                good, bad = good + g, bad + b
        return good, bad

    def by_interval(self, box: dict[int, tuple[int, int]], sizes: list[int]) -> list[list[tuple[int, int]]]:
        """Texts of both classes inside the box, for each measure's intervals; none set aside."""
        found = [[(0, 0)] * size for size in sizes]
        for cell, aside, g, b in self.rows:
            if not aside and all(low <= cell[m] < high for m, (low, high) in box.items()):
                for m, k in enumerate(cell):
                    good, bad = found[m][k]
                    found[m][k] = (good + g, bad + b)
        return found

    def without(self, box: dict[int, tuple[int, int]]) -> _Cells:
        return _Cells([r for r in self.rows if not all(low <= r[0][m] < high for m, (low, high) in box.items())])


def _precision(counts: tuple[int, int], kept: bool) -> float:
    """Share of the wanted class, smoothed towards one half."""
    return ((counts[0] if kept else counts[1]) + 1) / (sum(counts) + 2)


def _grow(cells: _Cells, kept: bool, sizes: list[int]) -> dict[int, tuple[int, int]]:
    """Add the threshold that gains most information, until none helps."""
    box: dict[int, tuple[int, int]] = {}
    while True:
        found = cells.by_interval(box, sizes)
        total = lambda part: (sum(g for g, _ in part), sum(b for _, b in part))
        now = _precision(total(found[0]), kept)
        best, choice = 0.0, None
        for m, size in enumerate(sizes):
            low, high = box.get(m, (0, size))
            for option in [(low, cut) for cut in range(low + 1, high)] + [(cut, high) for cut in range(low + 1, high)]:
                counts = total(found[m][slice(*option)])
                wanted = counts[0] if kept else counts[1]
                gain = wanted * (_precision(counts, kept) - now)
                if gain > best:
                    best, choice = gain, {**box, m: option}
        if choice is None:
            return box
        box = choice


def _prune(cells: _Cells, box: dict[int, tuple[int, int]], kept: bool) -> dict[int, tuple[int, int]]:
    """Drop conditions as long as texts set aside are told apart no worse."""

    def worth(b: dict[int, tuple[int, int]]) -> float:
        good, bad = cells.covered(b, True)
        right, wrong = (good, bad) if kept else (bad, good)
        return (right - wrong) / (right + wrong + 1)

    while len(box) > 1:
        shorter = max(({k: v for k, v in box.items() if k != m} for m in box), key=worth)
        if worth(shorter) < worth(box):
            break
        box = shorter
    return box


def learn_rules(statistics: DataFrame, label: str = "quality", id: str = "doc_id", precision: float = 0.8) -> list[Rule]:
    """An ordered decision list from statistics with a 0/1 ``label``; the last rule always holds.

    Thresholds are quantiles over all labelled texts.  Rows without a label are
    passed over.  Rules that reject texts come first and need the ``precision``
    on texts set aside; all others are kept.
    """
    labelled = statistics.where(F.col(label).isNotNull())
    values = {f"m{i}": F.expr(e).cast("double") for i, e in enumerate(MEASURES.values())}
    shares = [k / INTERVALS for k in range(1, INTERVALS)] + [0.95, 0.98]
    measured = labelled.select(*[v.alias(k) for k, v in values.items()], F.col(label).alias("good"), (F.pmod(F.xxhash64(id), F.lit(3)) == 0).alias("aside"))
    quantiles = measured.agg(*[F.percentile_approx(m, F.array(*map(F.lit, shares)), F.lit(2000)) for m in values]).first()
    cuts = [sorted(set(q or [])) for q in quantiles]
    cell = F.array(*[reduce(Column.__add__, [(F.col(m) >= c).cast("int") for c in cut], F.lit(0)) for m, cut in zip(values, cuts, strict=True)])
    counted = measured.groupBy(cell.alias("cell"), "aside").agg(F.sum("good").cast("long").alias("good"), F.count("*").alias("n"))
    cells = _Cells([(tuple(r.cell), r.aside, r.good, r.n - r.good) for r in counted.collect()])
    sizes = [len(c) + 1 for c in cuts]
    rules: list[Rule] = []
    while True:
        box = _prune(cells, _grow(cells, False, sizes), False)
        if not box or _precision(cells.covered(box, True), False) < precision:
            break
        names = list(MEASURES)
        bounds = lambda m, k: float("-inf") if k == 0 else float("inf") if k == sizes[m] else cuts[m][k - 1]
        rules.append(Rule(tuple((names[m], bounds(m, low), bounds(m, high)) for m, (low, high) in sorted(box.items())), False))
        cells = cells.without(box)
    return [*rules, Rule((), True)]
