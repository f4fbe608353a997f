"""Removal of line runs that an earlier document already holds.

Lines are hashed and fingerprinted by winnowing (Schleimer et al., 2003): each
window of consecutive lines selects its smallest hash, so two texts with the same
window also share the line selected there.  Only selected lines travel.  Those
that occur once in the corpus are dropped at once; the others are extended both
ways to the windows that selected them, and a window is removed wherever it does
not occur for the first time.  Overlapping windows form longer runs.  One or two
lines with many words count as a window too.  Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.columns import let, places

MIN_RUN = 3
#: Words from which a shorter run counts as well.
MIN_WORDS = 50


def _selected_lines(text: Column, size: int, min_words: int) -> Column:
    """Lines with the smallest hash of a window: their hash, and for each such window its start, length and content.

    Windows are ``size`` lines long, or shorter if they have ``min_words`` words.
    Of equal hashes in a window the first one is selected.  The content is hashed
    from two independent hashes of every line, 128 bits in all.
    """

    def selected(lines: Column) -> Column:
        def line(i: Column) -> Column:
            def around(near: Column) -> Column:
                at = lambda k: F.get(near, F.lit(k + size - 1))

                def window(first: int, length: int) -> Column:
                    """The window that begins ``first`` lines from here, null if it selects another line or none."""
                    inside = [at(first + k) for k in range(length)]
                    own = at(0)["hash"]
                    smallest = [own < inside[k]["hash"] for k in range(-first)] + [own <= inside[k]["hash"] for k in range(1 - first, length)]
                    conditions = [inside[0].isNotNull() & inside[-1].isNotNull(), *smallest]
                    if length < size:
                        conditions.insert(0, reduce(Column.__add__, [part["n_words"] for part in inside]) >= min_words)
                    content = [F.xxhash64(*[part[name] for part in inside]).alias(name) for name in ("hash", "other")]
                    return F.when(reduce(Column.__and__, conditions), F.struct((i + first).alias("start"), F.lit(length).alias("length"), *content))

                windows = [window(-back, length) for length in range(1, size + 1) for back in range(length)]
                return F.struct(at(0)["hash"].alias("mark"), F.array_compact(F.array(*windows)).alias("windows"))

            return let(F.array(*[F.get(lines, i + k) for k in range(1 - size, size)]), around)

        return F.filter(F.transform(places(0, F.size(lines) - 1), line), lambda found: F.size(found["windows"]) > 0)

    def line_facts(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("other"), F.regexp_count(line, F.lit(r"[^ \t-\r]+")).alias("n_words"))

    return let(F.transform(F.split(text, "\n"), line_facts), selected)


def remove_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without lines in runs that occurred before and have ``min_run`` lines or ``min_words`` words.

    Texts are split at newlines; lines are compared as they are.  Occurrences
    are ordered by ``id`` (nulls first), a hash of the text, and line number,
    and the first one stays, also within one text.  Rows that agree in id and
    text are treated alike.  Runs are judged on the texts as given.  A text
    whose lines all go becomes empty; null texts stay null.
    """
    value = F.col(f"`{text}`").cast("string")
    keyed = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(value).alias("version"), value.alias("text"))
    lines = keyed.select("id", "version", F.explode(_selected_lines(F.col("text"), min_run, min_words)).alias("line")).select(
        F.struct("id", "version").alias("of"), "line.mark", "line.windows"
    )
    marks = lines.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    matched = lines.join(marks, "mark").select("of", F.inline("windows")).select(
        F.struct("of", "start").alias("place"), "length", F.struct("hash", "other", "length").alias("content")
    )
    # Equal places come from rows that agree in id and text.
    first = matched.groupBy("content").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = matched.join(first, "content").where("place > first")
    gone = later.groupBy(F.col("place.of").alias("of")).agg(F.collect_set(F.struct("place.start", "length")).alias("runs"))

    def remaining(lines: Column) -> Column:
        removed = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id}`").alias("id"), value.alias("text"))
    same = F.col("id").eqNullSafe(F.col("of.id")) & (F.xxhash64("text") == F.col("of.version"))
    cut = F.when(F.col("runs").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), remaining))
    joined = whole.join(gone, same, "left")
    return joined.select(*[cut.alias(c) if c.lower() == text.lower() else F.col("row").getField(c).alias(c) for c in docs.columns])
