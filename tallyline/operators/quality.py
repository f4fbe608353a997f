"""Row checks: reject reasons, reject counts, quarantine and strict parsing.

A job validates each line with an ordered list of rules and charges a bad
line to its first failing rule only.  The reason is an ordinary column, so
kept rows, reject counts and the quarantine all come from the same parsed
rows, and counting rejects is a normal aggregate rather than a side channel
(accumulators and observed metrics can double count when stages re-run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.sources.workspace import checkpoint_root


def reject_counts(parsed: DataFrame, reason: str = "reason") -> DataFrame:
    """One row per reason that fired: ``reason, n``."""
    return (
        parsed.filter(F.col(reason).isNotNull())
        .groupBy(reason)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_reject_counts(parsed: DataFrame, key: str, **measures: Column) -> tuple[DataFrame, DataFrame]:
    """``measures`` per ``key`` over the kept rows, and ``reason, n`` over the rejected ones, from one pass.

    One aggregate serves both: kept rows have no reason, rejected ones share a null key.
    """
    checkpoint_root(parsed.sparkSession)
    own_key = F.when(F.col("reason").isNull(), F.col(key)).alias(key)
    counts = parsed.groupBy("reason", own_key).agg(F.count(F.lit(1)).alias("__tl_n"), *[m.alias(name) for name, m in measures.items()]).checkpoint()
    return (
        counts.filter(F.col("reason").isNull()).select(key, *measures),
        counts.filter(F.col("reason").isNotNull()).select("reason", F.col("__tl_n").alias("n")),
    )


def quarantine(parsed: DataFrame, reason: str = "reason") -> DataFrame:
    """Every rejected row with its source position, text and reason."""
    return parsed.filter(F.col(reason).isNotNull()).select("file_name", "line_no", "line", reason)


def fail_on(rows: DataFrame, bad: Column, message: str | Column) -> DataFrame:
    """Make any action over ``rows`` fail when a row satisfies ``bad``.

    The check sits in a filter, which Spark cannot prune away the way it can
    drop an unused column that would hold a failing cast.
    """
    text = F.lit(message) if isinstance(message, str) else message
    return rows.filter(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(text)).otherwise(F.lit(True)))


def fail_on_rejects(parsed: DataFrame, reason: str = "reason") -> DataFrame:
    """Kept rows of ``parsed``; any action fails if a row was rejected.

    The strict alternative to counting rejects: the error names the first
    offending line's file, line number and reason.
    """
    message = F.concat(
        F.lit("rejected line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(" ("), F.col(reason), F.lit(")"),
    )
    return fail_on(parsed, F.col(reason).isNotNull(), message)
