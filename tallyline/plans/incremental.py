"""Persistent word counts and traffic totals, updated file batch by file batch.

Landed files arrive over time.  Each merge validates and summarizes only the
files not merged before and adds the result into a table keyed by word (or by
phone, with a running table of reject counts).  However the files are cut
into batches, once all are merged the tables equal the one-shot jobs' output.
See ``tallyline.operators.merge`` for the table layout and restart rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.merge import merge_batch, merge_in_batches, read_summary
from tallyline.plans import text, traffic
from tallyline.sources.landed import read_landed
from tallyline.sources.workspace import fresh_folder

WORD_KEYS = {"counts": ["word"]}
# Traffic keeps one summary: sums per phone for kept lines (reason null) and
# line counts per reason for rejected ones (phone null).
TRAFFIC_KEYS = {"sums": ["reason", "phone"]}


def _word_summaries(lines: DataFrame) -> dict[str, DataFrame]:
    return {"counts": text.word_count(lines)}


def _traffic_summaries(lines: DataFrame) -> dict[str, DataFrame]:
    """Per-phone sums of kept lines and per-reason counts of rejected ones.

    One aggregate keyed by ``(reason, phone)`` holds both, so a batch is
    parsed and aggregated once and written once.
    """
    parsed = traffic.parse_traffic_log(lines)
    sums = parsed.groupBy("reason", F.when(F.col("reason").isNull(), F.col("phone")).alias("phone")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("reason").isNull(), F.col(c))).alias(c) for c in ("up", "down")],
    )
    return {"sums": sums}


def merge_word_counts(table_dir: str, batch: DataFrame) -> int:
    """Add the word counts of ``batch``'s new files into the table."""
    return merge_batch(table_dir, batch, _word_summaries, WORD_KEYS)


def merge_traffic_totals(table_dir: str, batch: DataFrame) -> int:
    """Add per-phone totals and reject counts of ``batch``'s new files."""
    return merge_batch(table_dir, batch, _traffic_summaries, TRAFFIC_KEYS)


def merged_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``word, n`` as merged so far."""
    return read_summary(spark, table_dir, "counts", WORD_KEYS["counts"]).select("word", "n")


def merged_traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """``phone, up, down, total`` as merged so far."""
    kept = read_summary(spark, table_dir, "sums", TRAFFIC_KEYS["sums"]).filter(F.col("reason").isNull())
    return kept.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def merged_traffic_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """``reason, n`` as merged so far."""
    return read_summary(spark, table_dir, "sums", TRAFFIC_KEYS["sums"]).filter(F.col("reason").isNotNull()).select("reason", "n")


def word_count_merge_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Merge ``text_lines`` into a fresh word-count table in arrival batches."""
    table_dir = fresh_folder(spark, "word-count-merge")
    merge_in_batches(table_dir, read_landed(spark, tables_dir, "text_lines"), _word_summaries,
                     WORD_KEYS, batches)
    return merged_word_counts(spark, table_dir)


def traffic_totals_merge_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Merge ``traffic_log`` into a fresh per-phone totals table in arrival batches."""
    table_dir = fresh_folder(spark, "traffic-totals-merge")
    merge_in_batches(table_dir, read_landed(spark, tables_dir, "traffic_log"), _traffic_summaries,
                     TRAFFIC_KEYS, batches)
    return merged_traffic_totals(spark, table_dir)
