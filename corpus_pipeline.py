"""Cleans a corpus of documents for training a language model, stage by stage.

``run`` reads the documents, labels and benchmark tables of a folder, applies
``STAGES`` in order and returns the training mix.  Each stage works on what the
one before kept; its result is written as Parquet to the session's shared
checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyline.llm import decontamination, lines, minhash, mixing, toxicity
from tallyline.sources.workspace import fresh_folder, remove_folder

REJECTED_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    model = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, REJECTED_TOXICITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document holds."""
    return lines.remove_repeated_runs(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return minhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep_text=True)
    return found.where(F.size("leaked_items") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mixing.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    The result of a stage is removed once the next stage is written; the last one stays.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = None
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before is not None:
            remove_folder(spark, before)
        before = folder
    return docs
