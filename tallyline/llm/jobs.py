"""The operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyline.llm import copies, decontamination, importance, language, lines, minhash, mixing, rules, substrings, tokens, toxicity
from tallyline.sources.workspace import checkpoint_root


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The named columns of the documents table (all when none is named)."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*(columns or ["*"]))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under the 50k byte-level BPE in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(documents(spark, tables_dir, "doc_id", "text"), file, limit=1024)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 repeated words are gone."""
    left = substrings.remove_repeats(documents(spark, tables_dir, "doc_id", "text"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return minhash.near_duplicate_classes(documents(spark, tables_dir, "doc_id", "text")).select("doc_id", "class_id")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; labels are learnt from four fifths of the ids."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaked_items").alias("item_id"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of the ids is kept out of learning."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = language.learn(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~held_out)
    return language.identify(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def importance_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine tenths of the documents, drawn by their likeness to well-written ones."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    target = importance.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return importance.sample_by_importance(docs, target, share=0.9)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without runs of three or more lines, or of 50 or more words, that an earlier document holds."""
    return lines.remove_repeated_runs(documents(spark, tables_dir))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that sources count by the square root of their size, in random order."""
    return mixing.mix_sources(documents(spark, tables_dir))


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, fixed limits, and the verdict of learnt rules for each document."""
    checkpoint_root(spark)
    measured = rules.text_statistics(documents(spark, tables_dir, "doc_id", "text")).checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    learnt = rules.learn_rules(measured.where(~failed).join(labels, "doc_id"))
    return measured.withColumn("kept", ~failed & rules.verdict(learnt))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return copies.find_copies(documents(spark, tables_dir, "doc_id", "text"))
