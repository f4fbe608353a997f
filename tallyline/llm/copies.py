"""Exact copies of texts, found by sorting the texts themselves.

Whitespace is deleted first.  The rows are then dealt into ranges by splitters
that Spark samples from the first letters of the texts and a hash, and each range
is sorted, spilling to disk as needed.  Equal texts thus become neighbours, and a
window compares each text with the one before it in full.  A text with very many
copies is dealt in several pieces, whose few results are put together afterwards.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallyline.sources.workspace import checkpoint_root

WHITESPACE = " \t\n\x0b\x0c\r"
#: Copies of one text that are sorted together, about.
PIECE = 1000
#: Texts that are dealt in pieces, at most.  All others have fewer copies than this share of all rows.
MOST_COPIED = 10_000


def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document, which one of its exact copies stays.

    Texts are equal if they are identical once ``WHITESPACE`` is deleted; null
    counts as empty.  Of equal texts the one with the most characters (before
    that deletion) stays, then the smallest ``id``, with nulls last; of rows that
    agree in these too, any one.  Returns every row of ``docs`` without its text
    and with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without whitespace), which replace columns of these names.
    """
    checkpoint_root(docs.sparkSession)
    added = {"keep_id", "group_size", "kept", "text_sha256", text.lower()}
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    bare = docs.select(
        F.struct(*others).alias("row"), F.translate(whole, WHITESPACE, "").alias("bare"), F.struct((-F.length(whole)).alias("size"), F.col(id).isNull().alias("no_id"), F.col(id).alias("id")).alias("rank")
    ).withColumn("hash", F.xxhash64("bare"))
    copied = bare.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > PIECE).orderBy(F.desc("n"), "hash").limit(MOST_COPIED)
    pieces = copied.select(F.col("hash").alias("copied"), F.ceil(F.col("n") / PIECE).alias("pieces"))
    dealt = bare.join(F.broadcast(pieces), F.col("hash") == F.col("copied"), "left").select(
        "row", "bare", "rank", F.left("bare", F.lit(16)).alias("start"), "hash", F.pmod(F.xxhash64("rank.id"), "pieces").alias("piece")
    )
    neighbours = Window.partitionBy("start", "hash", "piece", "bare").orderBy("rank")
    everyone = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = dealt.repartitionByRange("start", "hash", "piece").select(
        "row",
        "rank",
        "piece",
        F.sha2("bare", 256).alias("text_sha256"),
        F.row_number().over(neighbours).alias("place"),
        F.first("rank").over(everyone).alias("first"),
        F.count("*").over(everyone).alias("n"),
    ).checkpoint()
    # One row for each text that was dealt in pieces.
    joined = compared.where("piece is not null and place = 1").groupBy(F.col("text_sha256").alias("of")).agg(
        F.min("first").alias("whole_first"), F.sum("n").alias("whole_n")
    )
    found = compared.join(F.broadcast(joined), F.col("piece").isNotNull() & (F.col("text_sha256") == F.col("of")), "left")
    first = F.coalesce("whole_first", "first")
    return found.select(
        "row.*",
        first["id"].alias("keep_id"),
        F.coalesce("whole_n", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("rank").eqNullSafe(first)).alias("kept"),
        "text_sha256",
    )
