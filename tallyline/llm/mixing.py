"""Mixing document sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's target rate, drawn by inverting the distribution at a number
hashed from the document and a seed.  Documents are thus drawn independently,
without counting or sorting within a source, and a run can be repeated exactly.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.columns import let

#: Rows up to which the table of source rates is sent to every executor.
SMALL_TABLE = 50_000
#: Mean number of copies that is drawn at once; a larger mean is the sum of several draws.
MEAN_AT_ONCE = 64


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest is negligible."""
    counts = F.sequence(F.lit(1), F.ceil(mean + 8 * F.sqrt(mean) + 12).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(counts, start, add, lambda state: state["sums"])


def source_rates(docs: DataFrame, exponent: float, text: str = "text", source: str = "source") -> DataFrame:
    """For each source, the mean number of copies of a document and how to draw the number.

    A source's target share of the text is its own share to the power
    ``exponent``, normalised: 1 keeps the mix, 0 gives all sources equal weight.
    The number of copies is the sum of ``draws`` Poisson numbers with the
    cumulative distribution ``sums``.  Sources without any text have a mean of one.
    The table is sent to every executor if it is small.
    """
    size = F.sum(F.octet_length(F.col(f"`{text}`").cast("string"))).cast("double").alias("size")
    sizes = docs.groupBy(F.col(f"`{source}`").alias("of")).agg(size).persist()
    shares = F.when(F.col("size") > 0, F.pow("size", F.lit(float(exponent))))
    total, weights, sources = sizes.agg(F.sum("size"), F.sum(shares), F.count("*")).first()
    rates = sizes.select("of", F.coalesce(shares / F.col("size") * F.lit(total) / F.lit(weights), F.lit(1.0)).alias("rate"))
    rates = rates.withColumn("draws", F.ceil(F.col("rate") / MEAN_AT_ONCE).cast("int"))
    rates = rates.withColumn("sums", _distribution(F.col("rate") / F.col("draws")))
    return F.broadcast(rates) if sources <= SMALL_TABLE else rates


def mix_sources(
    docs: DataFrame, exponent: float = 0.5, seed: int = 1, id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``docs`` repeated to the target mix and shuffled globally, with ``copy`` (from 1) added.

    Null sources form a source of their own; sources without any text keep the
    mean of one copy.  A small source is repeated as often as its target asks.
    Rows that agree in ``id`` and text are repeated equally often.  ``copy``
    replaces a column of that name.
    """
    table = source_rates(docs, exponent, text, source)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(f"`{source}`").alias("from"), F.xxhash64(id, text).alias("drawn by"))

    def copies(draw: Column) -> Column:
        at = (F.pmod(F.xxhash64(F.lit(seed), draw, "drawn by"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return let(at, lambda u: F.size(F.filter("sums", lambda reached: reached <= u)))

    number = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + copies(draw))
    drawn = rows.join(table, F.col("from").eqNullSafe(F.col("of"))).select("row", "drawn by", number.alias("copies")).where("copies > 0")
    repeated = drawn.select("row", "drawn by", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed), "drawn by", "copy")
    shuffled = repeated.select("row", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order")
    return shuffled.select("row.*", "copy")
