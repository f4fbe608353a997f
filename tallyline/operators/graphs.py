"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyline.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the edges ``a``-``b`` is connected to.

    Alternates large-star and small-star steps (Kiveris et al., 2014): every
    node hands its smallest neighbour to the others, until all edges point at
    roots.  The number of steps grows with the logarithm of the graph's size.
    Edges are aggregated, never collected per node, and each state is written
    to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)

    def linked_to_smallest(around: DataFrame) -> DataFrame:
        """``around`` lists neighbours ``v`` of each ``u``; links them and ``u`` to the smallest."""
        smallest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("b"))
        links = around.join(smallest, "u").select(F.col("v").alias("a"), "b")
        own = smallest.select(F.col("u").alias("a"), "b")
        return links.unionByName(own).where("a != b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before, now = None, state(current)
    while now != before and now[0]:
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionAll(current.select(F.col("b").alias("u"), F.col("a").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("b"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), "b").distinct()
        current = linked_to_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
