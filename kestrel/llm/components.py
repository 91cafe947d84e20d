"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import written


def _mark(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[:]


def _to_smallest(pairs: DataFrame, self_too: bool) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the smallest node among them and ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    out = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if self_too:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links (a long, b long)``, the smallest node it reaches.

    Nodes are linked by turns to the smallest of all their neighbours and to
    the smallest of their smaller ones, which keeps components whole and makes
    every one a star after a few turns, however long its chains are.  Returns
    ``node, root``; a node without links has no row.  Each turn's links are
    written to the shared folder.  Both groupings are combined before the
    shuffle, and a node with very many links is a skewed join key, which
    adaptive execution splits.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    before = None
    while (mark := _mark(now)) != before:
        before = mark
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        now = written(_to_smallest(larger, self_too=True), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
