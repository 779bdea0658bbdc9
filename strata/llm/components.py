"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two rewritings until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Both only
    take minima per node and join them back, so a node with very many links is
    pre-aggregated in the first step and split by adaptive execution in the
    second. Each round is checkpointed to the shared folder. Links of a node to
    itself and repeated links change nothing; no links give no rows.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.select(high.alias("a"), low.alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
