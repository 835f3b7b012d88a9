"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every linked node.

    ``links`` has the columns ``a`` and ``b`` (bigint); order, repeats and self-links
    don't matter, and a link with a null end counts for nothing. Alternates two
    steps that keep what is connected: hand a node's larger neighbours, then its
    smaller ones, to the smallest. Ends when every node hangs on its component's
    smallest. Each step sums per node before its shuffle, and a round's links
    never outnumber those of the round before, so hubs stay cheap. Every round is
    checkpointed: a lost executor repeats one round at most.
    """
    links = cut_lineage(_downward(links))
    seen = _digest(links)
    while seen[0]:
        links = cut_lineage(_smaller_to_smallest(_larger_to_smallest(links)))
        if (now := _digest(links)) == seen:
            break
        seen = now
    children = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return children.union(links.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest).distinct()
