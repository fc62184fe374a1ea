"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.sources.tables import stash


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two long columns, a and b; order, repeats, self-links and
    rows with a null don't matter. Returns (node, component) for each node with
    a smaller one in its component; an empty table gives an empty result.

    Until every node has a single link and that leads to a node without one,
    each node first links its larger neighbours, then its smaller ones, to the
    smallest node it knows. This needs a number of rounds that grows with the
    logarithm of the longest path. Each round is an aggregation that Spark
    combines before its shuffle and a join against one row per node, so a node
    with very many links doesn't gather them in one task. Each round is
    stored, which cuts its lineage.
    """
    edges = stash(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = (both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to")))
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(least, "node").select(F.explode(F.array(
            F.struct(F.col("to").alias("node"), F.col("low").alias("to")), F.struct("node", F.col("low").alias("to")))).alias("e"))
        edges = stash(smaller.select("e.*").filter("node != to").distinct())
    return edges.select("node", F.col("to").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether no node has two links, or one link and others that lead to it.

    Counts in one job; looking for a first row would start several, each over more partitions.
    """
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("to").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    nodes = ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return nodes.filter("up + down > 1 and up > 0").count() == 0
