"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node reachable, for every node of ``links`` (columns a and b).

    Each step ties every node and its neighbours to the smallest among them, first
    the larger neighbours and then the smaller ones, until only stars remain. Steps
    are written to the shared folder, so that a lost executor costs one step at most.
    Links with a null end, and of a node to itself, are ignored.
    """
    links = materialize(_ordered(links), "links")
    while True:
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        if not _tangled(links).take(1):
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _tangled(links: DataFrame) -> DataFrame:
    """Nodes that are not yet in a star: tied to two nodes, or tied to one while others are tied to them."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("center")).union(
        links.select(F.col("a").alias("node"), F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("center").alias("center"))
            .where("tied > 1 or (tied > 0 and center > 0)"))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or else the smaller) neighbours of every node to its smallest neighbour or itself."""
    back = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        near = back.union(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
        smallest = near.groupBy("node").agg(F.min("other").alias("low"))
        tied = (near.where("other > node").join(smallest, "node")
                .select(F.least("low", "node").alias("a"), F.col("other").alias("b")))
    else:
        smallest = back.groupBy("node").agg(F.min("other").alias("low"))
        tied = back.join(smallest, "node").select(F.col("low").alias("a"), F.col("other").alias("b"))
        tied = tied.union(smallest.select(F.col("low").alias("a"), F.col("node").alias("b")))
    return _ordered(tied)
