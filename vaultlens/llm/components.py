"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _toward_smallest(neighbours: DataFrame, name: str) -> DataFrame:
    """Join every (node, other) row with the node's smallest neighbour or itself, ``low``.

    The minima are stored first: the join then shuffles both sides, and the rows of a node with
    very many links are split over several tasks.
    """
    lows = stored(neighbours.groupBy("node").agg(F.min("other").alias("low")), f"{name}-lows")
    return neighbours.join(lows, "node").withColumn("low", F.least("node", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour: one row for each link."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    stars = _toward_smallest(both, "large-star").where("other > node")
    return stars.select(F.col("other").alias("node"), F.col("low").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    stars = _toward_smallest(down, "small-star")
    moved = F.explode(F.array("node", "other")).alias("node")
    return stars.select(moved, F.col("low").alias("other")).where("node > other").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none itself."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("other").alias("id"), F.lit(0).alias("hangs"))))
    nodes = links.select(ends.alias("end")).groupBy("end.id").agg(F.sum("end.hangs").alias("hangs"), F.min("end.hangs").alias("least"))
    return nodes.where("hangs > 1 or (hangs = 1 and least = 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b): the smallest node reachable.

    Links to itself and repeated links are ignored. Nothing is collected: each step is a
    shuffle over the links, and the number of steps grows with the logarithm of the longest
    chain. An empty table gives an empty result.
    """
    kept = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = stored(kept.distinct(), "links")
    while not _are_stars(edges):
        edges = stored(_small_star(stored(_large_star(edges), "large-star")), "small-star")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
