"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the least node around it, a
small-star step does so for the smaller ones; alternating them turns each component into a
star around its least node. A step is an aggregation and a join on the node, so no task
holds a component, and each round is a table that later rounds start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import kept


def _least(links: DataFrame) -> DataFrame:
    """For each node ``u`` of links (u, v), the least of itself and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(down: DataFrame) -> DataFrame:
    both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least(both), "u").where("v > u AND v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(down: DataFrame) -> DataFrame:
    least = _least(down)
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _settled(down: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none to a smaller one."""
    ends = down.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("e"))
    counts = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.count(F.lit(1)).alias("n"))
    return counts.where("up > 1 OR up = 1 AND n > 1").isEmpty()


def star_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that links (u, v) join to a smaller one.

    ``component`` is the least node that can be reached. A component's least node itself,
    and nodes without a link, have no row.
    """
    down = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    down = kept(down, "links")
    while not _settled(down):
        down = kept(_small_star(_large_star(down)), "links", instead_of=down)
    return down.select(F.col("u").alias("node"), F.col("v").alias("component"))
