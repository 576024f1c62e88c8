"""Connected components of a large graph, as alternating large-star and small-star rounds.

The algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014)
needs O(log n) rounds of one aggregate and one join each, and never materialises all
pairs within a group: a node of huge degree costs one aggregate row and a skewed join key,
which adaptive query execution splits. Each round's edges are written as a Parquet table
in the session's checkpoint folder and read back, which cuts the lineage and lets a lost
executor's work be recovered from the last round rather than from the start.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_folder

log = logging.getLogger(__name__)

U, V = "u", "v"


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col(V).alias(U), F.col(U).alias(V)))


def large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the least node of its neighbourhood."""
    both = _both_ways(e)
    least = both.groupBy(U).agg(F.min(V).alias("m")).select(U, F.least(F.col(U), F.col("m")).alias("m"))
    return (
        both.join(least, U)
        .where(F.col(V) > F.col(U))
        .select(F.col(V).alias(U), F.col("m").alias(V))
        .distinct()
    )


def small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    down = e.select(F.greatest(U, V).alias(U), F.least(U, V).alias(V)).where(F.col(U) != F.col(V))
    least = down.groupBy(U).agg(F.min(V).alias("m"))
    moved = down.join(least, U).select(F.col(V).alias(U), F.col("m").alias(V))
    return moved.unionByName(least.select(U, F.col("m").alias(V))).where(F.col(U) != F.col(V)).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's least node (one per leaf)."""
    down = e.select(F.greatest(U, V).alias(U), F.least(U, V).alias(V))
    if not down.groupBy(U).agg(F.count_distinct(V).alias("n")).where(F.col("n") > 1).isEmpty():
        return False
    centres = down.select(F.col(V).alias(U)).distinct()
    return down.join(centres, U, "left_semi").isEmpty()


class _RoundTables:
    """Each round's edges written as a Parquet table under the checkpoint folder.

    Reading the table back cuts the lineage, so a lost executor costs at most one round;
    a round's table is deleted once the next round is written (this run made both).
    """

    def __init__(self, spark):
        self.spark = spark
        self.base = new_folder(spark, "components")
        self.n = 0
        self.previous: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.base}/round={self.n:04d}"
        df.write.parquet(path)
        if self.previous is not None:
            jvm = self.spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(self.previous)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        self.previous = path
        return self.spark.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u, v, undirected), where the
    component is the least node of its connected component."""
    tables = _RoundTables(edges.sparkSession)
    e = tables.keep(edges.select(U, V).where(F.col(U) != F.col(V)).distinct())
    rounds = 0
    while rounds == 0 or not _is_star_forest(e):
        e = tables.keep(small_star(large_star(e)))
        rounds += 1
    log.info("connected components converged after %d rounds", rounds)
    down = e.select(F.greatest(U, V).alias("node"), F.least(U, V).alias("component"))
    centres = down.select(F.col("component").alias("node"), "component").distinct()
    return down.unionByName(centres).distinct()
