"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import Stored


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected_components(pairs: DataFrame, name: str) -> Stored:
    """The smallest node reachable from each linked node, as a stored table (node, component).

    ``pairs`` has columns a and b; pairs of a node with itself are ignored. Nodes that are their own
    smallest reachable node, and nodes without pairs, are not in the result. The number of rounds grows
    with the logarithm of the longest path. A round only groups by node and joins on it, so a node with
    very many neighbours is never held in one task. Each round is written to the shared folder and its
    predecessor removed.
    """
    given = Stored(pairs.toDF("a", "b"), name)  # read twice below
    now = Stored(_small_star(given.df), name)
    given.drop()
    seen = None
    while True:
        mark = now.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        if not mark[0]:
            break
        after = Stored(_small_star(_large_star(now.df)), name)
        now.drop()
        now = after
    now.df = now.df.toDF("node", "component")
    return now
