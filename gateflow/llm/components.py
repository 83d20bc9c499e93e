"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.llm.tables import written


def _only_stars(links: DataFrame) -> bool:
    """Whether every node that is linked down has one link, to a node without any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.filter("down > 1 or (down = 1 and up = 1)").isEmpty()


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the least of its neighbours and itself."""
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return ways.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for all nodes of ``edges`` but the roots.

    ``edges`` has two columns of numbers.  Each round first links the larger
    neighbours of every node to its least neighbour, then the smaller ones,
    until only stars are left.  That takes few rounds, as the links' lengths
    shrink by a factor each time, and no round makes more links than there
    are.  Loops and repeated links do no harm.
    """
    one, other = edges.columns
    links = edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a != b").distinct()
    links = written(links, "links")
    while not _only_stars(links):
        links = written(_smaller_to_least(_larger_to_least(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
