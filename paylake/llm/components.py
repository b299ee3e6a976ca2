"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans.staging import StagingArea, stage


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Tie every neighbour ``b`` of a node ``a`` to the smallest node around ``a``, and ``a`` itself as well."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (a, b) but the roots.

    Alternating star contraction: larger neighbours, then smaller ones, move to the smallest node in reach, until
    every component is a star.  The rounds grow with the logarithm of the longest path; each is written to the
    shared folder, so a lost executor repeats one round.  Hot nodes are reduced before the shuffle.  Links may
    repeat or join a node with itself; NULL ends are ignored.
    """
    area, seen = StagingArea(spark), None
    edges = stage(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges", area)
    while True:
        around = edges.union(edges.select("b", "a"))
        large = _towards_smallest(around).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        star = _towards_smallest(large)
        edges = stage(spark, star.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(star.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "edges", area)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            result = stage(spark, edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "components")
            area.clear()
            return result
        seen = state
