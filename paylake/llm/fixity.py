"""Fixity audit of archive replicas with Merkle trees.

Each replica's records are hashed; the hashes of an offset range are hashed together in order, and so are those of
neighbouring ranges, up to one root for each file.  Equal roots prove equal files.  Where they differ, only branches that
differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans.staging import StagingArea, stage

FANOUT = 16


def _joint_digest(order: str) -> Column:
    """One digest of the digests of a range, in order."""
    parts = F.sort_array(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p[order], p.digest)), ","), 256).alias("digest")


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Places of either side whose digest the other side lacks or has otherwise."""
    ours, theirs = (side.select("file", place, F.col("digest").alias(name)) for side, name in ((left, "expected"), (right, "found")))
    return ours.join(theirs, ["file", place], "full").where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(spark: SparkSession, original: DataFrame, replica: DataFrame, range_bytes: int = 1 << 16) -> DataFrame:
    """Locate the records in which ``replica`` differs from ``original``; both have file, offset and record.

    Returns a row for each such place: ``file``, ``offset``, ``status`` (``changed``, ``missing`` from the replica or
    ``extra`` in it) and both SHA-256 digests, ``expected`` and ``found``.  A NULL record is hashed as empty.  Several
    records at one offset are taken together, so a repeated one counts as a change.  No rows mean equal replicas.
    """
    area = StagingArea(spark)
    trees = []
    for name, side in (("original", original), ("replica", replica)):
        digests = side.select("file", "offset", F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"))
        trees.append([stage(spark, digests.groupBy("file", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest")),
                            f"{name}-records")])
    last = max(tree[0].agg(F.max("offset")).first()[0] or 0 for tree in trees)
    size = range_bytes
    for tree in trees:
        ranges = tree[0].withColumn("place", F.floor(F.col("offset") / range_bytes))
        tree.append(stage(spark, ranges.groupBy("file", "place").agg(_joint_digest("offset")), "ranges", area))
    while size <= last:
        size *= FANOUT
        for tree in trees:
            above = tree[-1].withColumn("above", F.floor(F.col("place") / FANOUT))
            tree.append(stage(spark, above.groupBy("file", "above").agg(_joint_digest("place")).withColumnRenamed("above", "place"), "ranges", area))

    left, right = trees
    suspect = _differing(left[-1], right[-1], "place").select("file", "place")
    for level in range(len(left) - 2, 0, -1):
        below = [tree[level].withColumn("above", F.floor(F.col("place") / FANOUT))
                 .join(suspect.withColumnRenamed("place", "above"), ["file", "above"], "left_semi") for tree in trees]
        suspect = stage(spark, _differing(*below, "place").select("file", "place"), "suspect", area)
    inside = [tree[0].withColumn("place", F.floor(F.col("offset") / range_bytes)).join(suspect, ["file", "place"], "left_semi") for tree in trees]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    result = stage(spark, _differing(*inside, "offset").select("file", "offset", status.alias("status"), "expected", "found"), "damage")
    area.clear()
    return result
