"""A full shuffle of a corpus into shards, in two passes.

The first pass scatters the records over buckets by a seeded hash, so that each bucket has a uniform sample of the
corpus and fits in memory.  The second pass takes each bucket, shuffles it (Fisher-Yates) and writes it behind the
buckets before it.  Together they give a random order of everything, whatever its size.  Shards are equal runs of
that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _offsets(counts: DataFrame, block: int = 1000) -> DataFrame:
    """The rows before each bucket, as running totals within blocks of buckets and over the blocks."""
    inside = Window.partitionBy("block").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.withColumn("block", F.floor(F.col("bucket") / block))
    before = blocks.groupBy("block").agg(F.sum("rows").alias("total")).withColumn(
        "before", F.coalesce(F.sum("total").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (blocks.withColumn("inside", F.coalesce(F.sum("rows").over(inside), F.lit(0))).join(before, "block")
            .select("bucket", (F.col("before") + F.col("inside")).alias("offset")))


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int = 16, text: str = "text", seed: int = 7,
                 bucket_bytes: int = 16 << 20, spread: Column | None = None) -> DataFrame:
    """Write ``docs`` in random order to ``shards`` folders under ``path`` and return what was written.

    Adds ``shard`` (0 to shards - 1) and ``slot``, the record's place in its shard, counted from 0 without gaps;
    input columns of these names, in upper or lower case, are replaced.  Shards differ by one record at most.  NULL and
    empty texts are records like others.

    ``spread`` deals the records into buckets.  Its value for a row must not change when the row is read again.  The
    default, all columns, puts exactly repeated rows into one bucket, so name the row's place in its file where these
    are many.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    size: Column = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    rows, total = docs.agg(F.count("*"), F.sum(size.cast("long"))).first()
    buckets = -(-(total or 1) // bucket_bytes)
    told_apart = columns if spread is None else [spread]
    hashed = docs.select(F.struct(F.xxhash64(F.lit(seed), *told_apart).alias("chance"), F.struct(*columns).alias("row")).alias("record"))
    hashed = hashed.select(F.pmod("record.chance", F.lit(buckets)).alias("bucket"), "record")

    offsets = _offsets(hashed.groupBy("bucket").agg(F.count("*").alias("rows")))
    shuffled = (hashed.repartition(buckets, "bucket").groupBy("bucket")
                .agg(F.shuffle(F.sort_array(F.collect_list("record")), F.lit(seed)).alias("records"))
                .join(offsets, "bucket").select("offset", F.posexplode("records").alias("place", "record")))
    place = F.col("offset") + F.col("place")
    shard = F.expr(f"(offset + place) * {shards} div {max(rows, 1)}")
    slot = place - F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    placed = (shuffled.withColumn("shard", shard.cast("int")).withColumn("slot", slot)
              .select("shard", "slot", *(F.col("record.row")[c].alias(c) for c in columns)))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
