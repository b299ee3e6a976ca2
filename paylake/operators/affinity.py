"""Merchants that share card holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.plans.staging import stage


def related_merchants(silver: DataFrame, k: int = 5, part_size: int = 512) -> DataFrame:
    """For each merchant, the ``k`` others whose card holders overlap most with its own (Jaccard similarity).

    Merchants are compared only where a card holder connects them.  The merchants of one card holder are dealt into
    parts of about ``part_size``, and every two parts meet in a cell of their own, so that a card holder with
    thousands of merchants is spread over many tasks.  The shared card holders of two merchants are counted inside each
    task before they are shuffled.  Rows without a merchant name are left out.
    """
    spark = silver.sparkSession
    visits = stage(spark, silver.where(F.col("merchant_name").isNotNull()).select("merchant_name", "user_id").distinct(), "visits")
    merchants = stage(spark, visits.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("holders"))
                      .withColumn("merchant", F.monotonically_increasing_id()), "merchants")

    visited = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    parts = F.ceil(F.col("visited") / part_size).cast("int")
    placed = (visits.join(merchants, "merchant_name").select("user_id", "merchant", visited.alias("visited")).where(F.col("visited") > 1)
              .withColumn("part", F.pmod(F.xxhash64("merchant"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("user_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "merchant", "part"))
    right = placed.select("user_id", "low", "high", F.col("merchant").alias("merchant_b"), F.col("part").alias("part_b"))
    # Merchants of the same part meet only in the cell where that part meets itself.
    once = (F.col("merchant") < F.col("merchant_b")) & ((F.col("low") == F.col("high")) | (F.col("part") != F.col("part_b")))
    shared = (placed.join(right, ["user_id", "low", "high"]).where(once)
              .groupBy("merchant", "merchant_b").agg(F.count(F.lit(1)).alias("shared_users")))

    both_ways = F.array(F.struct(F.col("merchant").alias("one"), F.col("merchant_b").alias("two")),
                        F.struct(F.col("merchant_b").alias("one"), F.col("merchant").alias("two")))
    side = lambda key, name, count: merchants.select(F.col("merchant").alias(key), F.col("merchant_name").alias(name), F.col("holders").alias(count))
    scored = (shared.select(F.explode(both_ways).alias("pair"), "shared_users").select("pair.*", "shared_users")
              .join(side("one", "merchant_name", "holders"), "one").join(side("two", "related_merchant", "holders_b"), "two")
              .withColumn("similarity", F.col("shared_users") / (F.col("holders") + F.col("holders_b") - F.col("shared_users"))))
    nearest = Window.partitionBy("merchant_name").orderBy(F.desc("similarity"), "related_merchant")
    return (scored.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k)
            .select("merchant_name", "related_merchant", "position", "shared_users", "similarity"))
