"""Approximate distinct counts and percentiles with stated error bounds.

Sketches keep a fixed-size state per group (a theta sketch, a
quantile summary), merge map-side, and so scale to any number of rows per
group.  Small groups are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches of 2^14 entries: exact up to that many distinct values in a
# group, then within 2.4% (three standard deviations).
SKETCH_SIZE = 14
# Quantile summary accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Estimated distinct ``col`` per ``keys`` group, in one aggregate with a partial step."""
    known = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_sketch_agg(known, SKETCH_SIZE)).cast("long").alias(out))


def approx_daily_active_users(silver: DataFrame) -> DataFrame:
    """Estimated distinct card holders per day."""
    return approx_distinct(silver, ["txn_date"], "user_id", "active_users_approx")


def approx_merchant_daily_users(silver: DataFrame) -> DataFrame:
    """Estimated distinct card holders per merchant-day key."""
    return approx_distinct(silver, ["merchant_name", "merchant_category", "txn_date"], "user_id",
                           "unique_users_approx")


def approx_amount_percentiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated median and 95th percentile of amount_usd per merchant, exact counts."""
    p = F.percentile_approx(F.col("amount_usd"), [0.5, 0.95], accuracy)
    return (silver.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("txn_count"), p.alias("__p"))
            .select("merchant_name", "txn_count", F.col("__p")[0].alias("p50_usd_approx"),
                    F.col("__p")[1].alias("p95_usd_approx")))
