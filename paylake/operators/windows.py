"""Time-series reports: running totals, day-over-day change, trailing windows and ranks.

Every window here runs over already-aggregated rows (one per merchant-day or
per day), so a partition holds at most one row per calendar day or per
merchant, never raw transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import exact_ratio, money, round_to_double


def merchant_running_totals(silver: DataFrame) -> DataFrame:
    """Per (merchant, date): the day's spend and the merchant's running spend to date."""
    daily = silver.groupBy("merchant_name", "txn_date").agg(F.sum(money("amount_usd")).alias("__day"))
    w = Window.partitionBy("merchant_name").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("merchant_name", "txn_date", round_to_double(F.col("__day")).alias("daily_amount_usd"),
                        round_to_double(F.sum("__day").over(w)).alias("running_amount_usd"))


def daily_revenue_change(kpis: DataFrame) -> DataFrame:
    """Each day's completed revenue against the previous calendar day's (NULL when that day is absent).

    ``lag`` over the date-ordered daily rows (one per day) gives the previous
    row; it counts only when it is exactly the day before.
    """
    w = Window.orderBy("txn_date")
    prev_date = F.lag("txn_date").over(w)
    prev = F.when(prev_date == F.date_sub(F.col("txn_date"), 1), F.lag("daily_revenue_usd").over(w))
    j = kpis.select("txn_date", "daily_revenue_usd", prev.alias("prev_revenue_usd"))
    change = exact_ratio(money("daily_revenue_usd") - money("prev_revenue_usd"), money("prev_revenue_usd"), 2, 100)
    return j.select("txn_date", "daily_revenue_usd", "prev_revenue_usd", change.alias("change_pct"))


def rolling_7day_revenue(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day completed revenue and how many of those days have rows.

    A range frame over the day number treats missing days as zero.
    """
    day_no = F.unix_date("txn_date")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return kpis.select(
        "txn_date",
        round_to_double(F.sum(money("daily_revenue_usd")).over(w)).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def merchant_day_rank(merchant_day: DataFrame) -> DataFrame:
    """Merchant-day rows ranked by spend within each date; ties share a rank."""
    w = Window.partitionBy("txn_date").orderBy(F.col("total_amount_usd").desc())
    return merchant_day.select("merchant_name", "merchant_category", "txn_date", "total_amount_usd",
                               F.rank().over(w).alias("rank"))
