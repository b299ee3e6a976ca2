"""Gold metrics: the merchant-day table, daily KPIs and the period report figures.

Money is summed as exact fixed point and rounded half away from zero only at
the end; percentages are computed from integer counts.  Every aggregate of a
table is a single ``agg`` so each grain costs one scan and one shuffle (plus
the pre-aggregated one an exact distinct count needs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import exact_mean, money, pct, round_to_double

# The silver columns that the gold tables are computed from.
INPUT_COLUMNS = ["txn_date", "merchant_name", "merchant_category", "user_id", "amount_usd", "status", "is_online"]
COMPLETED = "completed"
FAILED = "failed"


def _stamp(run_at: Column | None) -> Column:
    return (run_at if run_at is not None else F.current_timestamp()).cast("timestamp")


def _dated(silver: DataFrame) -> DataFrame:
    # Undated rows cannot be placed on a day; silver has none, but the filter is
    # pushed into the scan for free.
    return silver.where(F.col("txn_date").isNotNull())


def merchant_daily(silver: DataFrame, run_at: Column | None = None) -> DataFrame:
    """One row per (merchant_name, merchant_category, txn_date), all statuses.

    Names compare exactly (case and tab variants are separate merchants); a
    NULL name or category is its own group.
    """
    m = money("amount_usd")
    n = F.count(F.lit(1))
    return (
        _dated(silver)
        .groupBy("merchant_name", "merchant_category", "txn_date")
        .agg(
            n.alias("total_txn_count"),
            F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
            round_to_double(F.sum(m)).alias("total_amount_usd"),
            exact_mean(F.sum(m), F.count(m)).alias("avg_amount_usd"),
            round_to_double(F.max(m)).alias("max_amount_usd"),
            F.count_distinct("user_id").alias("unique_users"),
            pct(F.count_if(F.col("is_online")), n, 1).alias("online_pct"),
            pct(F.count_if(F.col("status") == FAILED), n, 2).alias("failed_pct"),
        )
        .withColumn("_gold_updated_at", _stamp(run_at))
    )


def daily_metrics(silver: DataFrame) -> DataFrame:
    """One row per txn_date: completed revenue, volume, users, average value, failure and online shares."""
    m = money("amount_usd")
    n = F.count(F.lit(1))
    return (
        _dated(silver)
        .groupBy("txn_date")
        .agg(
            round_to_double(F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, m)), F.lit(0))).alias(
                "daily_revenue_usd"),
            n.alias("total_transactions"),
            F.count_distinct("user_id").alias("active_users"),
            exact_mean(F.sum(m), F.count(m)).alias("avg_txn_value"),
            pct(F.count_if(F.col("status") == FAILED), n, 2).alias("failed_txn_rate_pct"),
            pct(F.count_if(F.col("is_online")), n, 1).alias("online_share_pct"),
        )
    )


def category_spend_exact(silver: DataFrame) -> DataFrame:
    """Exact (fixed-point) spend per (txn_date, merchant_category), all statuses."""
    return (_dated(silver).groupBy("txn_date", "merchant_category")
            .agg(F.sum(money("amount_usd")).alias("cat_revenue")))


def category_spend(silver: DataFrame) -> DataFrame:
    """Unrounded spend per (txn_date, merchant_category) over all statuses."""
    return category_spend_exact(silver).withColumn("cat_revenue", F.col("cat_revenue").cast("double"))


def category_rank(silver: DataFrame) -> DataFrame:
    """Categories ranked by spend within each day; ties share a rank and skip the next."""
    w = Window.partitionBy("txn_date").orderBy(F.col("cat_revenue").desc())
    return (category_spend_exact(silver)
            .withColumn("rank", F.rank().over(w))
            .withColumn("cat_revenue", F.col("cat_revenue").cast("double")))


def top_category(silver: DataFrame, ties: str = "first") -> DataFrame:
    """Each day's top-spending category.

    ``ties='first'`` keeps one row per day: the greatest spend, then the
    alphabetically smallest name, a NULL category only when no named one ties.
    ``ties='all'`` keeps every category sharing rank 1.  The window runs over
    the pre-aggregated (date, category) rows, a few dozen per day.
    """
    spend = category_spend_exact(silver)
    if ties == "all":
        w = Window.partitionBy("txn_date").orderBy(F.col("cat_revenue").desc())
        picked = spend.withColumn("__r", F.rank().over(w))
    elif ties == "first":
        w = Window.partitionBy("txn_date").orderBy(F.col("cat_revenue").desc(),
                                                   F.col("merchant_category").asc_nulls_last())
        picked = spend.withColumn("__r", F.row_number().over(w))
    else:
        raise ValueError("ties must be 'first' or 'all'")
    return picked.where(F.col("__r") == 1).select("txn_date", F.col("merchant_category").alias("top_category"))


def daily_kpis(silver: DataFrame, run_at: Column | None = None, ties: str = "first") -> DataFrame:
    """Daily metrics with the top category: one row per date, sorted by date.

    One pass over silver: grouping sets by (txn_date, merchant_category) and by txn_date
    yields the per-date metrics and the per-(date, category) spend together,
    and a window over each date's few rows picks the top category (greatest
    exact spend, then the smallest name, NULL last).  ``ties='all'`` joins
    every category sharing the top spend instead (one row per tied category).
    """
    if ties == "all":
        return (daily_metrics(silver).join(top_category(silver, "all"), "txn_date", "left")
                .withColumn("_gold_updated_at", _stamp(run_at)).orderBy("txn_date"))
    m = money("amount_usd")
    n = F.count(F.lit(1))
    sets = [["txn_date", "merchant_category"], ["txn_date"]]
    r = _dated(silver).groupingSets(sets, "txn_date", "merchant_category").agg(
        round_to_double(F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, m)), F.lit(0))).alias(
            "daily_revenue_usd"),
        n.alias("total_transactions"),
        F.count_distinct("user_id").alias("active_users"),
        exact_mean(F.sum(m), F.count(m)).alias("avg_txn_value"),
        pct(F.count_if(F.col("status") == FAILED), n, 2).alias("failed_txn_rate_pct"),
        pct(F.count_if(F.col("is_online")), n, 1).alias("online_share_pct"),
        F.sum(m).alias("__spend"),
        F.grouping("merchant_category").alias("__gc"),
    )
    w = Window.partitionBy("txn_date").orderBy(F.col("__gc").asc(), F.col("__spend").desc(),
                                               F.col("merchant_category").asc_nulls_last())
    top = F.first(F.col("merchant_category")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (r.withColumn("top_category", top).where(F.col("__gc") == 1)
            .select(*[c for c in ("txn_date", "daily_revenue_usd", "total_transactions", "active_users",
                                  "avg_txn_value", "failed_txn_rate_pct", "online_share_pct", "top_category")])
            .withColumn("_gold_updated_at", _stamp(run_at))
            .orderBy("txn_date"))


def merchant_totals(merchant_day: DataFrame) -> DataFrame:
    """Per merchant name (across categories): re-summed rounded daily spend and counts."""
    return (merchant_day.groupBy("merchant_name")
            .agg(round_to_double(F.sum(money("total_amount_usd"))).alias("total_usd"),
                 F.sum("total_txn_count").cast("long").alias("total_txns")))


def top_merchants(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the greatest total spend; ties by name ascending, NULL last.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merge
    (TakeOrderedAndProject); the rank window then sees only k rows.
    """
    order = [F.col("total_usd").desc(), F.col("merchant_name").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "merchant_name", "total_usd", "total_txns").orderBy("rank"))


def period_totals(kpis: DataFrame) -> DataFrame:
    """Period revenue and volume, and the unweighted mean of the daily failure rates."""
    return kpis.agg(
        round_to_double(F.coalesce(F.sum(money("daily_revenue_usd")), F.lit(0))).alias("total_revenue_usd"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        exact_mean(F.sum(money("failed_txn_rate_pct")), F.count("failed_txn_rate_pct")).alias("avg_failed_rate_pct"),
    )


def peak_day(kpis: DataFrame) -> DataFrame:
    """The date with the greatest completed revenue (earliest on a tie); no row without days."""
    return (kpis.orderBy(F.col("daily_revenue_usd").desc(), F.col("txn_date").asc())
            .limit(1).select("txn_date", "daily_revenue_usd"))
