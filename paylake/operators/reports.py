"""Analytical reports over silver transactions.

Every report is one grouped aggregation (or a short chain of them) of built-in
expressions.  Grouping keys are low-cardinality business dimensions or users;
Spark's map-side partial aggregation collapses a hot merchant or card holder
inside each task before the shuffle, and exact distinct counts are planned as a
pre-aggregation on (key, user) first, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import exact_mean, exact_ratio, money, pct, round_to_double

COMPLETED = "completed"
FAILED = "failed"


def _n():
    return F.count(F.lit(1))


def _spend():
    return F.sum(money("amount_usd"))


def currency_mix_daily(silver: DataFrame) -> DataFrame:
    """Per (txn_date, original currency): count, native amount and USD amount."""
    return (silver.groupBy("txn_date", "currency")
            .agg(_n().alias("txn_count"),
                 round_to_double(F.sum(money("amount"))).alias("amount_native"),
                 round_to_double(_spend()).alias("amount_usd")))


def hourly_profile(silver: DataFrame) -> DataFrame:
    """Per UTC hour of day over the whole period: volume, spend, mean and failure share."""
    return (silver.groupBy("txn_hour")
            .agg(_n().alias("txn_count"),
                 round_to_double(_spend()).alias("total_amount_usd"),
                 exact_mean(_spend(), F.count("amount_usd")).alias("avg_amount_usd"),
                 pct(F.count_if(F.col("status") == FAILED), _n(), 2).alias("failed_pct")))


def channel_mix_daily(silver: DataFrame) -> DataFrame:
    """Per (txn_date, channel): online when is_online is true, offline otherwise (NULL included)."""
    channel = F.when(F.col("is_online"), F.lit("online")).otherwise(F.lit("offline"))
    return (silver.withColumn("channel", channel).groupBy("txn_date", "channel")
            .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd"),
                 F.count_distinct("user_id").alias("unique_users")))


def country_daily_spend(silver: DataFrame) -> DataFrame:
    """Per (txn_date, card country): volume, completed revenue and users."""
    revenue = F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, money("amount_usd"))), F.lit(0))
    return (silver.groupBy("txn_date", "country")
            .agg(_n().alias("txn_count"), round_to_double(revenue).alias("revenue_usd"),
                 F.count_distinct("user_id").alias("unique_users")))


def card_type_mix(silver: DataFrame) -> DataFrame:
    """Per (raw card type, status): volume and spend."""
    return (silver.groupBy("card_type", "status")
            .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd")))


def merchant_failure_ranking(silver: DataFrame, min_txns: int = 50) -> DataFrame:
    """Merchants with at least ``min_txns`` rows ranked by unrounded failure rate.

    The rank compares exact rates a/b > c/d as a*d > c*b on integers, so no
    floating-point tie is broken by accident.  The window runs over one row
    per qualifying merchant.
    """
    per = (silver.groupBy("merchant_name")
           .agg(_n().alias("txn_count"), F.count_if(F.col("status") == FAILED).alias("failed_count"))
           .where(F.col("txn_count") >= min_txns))
    rate = F.col("failed_count").cast("decimal(20,0)") / F.col("txn_count").cast("decimal(20,0)")
    ranked = per.withColumn("__rate", rate).withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("__rate").desc())))
    return ranked.select("merchant_name", "txn_count", "failed_count",
                         pct(F.col("failed_count"), F.col("txn_count"), 2).alias("failed_pct"), "rank")


def user_daily_spend(silver: DataFrame) -> DataFrame:
    """Per (user_id, txn_date): volume, gross spend and completed spend."""
    completed = F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, money("amount_usd"))), F.lit(0))
    return (silver.groupBy("user_id", "txn_date")
            .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd"),
                 round_to_double(completed).alias("completed_amount_usd")))


def user_activity_summary(silver: DataFrame) -> DataFrame:
    """Per card holder over the period: volume, spend, first/last time, active days and merchants."""
    return (silver.groupBy("user_id")
            .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd"),
                 F.min("txn_timestamp").alias("first_txn_at"), F.max("txn_timestamp").alias("last_txn_at"),
                 F.count_distinct("txn_date").alias("active_days"),
                 F.count_distinct("merchant_name").alias("distinct_merchants")))


def new_users_daily(silver: DataFrame) -> DataFrame:
    """Per txn_date: active, new (first active that day) and returning card holders.

    Works on distinct (user, date) pairs, so a very active card holder
    contributes at most one row per day to the per-user window.
    """
    pairs = silver.select("user_id", "txn_date").distinct()
    first = F.min("txn_date").over(Window.partitionBy("user_id"))
    return (pairs.withColumn("__first", first)
            .groupBy("txn_date")
            .agg(_n().alias("active_users"), F.count_if(F.col("txn_date") == F.col("__first")).alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
            .select("txn_date", "active_users", "new_users", "returning_users"))


def repeat_customer_rate(silver: DataFrame) -> DataFrame:
    """Per merchant: card holders, those with two or more rows there, and their share."""
    per_user = silver.groupBy("merchant_name", "user_id").agg(_n().alias("__n"))
    return (per_user.groupBy("merchant_name")
            .agg(_n().alias("unique_users"), F.count_if(F.col("__n") >= 2).alias("repeat_users"))
            .withColumn("repeat_pct", pct(F.col("repeat_users"), F.col("unique_users"), 1)))


def category_share_daily(silver: DataFrame) -> DataFrame:
    """Per (txn_date, category): spend and its exact share of the day's spend.

    The day total is a window over the pre-aggregated (date, category) rows.
    """
    per = silver.groupBy("txn_date", "merchant_category").agg(_spend().alias("__spend"))
    day = F.sum("__spend").over(Window.partitionBy("txn_date"))
    return per.select(
        "txn_date", "merchant_category",
        round_to_double(F.col("__spend")).alias("cat_spend"),
        exact_ratio(F.col("__spend"), day, 2, 100).alias("share_pct"),
    )


def spend_rollup(silver: DataFrame) -> DataFrame:
    """Spend rolled up merchant -> category -> total in one grouped pass.

    ``rollup`` marks subtotal rows with ``grouping()``, so a NULL category or
    name from the data stays apart from a subtotal.
    """
    r = (silver.rollup("merchant_category", "merchant_name")
         .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd"),
              F.grouping("merchant_category").alias("__gc"), F.grouping("merchant_name").alias("__gn")))
    level = (F.when(F.col("__gc") == 1, F.lit("total"))
             .when(F.col("__gn") == 1, F.lit("category")).otherwise(F.lit("merchant")))
    return r.select(level.alias("level"), "merchant_category", "merchant_name", "txn_count", "total_amount_usd")


def week_start(date_col: str = "txn_date"):
    """The Monday on or before a date."""
    d = F.col(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def weekly_merchant_summary(silver: DataFrame) -> DataFrame:
    """Per (merchant, Monday-start week): volume, completed count, spend and users."""
    return (silver.withColumn("week_start", week_start()).groupBy("merchant_name", "week_start")
            .agg(_n().alias("txn_count"), F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
                 round_to_double(_spend()).alias("total_amount_usd"),
                 F.count_distinct("user_id").alias("unique_users")))


def merchant_amount_profile(silver: DataFrame) -> DataFrame:
    """Per merchant: count, mean and sample standard deviation of ln(amount_usd)."""
    ln = F.ln(F.col("amount_usd"))
    return (silver.groupBy("merchant_name")
            .agg(_n().alias("n"), F.avg(ln).alias("log_mean"), F.stddev_samp(ln).alias("log_std")))


def amount_spike_detection(silver: DataFrame, min_n: int = 30, threshold: float = 3.0) -> DataFrame:
    """Silver rows whose log-amount z-score within their merchant exceeds ``threshold``.

    Rows without a merchant name are one merchant.  The profile has one row per
    merchant, which Spark broadcasts while it is small.
    """
    profile = (merchant_amount_profile(silver)
               .where((F.col("n") >= min_n) & (F.col("log_std") > 0))
               .select(F.col("merchant_name").alias("profiled"), "log_mean", "log_std"))
    z = (F.ln(F.col("amount_usd")) - F.col("log_mean")) / F.col("log_std")
    return (silver.select("transaction_id", "merchant_name", "amount_usd")
            .join(profile, F.col("merchant_name").eqNullSafe(F.col("profiled")))
            .withColumn("z_score", z)
            .where(F.col("z_score") > threshold)
            .select("transaction_id", "merchant_name", "amount_usd", "z_score"))


def merchant_amount_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median and 95th percentile (linear interpolation) of amount_usd per merchant.

    Amounts are counted first; a running count over each merchant's distinct amounts, which can
    spill to disk, then gives the amount at any place.
    """
    order = Window.partitionBy("merchant_name").orderBy("amount_usd")
    whole = Window.partitionBy("merchant_name")
    counts = silver.groupBy("merchant_name", "amount_usd").agg(_n().alias("n"))
    known = F.when(F.col("amount_usd").isNotNull(), F.col("n")).otherwise(0)
    placed = counts.withColumns({"upto": F.sum(known).over(order), "last": F.sum(known).over(whole) - 1})

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > place, F.col("amount_usd")))

    out = []
    for name, p in (("p50_usd", 0.5), ("p95_usd", 0.95)):
        place = F.col("last") * F.lit(p)
        low, high, share = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        out.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(name))
    return placed.groupBy("merchant_name").agg(F.sum("n").alias("txn_count"), *out)


def top_merchants_per_category(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending merchants of each category (ties by name, NULL last)."""
    per = silver.groupBy("merchant_category", "merchant_name").agg(_spend().alias("__spend"))
    w = Window.partitionBy("merchant_category").orderBy(F.col("__spend").desc(),
                                                       F.col("merchant_name").asc_nulls_last())
    return (per.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("merchant_category", "position", "merchant_name",
                    round_to_double(F.col("__spend")).alias("total_amount_usd")))


def hourly_weekday_profile(silver: DataFrame) -> DataFrame:
    """Per (ISO weekday 1 = Monday .. 7 = Sunday, UTC hour): volume, spend and failure share."""
    weekday = (F.pmod(F.dayofweek("txn_date") + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
    return (silver.withColumn("weekday", weekday).groupBy("weekday", "txn_hour")
            .agg(_n().alias("txn_count"), round_to_double(_spend()).alias("total_amount_usd"),
                 pct(F.count_if(F.col("status") == FAILED), _n(), 2).alias("failed_pct")))


def weekly_cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of the card holders who started in a week (from Monday) that is active in each later week.

    Each card holder is reduced to the set of weeks with a transaction, inside every task, before anything is shuffled.
    """
    week = F.trunc("txn_date", "week")
    weeks = silver.groupBy("user_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    active = (weeks.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week")
              .agg(_n().alias("active_users")).withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")))
    started = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_since"))
    return (active.withColumn("cohort_users", started)
            .select("cohort_week", "weeks_since", "cohort_users", "active_users", pct(F.col("active_users"), F.col("cohort_users"), 1).alias("retention_pct")))
