"""How many card holders are active, how valuable each one is, and who was charged twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import money, pct, round_to_double
from paylake.operators.metrics import COMPLETED
from paylake.plans.staging import stage


def rolling_active_users(silver: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Distinct card holders of each date and of the calendar days that end with it, for every date with transactions.

    An active day keeps a card holder in a window until the window has passed it or the next active day takes over.
    These stretches don't overlap, so counting where they begin and end gives exact distinct counts without comparing
    the days of a window with each other.
    """
    days = silver.select("user_id", "txn_date").distinct()
    following = F.lead("txn_date").over(Window.partitionBy("user_id").orderBy("txn_date"))
    spans = (1, *spans)
    change = lambda day, *by: F.struct(day.alias("day"), *[F.lit(n).alias(f"by_{s}") for s, n in zip(spans, by)])
    ends = [change(F.least(F.date_add("txn_date", s), F.coalesce("following", F.date_add("txn_date", s))), *(-(s == t) for t in spans)) for s in spans]
    events = (days.withColumn("following", following).select(F.explode(F.array(change(F.col("txn_date"), *[1] * len(spans)), *ends)).alias("event"))
              .select("event.*").groupBy("day").agg(*[F.sum(f"by_{s}").alias(f"by_{s}") for s in spans], F.count_if(F.col("by_1") > 0).alias("begun")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each date
    counts = events.select(F.col("day").alias("txn_date"), *[F.sum(f"by_{s}").over(so_far).alias(f"users_{s}d") for s in spans], "begun").where("begun > 0")
    return counts.drop("begun").withColumn("stickiness_pct", pct(F.col("users_1d"), F.col(f"users_{spans[-1]}d"), 1))


def _cutoffs(values: DataFrame, column: str, places: list[int]) -> list:
    """The values at some places (from 1) of the ascending order: a distributed sort, of which single parts are searched."""
    spark = values.sparkSession
    dealt = stage(spark, values.select(F.col(column).alias("value")).repartitionByRange("value").withColumn("part", F.spark_partition_id()), "sorted")
    before, wanted = 0, {}
    for row in dealt.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("least")).orderBy("least").collect():
        wanted |= {place: (row["part"], place - before) for place in places if before < place <= before + row["rows"]}
        before += row["rows"]
    ranked = (dealt.where(F.col("part").isin([part for part, _ in wanted.values()]))
              .withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("value"))))
    chosen = ranked.where(F.struct("part", "place").isin([F.struct(F.lit(part), F.lit(place)) for part, place in wanted.values()]))
    found = {(r.part, r.place): r.value for r in chosen.collect()}
    return [found[wanted[place]] for place in places]


def card_holder_scores(silver: DataFrame, groups: int = 5) -> DataFrame:
    """Score each card holder with a completed transaction from 1 to ``groups`` by recency, frequency and spend.

    A score tells how large a share of all card holders does worse.  The few values where a score begins are looked up
    in a distributed sort, so no task ranks all card holders.
    """
    spark = silver.sparkSession
    holders = stage(spark, silver.where(F.col("status") == COMPLETED).groupBy("user_id").agg(
        F.max("txn_timestamp").alias("last_txn_at"), F.count(F.lit(1)).alias("txn_count"),
        round_to_double(F.sum(money("amount_usd"))).alias("total_amount_usd")), "card-holders")
    n = holders.count()
    # At least s of `groups` shares do worse than a value if it exceeds the one at this place.
    places = [-(-s * n // groups) for s in range(1, groups)]

    def score(column: str) -> Column:
        cutoffs = _cutoffs(holders, column, places) if n else []
        return sum((F.when(F.col(column) > F.lit(c), 1).otherwise(0) for c in cutoffs), F.lit(1)).cast("int")

    return holders.select("*", score("last_txn_at").alias("recency_score"), score("txn_count").alias("frequency_score"),
                          score("total_amount_usd").alias("spend_score"))


def double_charge_screen(silver: DataFrame, seconds: int = 600) -> DataFrame:
    """Charges that repeat an earlier one of the same card holder, merchant, currency and amount within ``seconds``.

    Completed and pending transactions are charges.  Each repeat is returned with the charge right before it.
    """
    same = Window.partitionBy("user_id", "merchant_name", "currency", "amount").orderBy("txn_timestamp", "transaction_id")
    charges = silver.where(F.col("status").isin(COMPLETED, "pending") & F.col("merchant_name").isNotNull())
    apart = F.unix_micros("txn_timestamp") - F.unix_micros(F.lag("txn_timestamp").over(same))
    return (charges.select("transaction_id", F.lag("transaction_id").over(same).alias("earlier_transaction_id"), apart.alias("apart"),
                           "user_id", "merchant_name", "amount_usd").where(F.col("apart") <= seconds * 1_000_000)
            .select("transaction_id", "earlier_transaction_id", F.floor(F.col("apart") / 1_000_000).alias("seconds_apart"),
                    "user_id", "merchant_name", "amount_usd"))
