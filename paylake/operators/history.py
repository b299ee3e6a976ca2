"""How silver transactions and daily KPIs changed from landing batch to landing batch.

The copy that silver keeps of a transaction is the greatest one delivered so far, in a fixed order of precedence.  So
the state after every batch is a running maximum, and one pass over all deliveries gives every version there ever was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import exact_mean, money, pct, round_to_double
from paylake.functions.parsing import utc_date
from paylake.functions.text import batch_of_path
from paylake.operators.metrics import COMPLETED, FAILED
from paylake.schema import DAILY_METRIC_COLUMNS, SILVER_COLUMNS

VERSION_VALUES = ["user_id", "merchant_name", "merchant_category", "amount", "amount_usd", "currency", "card_type",
                  "country", "is_online", "status", "txn_timestamp"]


def silver_versions(flagged: DataFrame) -> DataFrame:
    """Every version of each accepted transaction, with the landing batches between which it was current.

    ``flagged`` holds all delivered copies with their verdicts.  A copy with the values of the current version opens no
    new one.  ``valid_to_batch`` is NULL for the current version.  Copies are reduced to the best one of each
    transaction and batch inside every task, so a transaction has at most one row for each batch afterwards.
    """
    precedence = F.struct("_source_file", *[c for c in SILVER_COLUMNS if not c.endswith("_timestamp") or c == "txn_timestamp"])
    delivered = (flagged.where(F.col("_dq_passed")).groupBy("transaction_id", batch_of_path("_source_file").alias("valid_from_batch"))
                 .agg(F.max(precedence).alias("best")))
    batches = Window.partitionBy("transaction_id").orderBy("valid_from_batch")
    best = F.max("best").over(batches.rowsBetween(Window.unboundedPreceding, 0))
    states = delivered.select("transaction_id", "valid_from_batch", best.alias("best")).select(
        "transaction_id", "valid_from_batch", F.struct(*[F.col(f"best.{c}") for c in VERSION_VALUES]).alias("state"))
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(batches))
    return (states.withColumn("changed", changed).where("changed")
            .select("transaction_id", F.row_number().over(batches).alias("version"), "valid_from_batch",
                    F.lead("valid_from_batch").over(batches).alias("valid_to_batch"), "state.*"))


def daily_kpi_restatements(versions: DataFrame) -> DataFrame:
    """Each date's six measures as first published and after every batch that changed them.

    A version adds its transaction to the date's measures in the batch where it becomes current and takes it out again
    where it ends.  Card holders are counted by their running number of transactions on the date: they join the count
    when that leaves zero and drop out when it returns there.  A date that loses all its transactions has zero revenue,
    transactions and users.
    """
    events = F.array(F.struct(F.col("valid_from_batch").alias("batch"), F.lit(1).alias("sign")),
                     F.struct(F.col("valid_to_batch").alias("batch"), F.lit(-1).alias("sign")))
    usd = F.when(F.col("sign") > 0, money("amount_usd")).otherwise(-money("amount_usd"))
    amount_when = lambda test, value: F.sum(F.when(test, value).otherwise(F.lit(0)))
    by_user = (versions.select(utc_date("txn_timestamp").alias("txn_date"), "user_id", "amount_usd", "status", "is_online", F.explode(events).alias("event"))
               .select("*", "event.*").where(F.col("batch").isNotNull())
               .groupBy("txn_date", "user_id", "batch")
               .agg(F.sum("sign").alias("txns"), F.sum(usd).alias("spend"), amount_when(F.col("status") == COMPLETED, usd).alias("revenue"),
                    amount_when(F.col("status") == FAILED, F.col("sign")).alias("failed"), amount_when(F.col("is_online"), F.col("sign")).alias("online")))
    so_far = F.sum("txns").over(Window.partitionBy("txn_date", "user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0))
    active = (F.col("so_far") > 0).cast("int") - (F.col("so_far") > F.col("txns")).cast("int")
    parts = ["txns", "spend", "revenue", "failed", "online", "users"]
    by_date = by_user.withColumn("so_far", so_far).withColumn("users", active).groupBy("txn_date", "batch").agg(*[F.sum(c).alias(c) for c in parts])

    batches = Window.partitionBy("txn_date").orderBy("batch")
    total = by_date.select("txn_date", "batch", *[F.sum(c).over(batches.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in parts])
    measures = total.select("txn_date", F.col("batch").alias("as_of_batch"), F.struct(
        round_to_double(F.col("revenue")).alias("daily_revenue_usd"), F.col("txns").alias("total_transactions"), F.col("users").alias("active_users"),
        exact_mean(F.col("spend"), F.col("txns")).alias("avg_txn_value"), pct(F.col("failed"), F.col("txns"), 2).alias("failed_txn_rate_pct"),
        pct(F.col("online"), F.col("txns"), 1).alias("online_share_pct")).alias("now"))
    batches = Window.partitionBy("txn_date").orderBy("as_of_batch")
    changed = ~F.col("now").eqNullSafe(F.lag("now").over(batches))
    return (measures.withColumn("changed", changed).where("changed")
            .select("txn_date", "as_of_batch", F.row_number().over(batches).alias("revision"), "now.*")
            .select("txn_date", "as_of_batch", "revision", *DAILY_METRIC_COLUMNS[1:]))
