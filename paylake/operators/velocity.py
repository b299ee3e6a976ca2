"""Card holders who pay unusually often within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def user_velocity_alerts(silver: DataFrame, limit: int = 2, minutes: int = 60, slice_hours: int = 24) -> DataFrame:
    """Card holders with more than ``limit`` transactions inside any rolling window of ``minutes``.

    A transaction's window ends with it and leaves out the moment exactly ``minutes`` before.  Transactions are first
    counted by card holder and moment, inside each task.  Each card holder's time is then cut into slices of
    ``slice_hours``, and the last ``minutes`` of a slice are copied into the next one: windows are whole in every slice,
    and a very active card holder is spread over as many tasks as there are slices.
    """
    span, slice_length = minutes * 60 * SECOND, slice_hours * 3600 * SECOND
    moments = silver.groupBy("user_id", "txn_timestamp").agg(F.count(F.lit(1)).alias("txns")).withColumn("at", F.unix_micros("txn_timestamp"))
    slice_of = lambda micros: F.floor(micros / slice_length)
    sliced = (moments.withColumn("own", slice_of(F.col("at")))
              .withColumn("slice", F.explode(F.sequence("own", slice_of(F.col("at") + (span - 1))))))
    window = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(1 - span, 0)
    counted = sliced.withColumn("count", F.sum("txns").over(window)).where((F.col("own") == F.col("slice")) & (F.col("count") > limit))
    peak = F.max(F.struct(F.col("count"), (-F.col("at")).alias("before")))
    return (counted.groupBy("user_id").agg(peak.alias("peak"), F.min("txn_timestamp").alias("first_alert_at"), F.sum("txns").alias("alert_txns"))
            .select("user_id", F.col("peak.count").alias("peak_count"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
                    "first_alert_at", "alert_txns"))
