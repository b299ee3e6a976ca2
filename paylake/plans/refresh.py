"""The full refresh: landing -> bronze -> silver + quarantine -> gold, then the business report."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import audit, metrics
from paylake.operators.cleaning import Rates
from paylake.operators.quality import Rule
from paylake.plans.layers import build_bronze, write_gold, write_silver
from paylake.schema import (BRONZE_TABLE, DAILY_KPI_TABLE, LAYER_TABLES, MERCHANT_DAILY_TABLE, QUARANTINE_TABLE,
                            SILVER_TABLE)
from paylake.sources.catalog import Lakehouse

log = logging.getLogger(__name__)


def lakehouse_for(spark: SparkSession, tables_dir: str, database: str | None = None, purpose: str = "") -> Lakehouse:
    """The lakehouse namespace of one input folder, stored under the session's warehouse.

    Jobs that change tables afterwards name their ``purpose`` and get a namespace of their own.
    """
    folder = tables_dir.rstrip("/")
    name = database or (f"paylake_{re.sub(r'[^0-9a-zA-Z]', '_', folder.rsplit('/', 1)[-1]).lower()}"
                        f"_{hashlib.sha256(folder.encode()).hexdigest()[:8]}{purpose and f'_{purpose}'}")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    lake = Lakehouse(spark, name, f"{warehouse}/{name}.lake")
    lake.ensure_namespace()
    return lake


def write_layers(spark: SparkSession, lake: Lakehouse, bronze: DataFrame, rates: Rates,
                 rules: list[Rule]) -> dict:
    """Write bronze, silver, quarantine and both gold tables in order, each layer reading the last.

    An exception stops the later layers; tables already replaced keep their
    new rows and the others keep their previous ones.
    """
    report = {"bronze_rows": lake.write(bronze, BRONZE_TABLE)}
    report.update(write_silver(spark, lake, lake.read(BRONZE_TABLE), rates, rules))
    report.update(write_gold(spark, lake, lake.read(SILVER_TABLE)))
    log.info("layers written: %s", report)
    return report


def run_full_refresh(spark: SparkSession, lake: Lakehouse, landing_root: str, rates: Rates, rules: list[Rule],
                     relative_to: str | None = None) -> DataFrame:
    """Ingest the landing folders, rebuild every layer in order and return the business summary."""
    build_bronze(spark, lake, landing_root, relative_to)
    silver_counts = write_silver(spark, lake, lake.read(BRONZE_TABLE), rates, rules)
    log.info("silver split: %s", silver_counts)
    write_gold(spark, lake, lake.read(SILVER_TABLE))
    return summary_of(lake)


def summary_of(lake: Lakehouse) -> DataFrame:
    """The business summary computed from the written tables."""
    return business_summary(lake.read(BRONZE_TABLE), lake.read(SILVER_TABLE), lake.read(QUARANTINE_TABLE),
                            lake.read(MERCHANT_DAILY_TABLE), lake.read(DAILY_KPI_TABLE))


def business_summary(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, merchant_day: DataFrame,
                     kpis: DataFrame, top_k: int = 5) -> DataFrame:
    """The end-of-run report as one row.

    Each figure is a small aggregate; they are stacked with a union (every
    part fills only its own columns) and folded into one row by a single
    global aggregate, so no join of one-row frames is needed.
    """
    recon = audit.layer_reconciliation(bronze, silver, quarantine).drop("duplicates_removed")
    period = metrics.period_totals(kpis)
    peak = metrics.peak_day(kpis).select(F.col("txn_date").alias("peak_date"),
                                         F.col("daily_revenue_usd").alias("peak_revenue_usd"))
    md_rows = merchant_day.agg(F.count(F.lit(1)).alias("merchant_daily_rows"))
    kpi_rows = kpis.agg(F.count(F.lit(1)).alias("daily_kpi_rows"))
    top = (metrics.top_merchants(metrics.merchant_totals(merchant_day), top_k)
           .select(F.struct(F.col("rank"), F.col("merchant_name")).alias("__top")))
    stacked = recon
    for part in (period, peak, md_rows, kpi_rows, top):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    scalars = ["bronze_rows", "silver_rows", "quarantine_rows", "pass_rate_pct", "total_revenue_usd",
               "total_transactions", "avg_failed_rate_pct", "peak_date", "peak_revenue_usd",
               "merchant_daily_rows", "daily_kpi_rows"]
    folded = stacked.agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in scalars],
        F.transform(F.array_sort(F.collect_list("__top")), lambda t: t["merchant_name"]).alias("top5_merchants"),
    )
    return folded.select(*scalars, "top5_merchants")


def table_summary(lake: Lakehouse, tables: list[str] | None = None) -> DataFrame:
    """Per lakehouse table: row count, column count and column names in schema order."""
    parts = []
    for name in tables or LAYER_TABLES:
        df = lake.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
