"""Gold jobs: the merchant-day table, daily KPIs and the period figures, computed from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import metrics
from paylake.plans.inputs import validated
from paylake.plans.refresh import lakehouse_for
from paylake.schema import DAILY_KPI_COLUMNS, DAILY_KPI_TABLE, MERCHANT_DAILY_COLUMNS, MERCHANT_DAILY_TABLE


def _silver(spark: SparkSession, tables_dir: str, staged: bool = False) -> DataFrame:
    return validated(spark, tables_dir, staged)[2].silver


def merchant_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merchant-day gold table and return its rows."""
    lake = lakehouse_for(spark, tables_dir)
    lake.write(metrics.merchant_daily(_silver(spark, tables_dir)), MERCHANT_DAILY_TABLE)
    return lake.read(MERCHANT_DAILY_TABLE).select(*MERCHANT_DAILY_COLUMNS)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day revenue, volume, users, average value, failure rate and online share."""
    return metrics.daily_metrics(_silver(spark, tables_dir))


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded spend per date and category."""
    return metrics.category_spend(_silver(spark, tables_dir))


def category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by spend within each day."""
    return metrics.category_rank(_silver(spark, tables_dir))


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's top-spending category."""
    return metrics.top_category(_silver(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily KPI gold table and return its rows, one per date, sorted by date."""
    lake = lakehouse_for(spark, tables_dir)
    lake.write(metrics.daily_kpis(_silver(spark, tables_dir)), DAILY_KPI_TABLE)
    return lake.read(DAILY_KPI_TABLE).select(*DAILY_KPI_COLUMNS).orderBy("txn_date")


def merchant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's re-summed rounded daily spend and count."""
    return metrics.merchant_totals(metrics.merchant_daily(_silver(spark, tables_dir)))


def top_merchants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-k merchants by period spend."""
    return metrics.top_merchants(metrics.merchant_totals(metrics.merchant_daily(_silver(spark, tables_dir))), k)


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period revenue, volume and mean daily failure rate."""
    return metrics.period_totals(metrics.daily_metrics(_silver(spark, tables_dir)))


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day with the highest completed revenue."""
    return metrics.peak_day(metrics.daily_metrics(_silver(spark, tables_dir)))
