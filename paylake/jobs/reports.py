"""Report jobs over the validated transactions and the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import affinity, audit, customers, faults, history, metrics, reports, risk, sketches, velocity, windows
from paylake.plans.inputs import Inputs, outcomes, validated
from paylake.plans.layers import flag_records
from paylake.plans.refresh import lakehouse_for
from paylake.plans.staging import stage
from paylake.schema import SILVER_HISTORY_TABLE


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated(spark, tables_dir)[2].silver


def _quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated(spark, tables_dir)[2].quarantine


# -- quality and reconciliation -------------------------------------------------------

def quarantine_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per whole reason string, largest first."""
    return audit.quarantine_breakdown(_quarantine(spark, tables_dir))


def dq_split_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted vs quarantined counts and their split after dedup."""
    _, silver, quarantine = outcomes(spark, tables_dir)
    return audit.dq_split_stats(silver, quarantine)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and quarantine counts and the pass rate against bronze."""
    bronze, silver, quarantine = outcomes(spark, tables_dir)
    return audit.layer_reconciliation(bronze, silver, quarantine)


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records failing each rule."""
    inputs, _, f = validated(spark, tables_dir)
    return audit.rule_failure_counts(f.quarantine, inputs.rules)


def quarantine_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per landing batch and reason."""
    return audit.quarantine_by_batch(_quarantine(spark, tables_dir))


def source_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row per source file: accepted, quarantined or removed as duplicate."""
    bronze, silver, quarantine = outcomes(spark, tables_dir)
    return audit.source_file_reconciliation(bronze, silver, quarantine)


def batch_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate per landing batch."""
    bronze, silver, quarantine = outcomes(spark, tables_dir)
    return audit.batch_quality_trend(bronze, silver, quarantine)


def ingest_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows and load times per landed source file."""
    return audit.ingest_lineage(Inputs(spark, tables_dir).bronze())


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First silver rows in transaction id order."""
    return audit.preview(_silver(spark, tables_dir), n)


# -- landed records and the landing zone ----------------------------------------------

def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return audit.duplicate_deliveries(Inputs(spark, tables_dir).landed)


def status_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions re-sent with a different status and the status silver kept."""
    inputs, _, f = validated(spark, tables_dir)
    return audit.status_corrections(inputs.landed, f.silver)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landing after their event date, by batch and days late."""
    return audit.late_arrivals(Inputs(spark, tables_dir).landed)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and padded values per raw landing column."""
    return audit.column_null_profile(Inputs(spark, tables_dir).landed)


def value_domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw values of the coded landing columns."""
    return audit.value_domain_profile(Inputs(spark, tables_dir).landed)


def merchant_directory_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver merchants unknown to the directory or filed under another category."""
    inputs, _, f = validated(spark, tables_dir)
    return audit.merchant_directory_check(f.silver, inputs.merchants)


def merchant_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw merchant name variants resolved to directory names."""
    inputs = Inputs(spark, tables_dir)
    return audit.merchant_name_resolution(inputs.landed, inputs.merchants)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV data files and bytes per landing batch folder."""
    return audit.landing_inventory(Inputs(spark, tables_dir).landing_files)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed landing files matched against the rows read from them."""
    inputs = Inputs(spark, tables_dir)
    return audit.landing_file_audit(inputs.landing_files, inputs.landed)


def inject_faults(spark: SparkSession, tables_dir: str, rate: float = 0.03, factor: int = 50,
                  seed: int = 42) -> DataFrame:
    """Seeded corruption of parseable amounts (negated or spiked).

    A landed record is identified by its landing file and its position in the
    stored landed-records file, which do not change with parallelism.
    """
    from paylake.functions.parsing import parse_amount

    landed = Inputs(spark, tables_dir).landed_scan
    rows = landed.select(
        "transaction_id", "landing_file", parse_amount("amount").cast("double").alias("amount"),
        F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__pos"),
    ).where(F.col("amount").isNotNull())
    out = faults.inject_faults(rows, [F.col("landing_file"), F.col("__file"), F.col("__pos")],
                               rate=rate, factor=factor, seed=seed)
    return out.select("transaction_id", "landing_file", "amount", "fault", "faulted_amount")


# -- silver analytics -----------------------------------------------------------------

def _silver_report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_silver(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


currency_mix_daily = _silver_report(reports.currency_mix_daily)
hourly_profile = _silver_report(reports.hourly_profile)
hourly_weekday_profile = _silver_report(reports.hourly_weekday_profile)
channel_mix_daily = _silver_report(reports.channel_mix_daily)
country_daily_spend = _silver_report(reports.country_daily_spend)
card_type_mix = _silver_report(reports.card_type_mix)
merchant_failure_ranking = _silver_report(reports.merchant_failure_ranking)
user_daily_spend = _silver_report(reports.user_daily_spend)
user_activity_summary = _silver_report(reports.user_activity_summary)
new_users_daily = _silver_report(reports.new_users_daily)
repeat_customer_rate = _silver_report(reports.repeat_customer_rate)
category_share_daily = _silver_report(reports.category_share_daily)
spend_rollup = _silver_report(reports.spend_rollup)
weekly_merchant_summary = _silver_report(reports.weekly_merchant_summary)
merchant_amount_profile = _silver_report(reports.merchant_amount_profile)
merchant_amount_percentiles = _silver_report(reports.merchant_amount_percentiles)
related_merchants = _silver_report(affinity.related_merchants)
user_velocity_alerts = _silver_report(velocity.user_velocity_alerts)
rolling_active_users = _silver_report(customers.rolling_active_users)
card_holder_scores = _silver_report(customers.card_holder_scores)
weekly_cohort_retention = _silver_report(reports.weekly_cohort_retention)
top_merchants_per_category = _silver_report(reports.top_merchants_per_category)
merchant_running_totals = _silver_report(windows.merchant_running_totals)
approx_daily_active_users = _silver_report(sketches.approx_daily_active_users)
approx_merchant_daily_users = _silver_report(sketches.approx_merchant_daily_users)
approx_amount_percentiles = _silver_report(sketches.approx_amount_percentiles)


def amount_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions whose amount is extreme for their merchant; amounts are read for the profile and again for the test."""
    amounts = _silver(spark, tables_dir).select("transaction_id", "merchant_name", "amount_usd")
    return reports.amount_spike_detection(stage(spark, amounts, "amounts"))


def daily_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's completed revenue against the previous calendar day's."""
    return windows.daily_revenue_change(metrics.daily_metrics(_silver(spark, tables_dir)))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day completed revenue per day."""
    return windows.rolling_7day_revenue(metrics.daily_metrics(_silver(spark, tables_dir)))


def merchant_day_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant-day rows ranked by spend within each day."""
    return windows.merchant_day_rank(metrics.merchant_daily(_silver(spark, tables_dir)))


def merchant_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each directory merchant's rows filed under another category."""
    inputs, _, f = validated(spark, tables_dir)
    return audit.merchant_category_drift(f.silver, inputs.merchants)


def transaction_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver transaction with what was known about its card holder and merchant before it."""
    used = ["transaction_id", "user_id", "merchant_name", "txn_timestamp", "amount_usd", "status"]
    return risk.transaction_risk_features(stage(spark, _silver(spark, tables_dir).select(*used), "risk-inputs"))


# -- history --------------------------------------------------------------------------

def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return history.silver_versions(flag_records(inputs.bronze(), inputs.rates, inputs.rules))


def silver_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all versions of every silver transaction and return its rows."""
    lake = lakehouse_for(spark, tables_dir)
    lake.write(_versions(spark, tables_dir), SILVER_HISTORY_TABLE)
    return lake.read(SILVER_HISTORY_TABLE)


def daily_kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's KPIs as first published and after every landing batch that changed them."""
    return history.daily_kpi_restatements(_versions(spark, tables_dir))
