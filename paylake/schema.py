"""Column layouts of the lakehouse layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven record fields in the landing files' own (alphabetical) header order.
RAW_COLUMNS = [
    "amount", "card_type", "country", "currency", "is_online", "merchant_category",
    "merchant_name", "status", "timestamp", "transaction_id", "user_id",
]

# Declared landing schema: every field is text, in file column order, so the CSV
# reader binds by name-checked position and never infers types.
LANDING_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

BRONZE_COLUMNS = RAW_COLUMNS + ["_ingest_timestamp", "_source_file"]

SILVER_COLUMNS = [
    "transaction_id", "user_id", "merchant_name", "merchant_category", "amount", "currency",
    "card_type", "country", "is_online", "status", "_ingest_timestamp", "_source_file",
    "txn_timestamp", "txn_date", "txn_hour", "amount_usd", "_silver_timestamp",
]

# The seven rules in their order; the catalogue table supplies their checks.
RULE_NAMES = [
    "dq_valid_amount", "dq_valid_amount_ceiling", "dq_no_null_txn_id", "dq_no_null_user",
    "dq_valid_status", "dq_valid_timestamp", "dq_valid_currency",
]

FLAGGED_COLUMNS = SILVER_COLUMNS + RULE_NAMES + ["_dq_passed"]
QUARANTINE_COLUMNS = FLAGGED_COLUMNS + ["_quarantine_reason"]

MERCHANT_DAILY_COLUMNS = [
    "merchant_name", "merchant_category", "txn_date", "total_txn_count", "completed_count",
    "total_amount_usd", "avg_amount_usd", "max_amount_usd", "unique_users", "online_pct",
    "failed_pct", "_gold_updated_at",
]

DAILY_METRIC_COLUMNS = [
    "txn_date", "daily_revenue_usd", "total_transactions", "active_users", "avg_txn_value",
    "failed_txn_rate_pct", "online_share_pct",
]
DAILY_KPI_COLUMNS = DAILY_METRIC_COLUMNS + ["top_category", "_gold_updated_at"]

# Table names of the lakehouse layers.
BRONZE_TABLE = "bronze_transactions"
SILVER_TABLE = "silver_transactions"
QUARANTINE_TABLE = "silver_quarantine"
MERCHANT_DAILY_TABLE = "gold_merchant_agg"
DAILY_KPI_TABLE = "gold_daily_kpis"
SILVER_HISTORY_TABLE = "silver_history"
SPLIT_REPORT_TABLE = "silver_split_report"
LOAD_REPORT_TABLE = "silver_load_report"
LAYER_TABLES = [BRONZE_TABLE, SILVER_TABLE, QUARANTINE_TABLE, MERCHANT_DAILY_TABLE, DAILY_KPI_TABLE]
