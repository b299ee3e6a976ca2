"""Silver-layer jobs over the landed records: cleaning steps, rule flags, dedup and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.parsing import parse_event_time
from paylake.operators import cleaning
from paylake.plans.inputs import Inputs
from paylake.plans.layers import flag_records, silver_frames, survivors


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record's amount, online flag and event time parsed, beside the raw text."""
    landed = Inputs(spark, tables_dir).landed
    typed = landed.select(
        "transaction_id", "landing_file",
        F.col("amount").alias("amount_text"), F.col("is_online").alias("is_online_text"),
        F.col("timestamp").alias("timestamp_text"), "amount", "is_online", "timestamp",
    ).transform(cleaning.cast_columns)
    return typed.select("transaction_id", "landing_file", "amount_text", "amount", "is_online_text",
                        "is_online", "timestamp_text", "txn_timestamp")


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record's UTC event date and hour."""
    landed = Inputs(spark, tables_dir).landed
    return (landed.select("transaction_id", "landing_file", parse_event_time("timestamp").alias("txn_timestamp"))
            .transform(cleaning.with_time_parts))


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record's amount in US dollars at the fixed rates."""
    inputs = Inputs(spark, tables_dir)
    typed = inputs.landed.select("transaction_id", "landing_file", "currency", "amount", "is_online",
                                 "timestamp").transform(cleaning.cast_columns)
    return (typed.transform(cleaning.convert_currency, inputs.rates)
            .select("transaction_id", "landing_file", "currency", "amount", "amount_usd"))


def standardize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with standardised name, category, status and country text."""
    landed = Inputs(spark, tables_dir).landed
    return (landed.transform(cleaning.standardize_strings)
            .select("transaction_id", "user_id", "landing_file", "merchant_name", "merchant_category",
                    "status", "country", "currency", "card_type"))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze record typed, converted and standardised, without filtering."""
    inputs = Inputs(spark, tables_dir)
    return cleaning.clean_transactions(inputs.bronze(), inputs.rates)


def dq_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned record with its seven rule flags and pass verdict."""
    inputs = Inputs(spark, tables_dir)
    return flag_records(inputs.bronze(), inputs.rates, inputs.rules)


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flagged record per transaction id (best copy), plus every id-less record."""
    inputs = Inputs(spark, tables_dir)
    return survivors(inputs.bronze(), inputs.rates, inputs.rules)


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted silver transactions: one passing record per transaction id."""
    inputs = Inputs(spark, tables_dir)
    return silver_frames(inputs.bronze(), inputs.rates, inputs.rules).silver


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with flags and the reason naming every failed rule."""
    inputs = Inputs(spark, tables_dir)
    return silver_frames(inputs.bronze(), inputs.rates, inputs.rules).quarantine

