"""Bronze, silver and gold layers as composable plans and table writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import metrics
from paylake.operators.audit import quarantine_breakdown
from paylake.operators.cleaning import DERIVED_COLUMNS, Rates, clean_transactions, with_derived
from paylake.operators.quality import Rule, accepted, apply_rules, deduplicate, failure_reason, quarantined
from paylake.plans.staging import stage
from paylake.schema import (BRONZE_TABLE, DAILY_KPI_TABLE, MERCHANT_DAILY_TABLE, QUARANTINE_TABLE,
                            SILVER_COLUMNS, SILVER_TABLE, SPLIT_REPORT_TABLE)
from paylake.sources.catalog import Lakehouse
from paylake.sources.landing import read_changing_landing, read_landing

KEY = "transaction_id"
# So many hashed ids take about 200 MB in each executor.
LISTED_IDS = 5_000_000


def flag_records(bronze: DataFrame, rates: Rates, rules: list[Rule], run_at: Column | None = None) -> DataFrame:
    """Clean every bronze row and evaluate the rules on it (no row is dropped)."""
    return apply_rules(clean_transactions(bronze, rates, run_at), rules)


def _resent(bronze: DataFrame, most: int) -> DataFrame | None:
    """Hashes of the transaction ids that bronze has more than once; None if there are over ``most``."""
    hashed = bronze.where(F.col(KEY).isNotNull()).groupBy(F.xxhash64(KEY).alias("__id")).agg(F.count(F.lit(1)).alias("copies"))
    ids = stage(bronze.sparkSession, hashed.where("copies > 1").select("__id"), "resent-ids")
    return ids if ids.count() <= most else None


def rows_of(rows: DataFrame, ids: DataFrame, listed: int = LISTED_IDS) -> DataFrame:
    """The rows of some stored transaction ids; up to ``listed`` ids go to every task, which drops other rows before any is shuffled."""
    if ids.count() <= listed:
        hashed = ids.select(F.xxhash64(KEY).alias("__id"))
        rows = rows.join(F.broadcast(hashed), F.xxhash64(KEY) == F.col("__id"), "left_semi")
    return rows.join(ids, KEY, "left_semi")


def survivors(bronze: DataFrame, rates: Rates, rules: list[Rule], run_at: Column | None = None, listed: int = LISTED_IDS) -> DataFrame:
    """Flagged rows after deduplication by transaction id.

    Most ids are delivered once, and their records are never shuffled: a scan of the ids alone lists those that come
    again, and only their copies are compared.  The list goes to every task, so with more than ``listed`` ids on it all
    records are compared instead.  ``listed=0`` does that at once, in a single pass over a small batch.

    What follows from a row's other columns (dates, dollars, rule flags) decides no tie, so it is not shuffled with the
    copies but computed again for the rows that stay.
    """
    def plain(rows: DataFrame) -> DataFrame:
        flagged = flag_records(rows, rates, rules, run_at)
        told = {*DERIVED_COLUMNS, *(r.name for r in rules)}
        return flagged.select(*[c for c in flagged.columns if c not in told])

    resent = _resent(bronze, listed) if listed else None
    if resent is None:
        best = deduplicate(plain(bronze))
    else:
        among = lambda how: bronze.join(F.broadcast(resent), F.xxhash64(KEY) == F.col("__id"), how)
        best = plain(among("left_anti")).unionByName(deduplicate(plain(among("left_semi"))))
    return apply_rules(with_derived(best, rates, run_at), rules)


@dataclass
class SilverFrames:
    survivors: DataFrame
    silver: DataFrame
    quarantine: DataFrame


def silver_frames(bronze: DataFrame, rates: Rates, rules: list[Rule],
                  run_at: Column | None = None) -> SilverFrames:
    """The accepted and quarantined outputs of one validation pass."""
    kept = survivors(bronze, rates, rules, run_at)
    return SilverFrames(kept, accepted(kept), quarantined(kept, rules))


# -- table-writing layers -------------------------------------------------------------

def build_bronze(spark: SparkSession, lake: Lakehouse, landing_root: str,
                 relative_to: str | None = None, changing_columns: bool = False) -> DataFrame:
    """Ingest every CSV file under ``landing_root`` into the bronze table.

    Rows are kept exactly as landed, with ``_source_file`` and one
    ``_ingest_timestamp`` for the run.  The table is replaced atomically (never
    dropped first) and the write is logged.  With ``changing_columns`` the files may
    differ in their columns, and the table gets every column that any of them has.
    """
    at = F.lit(spark.sql("SELECT current_timestamp() AS t").first()["t"])
    read = read_changing_landing if changing_columns else read_landing
    bronze = read(spark, landing_root, relative_to=relative_to, ingest_at=at)
    lake.write(bronze, BRONZE_TABLE)
    return lake.read(BRONZE_TABLE)


def write_silver(spark: SparkSession, lake: Lakehouse, bronze: DataFrame, rates: Rates,
                 rules: list[Rule]) -> dict:
    """Validate bronze into the silver and quarantine tables; returns split counts and rejected rows by reason.

    Both tables are partitioned by ``txn_date``, the layout incremental merges
    rewrite partition by partition (quarantine rows without a date share one
    partition).

    One write splits the deduplicated survivors over both, so they are computed and shuffled once and never cached.
    """
    at = F.lit(spark.sql("SELECT current_timestamp() AS t").first()["t"])
    kept = survivors(bronze, rates, rules, at).withColumn("_quarantine_reason", failure_reason(rules))
    passed = F.col("_dq_passed")
    rows = lake.write_split(kept, {SILVER_TABLE: (passed, SILVER_COLUMNS), QUARANTINE_TABLE: (~passed, kept.columns)}, ["txn_date"])
    return {"good_count": rows[SILVER_TABLE], "bad_count": rows[QUARANTINE_TABLE], "reasons": report_split(spark, lake)}


def report_split(spark: SparkSession, lake: Lakehouse) -> dict[str, int]:
    """Store how many rows silver accepted and how many were rejected for which reasons; returns the latter.

    The report is a table of its own, so that whoever started the run, or looks at it later, can read it.
    """
    rejected = [tuple(r) for r in quarantine_breakdown(lake.read(QUARANTINE_TABLE)).collect()]  # one for each set of failed rules
    rows = [("accepted", None, lake.read(SILVER_TABLE).count()), *(("quarantined", *r) for r in rejected)]
    lake.write(spark.createDataFrame(rows, "outcome string, reason string, row_count long").coalesce(1), SPLIT_REPORT_TABLE)
    return dict(rejected)


def write_gold(spark: SparkSession, lake: Lakehouse, silver: DataFrame) -> dict:
    """Build and write the merchant-day and daily KPI tables from silver.

    Both are small beside silver, so they are not partitioned: a folder for each date would hold a few rows.
    """
    at = F.lit(spark.sql("SELECT current_timestamp() AS t").first()["t"])
    md = lake.write(metrics.merchant_daily(silver, at), MERCHANT_DAILY_TABLE)
    kpi = lake.write(metrics.daily_kpis(silver, at), DAILY_KPI_TABLE)
    return {"merchant_daily_rows": md, "daily_kpi_rows": kpi}
