"""Corrections of stored tables: erasing card holders, and moving repaired records out of the quarantine."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.text import strip_spaces
from paylake.operators.cleaning import Rates
from paylake.operators.quality import Rule, deduplicate
from paylake.plans.incremental import KEY, apply_saved, change_silver, is_saved, refresh_gold, saved_input
from paylake.plans.layers import flag_records, report_split, rows_of
from paylake.plans.staging import StagingArea, stage
from paylake.schema import BRONZE_TABLE, LAYER_TABLES, QUARANTINE_TABLE, SILVER_COLUMNS
from paylake.sources.catalog import Lakehouse


def erase_card_holders(spark: SparkSession, lake: Lakehouse, user_ids: list[str], rates: Rates, rules: list[Rule]) -> DataFrame:
    """Remove all records of some card holders from every layer; returns each table's rows before and after.

    For each transaction id that they delivered a copy of, silver and quarantine are decided anew among the copies of
    others, as if theirs had never landed.  The gold rows of dates whose silver rows changed are computed again.  Bronze,
    which says what has to go, is rewritten last: an erasure that was stopped is finished by running it again.
    """
    count = lambda: {name: lake.read(name).count() for name in LAYER_TABLES}
    before = count()
    bronze = lake.read(BRONZE_TABLE)
    theirs = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    if bronze.where(theirs).limit(1).count():
        names = hashlib.sha256("\0".join(sorted(user_ids)).encode("utf-8")).hexdigest()[:16]
        key, area = f"erase:{names}:{lake.version(BRONZE_TABLE)}", StagingArea(spark)
        try:
            if not is_saved(lake, key):
                ids = stage(spark, bronze.where(theirs & F.col(KEY).isNotNull()).select(KEY).distinct(), "erased-ids", area)
                others = rows_of(bronze.where(~theirs), ids)
                best = stage(spark, deduplicate(flag_records(others, rates, rules)), "erasure-winners", area)
                change_silver(spark, lake, key, ids, best, rules, leaving=theirs, area=area)
            refresh_gold(spark, lake, apply_saved(spark, lake, key), key)
            lake.write(bronze.where(~theirs), BRONZE_TABLE, source_batch=key)
            area.done()
        finally:
            area.clear()
    after = count()
    return spark.createDataFrame([(name, before[name], after[name]) for name in LAYER_TABLES],
                                 "table_name string, rows_before long, rows_after long")


def repaired(bronze: DataFrame) -> DataFrame:
    """Raw records with thousands commas, a ``T`` between date and time, and untidy currency codes put right.

    Commas go only where one to three digits lead and exactly three follow each comma.
    """
    grouped = F.col("amount").rlike(r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\s*$")
    return bronze.withColumns({
        "amount": F.when(grouped, F.replace("amount", F.lit(","), F.lit(""))).otherwise(F.col("amount")),
        "timestamp": F.regexp_replace("timestamp", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 "),
        "currency": F.upper(strip_spaces("currency")),
    })


def replay_quarantine(spark: SparkSession, lake: Lakehouse, rates: Rates, rules: list[Rule]) -> DataFrame:
    """Repair the rejected transactions from their raw text and move those that now pass into silver; returns them.

    All delivered copies of a rejected transaction id are repaired, validated and deduplicated again.  Records without an
    id stay in quarantine.  The quarantine table changes last, so a replay that was stopped is finished by running it
    again; after that, another replay finds nothing to move.
    """
    key, area = f"replay:{lake.version(BRONZE_TABLE)}:{lake.version(QUARANTINE_TABLE)}", StagingArea(spark)
    try:
        if not is_saved(lake, key):
            rejected = stage(spark, lake.read(QUARANTINE_TABLE).where(F.col(KEY).isNotNull()).select(KEY).distinct(), "rejected-ids", area)
            copies = repaired(rows_of(lake.read(BRONZE_TABLE), rejected))
            passing = deduplicate(flag_records(copies, rates, rules).where(F.col("_dq_passed")))
            moved = saved_input(spark, lake, key, passing)
            change_silver(spark, lake, key, moved.select(KEY), moved, rules, area=area)
        apply_saved(spark, lake, key)
        report_split(spark, lake)
    finally:
        area.clear()
    return saved_input(spark, lake, key).select(*SILVER_COLUMNS)
