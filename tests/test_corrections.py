"""Merges that are stopped halfway, erased card holders and replayed quarantine rows end like a full rebuild."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from paylake.operators import metrics
from paylake.operators.cleaning import Rates
from paylake.operators.quality import DEFAULT_RULES
from paylake.plans.corrections import erase_card_holders, repaired, replay_quarantine
from paylake.plans.inputs import Inputs
from paylake.plans.layers import rows_of, silver_frames
from paylake.plans.refresh import write_layers
from paylake.schema import (BRONZE_TABLE, DAILY_KPI_TABLE, LAYER_TABLES, MERCHANT_DAILY_TABLE, QUARANTINE_TABLE, SILVER_TABLE,
                            SPLIT_REPORT_TABLE)
from paylake.sources.catalog import Lakehouse
from tests.compare import RUN_TIME_COLUMNS
from tests.rows import bronze

RATES = Rates.of({"EUR": "1.08"})


def _lake(spark, scratch):
    return Lakehouse(spark, f"corrections_{abs(hash(scratch)) % 10**8}", scratch + "/lake")


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.drop(*RUN_TIME_COLUMNS).collect())


def _expected(landed, rates, rules):
    """All five tables from scratch."""
    full = silver_frames(landed, rates, rules)
    return {BRONZE_TABLE: _rows(landed), SILVER_TABLE: _rows(full.silver), QUARANTINE_TABLE: _rows(full.quarantine),
            MERCHANT_DAILY_TABLE: _rows(metrics.merchant_daily(full.silver)), DAILY_KPI_TABLE: _rows(metrics.daily_kpis(full.silver))}


def _send(batch, tid, day, **change):
    return {"_source_file": f"landing/batch_{batch:02}/a.csv", "transaction_id": tid, "timestamp": f"2024-01-{day:02} 10:00:00"} | change


FIRST = [_send(0, "A", 1), _send(0, "B", 1), _send(0, "C", 2), _send(0, "D", 3), _send(0, "E", 4, status="broken"), _send(0, None, 2)]


def test_erasure_equals_a_rebuild_without_the_card_holders(spark, odd_dir, scratch):
    inputs, lake = Inputs(spark, odd_dir), _lake(spark, scratch)
    at = F.lit("2024-02-01").cast("timestamp")
    write_layers(spark, lake, inputs.bronze(at), inputs.rates, inputs.rules)
    busy = [r.user_id for r in inputs.landed.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count")).limit(3).collect()]
    landed = inputs.bronze(at)
    rest = landed.where(~F.coalesce(F.col("user_id").isin(busy), F.lit(False)))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erase_card_holders(spark, lake, busy, inputs.rates, inputs.rules).collect()}
    want = _expected(rest, inputs.rates, inputs.rules)
    assert {t: _rows(lake.read(t)) for t in LAYER_TABLES} == want
    assert {t: after for t, (_, after) in report.items()} == {t: len(rows) for t, rows in want.items()}
    assert report[BRONZE_TABLE][0] == landed.count()
    versions = {t: lake.version(t) for t in LAYER_TABLES}
    again = erase_card_holders(spark, lake, [*busy, "nobody"], inputs.rates, inputs.rules).collect()
    assert all(r.rows_before == r.rows_after for r in again) and versions == {t: lake.version(t) for t in LAYER_TABLES}


def test_copies_of_others_are_judged_again(spark, scratch):
    lake = _lake(spark, scratch)
    landed = bronze(spark, _send(0, "A", 1, user_id="U2"), _send(1, "A", 2), _send(1, "B", 3), _send(0, "C", 1, user_id=None), _send(1, "C", 1),
                    _send(1, None, 5), _send(1, None, 5, user_id=None))
    write_layers(spark, lake, landed, RATES, DEFAULT_RULES)
    erase_card_holders(spark, lake, ["U1"], RATES, DEFAULT_RULES)
    assert {t: _rows(lake.read(t)) for t in LAYER_TABLES} == _expected(landed.where("user_id IS NULL OR user_id <> 'U1'"), RATES, DEFAULT_RULES)


def test_repairs_change_only_what_they_name(spark):
    amounts = {"1,204.50": "1204.50", " 12,345,678 ": " 12345678 ", "1234,567": "1234,567", "1,20": "1,20", "1,2345": "1,2345", "5.00": "5.00", None: None}
    got = repaired(bronze(spark, *[{"amount": a} for a in amounts])).collect()
    assert [r.amount for r in got] == list(amounts.values())
    row = repaired(bronze(spark, {"timestamp": "2024-01-01T10:00:00", "currency": " eur "}, {"timestamp": "Today", "currency": None})).collect()
    assert [(r.timestamp, r.currency) for r in row] == [("2024-01-01 10:00:00", "EUR"), ("Today", None)]


def test_replay_moves_repaired_rows_once(spark, odd_dir, scratch):
    inputs, lake = Inputs(spark, odd_dir), _lake(spark, scratch)
    landed = inputs.bronze(F.lit("2024-02-01").cast("timestamp"))
    write_layers(spark, lake, landed, inputs.rates, inputs.rules)
    accepted, rejected = _rows(lake.read(SILVER_TABLE)), lake.read(QUARANTINE_TABLE).collect()
    moved = replay_quarantine(spark, lake, inputs.rates, inputs.rules)
    others = landed.join(silver_frames(landed, inputs.rates, inputs.rules).silver, "transaction_id", "left_anti").select(landed.columns)
    want = _rows(silver_frames(repaired(others), inputs.rates, inputs.rules).silver)
    assert len(want) > 100 and _rows(moved) == want
    assert _rows(lake.read(SILVER_TABLE)) == sorted(accepted + want)
    ids = {r[0] for r in want}
    left = lake.read(QUARANTINE_TABLE).collect()
    assert len(left) == sum(r.transaction_id not in ids for r in rejected) and not ids & {r.transaction_id for r in left}
    report = lake.read(SPLIT_REPORT_TABLE).groupBy("outcome").sum("row_count").collect()
    assert {r[0]: r[1] for r in report} == {"accepted": len(accepted + want), "quarantined": len(left)}
    assert replay_quarantine(spark, lake, inputs.rates, inputs.rules).count() == 0
    assert _rows(lake.read(SILVER_TABLE)) == sorted(accepted + want)


def test_rows_of_other_ids_are_dropped_before_the_shuffle(spark):
    rows = bronze(spark, {}, {}, {"transaction_id": None}, {"transaction_id": "T1", "amount": "2"})
    ids = spark.createDataFrame([("T1",), ("T9",)], "transaction_id string")
    few, many = rows_of(rows, ids), rows_of(rows, ids, listed=1)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (few, many)]
    assert ["xxhash64" in plan for plan in plans] == [True, False]
    assert sorted(r.amount for r in few.collect()) == sorted(r.amount for r in many.collect()) == ["10.00", "2"]
