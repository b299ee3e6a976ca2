"""Streaming ingestion and incremental merges resume from their checkpoint and match a full rebuild."""

import datetime as dt
import glob
import os
import time

from paylake.operators import metrics
from paylake.operators.cleaning import Rates
from paylake.operators.quality import DEFAULT_RULES
from paylake.plans.layers import silver_frames
from paylake.schema import BRONZE_TABLE, DAILY_KPI_TABLE, MERCHANT_DAILY_TABLE, QUARANTINE_TABLE, RAW_COLUMNS, \
    SILVER_TABLE
from paylake.sources.catalog import Lakehouse
from paylake.sources.landing import read_landing
from paylake.streaming import landing as streams

RATES = Rates.of({"EUR": "1.08", "GBP": "1.27", "CAD": "0.74"})
HEADER = ",".join(RAW_COLUMNS) + "\n"


def line(tid, amount="10.00", status="completed", ts="2024-01-01 10:00:00", user="U1", merchant="Shop", cat="fuel"):
    return f"{amount},credit,US,USD,True,{cat},{merchant},{status},{ts},{tid},{user}\n"


def put(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))
    # Later files land later.
    stamp = time.time() + len(os.listdir(os.path.dirname(path)))
    os.utime(path, (stamp, stamp))


def _rows(df, drop):
    return sorted(tuple(str(v) for v in r) for r in df.drop(*drop).collect())


def test_resume_with_late_and_resent_records(spark, scratch):
    root = scratch
    put(root, "landing/batch_00/a.csv", [line("T1", status="pending"), line("T2"), line(None if False else "T3",
                                                                                     amount="-1")])
    put(root, "landing/batch_01/b.csv", [line("T4", ts="2024-01-02 09:00:00"), line("T5", amount="n/a")])
    lake = Lakehouse(spark, f"stream_test_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    ckpt = scratch + "/ckpt"
    landing = root + "/landing"
    streams.maintain_silver_and_gold(spark, lake, landing, ckpt, RATES, DEFAULT_RULES, relative_to=root,
                                     max_files_per_trigger=1)
    streams.ingest_bronze(spark, lake, landing, ckpt + "-bronze", relative_to=root, max_files_per_trigger=1)
    # Later: T1 re-sent completed, T3 corrected, a late record for day 1 in a new folder and a late
    # file in an old folder.
    put(root, "landing/batch_02/c.csv", [line("T1", status="completed"), line("T3", amount="3.00"),
                                         line("T6", ts="2024-01-01 23:00:00", cat="food", amount="99")])
    put(root, "landing/batch_00/late.csv", [line("T7", ts="2024-01-01 08:00:00", user="U9")])
    streams.maintain_silver_and_gold(spark, lake, landing, ckpt, RATES, DEFAULT_RULES, relative_to=root,
                                     max_files_per_trigger=1)
    streams.ingest_bronze(spark, lake, landing, ckpt + "-bronze", relative_to=root, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    streams.maintain_silver_and_gold(spark, lake, landing, ckpt, RATES, DEFAULT_RULES, relative_to=root)

    bronze = read_landing(spark, landing, relative_to=root)
    full = silver_frames(bronze, RATES, DEFAULT_RULES)
    run_cols = ["_ingest_timestamp", "_silver_timestamp"]
    assert _rows(lake.read(SILVER_TABLE), run_cols) == _rows(full.silver, run_cols)
    assert _rows(lake.read(QUARANTINE_TABLE), run_cols) == _rows(full.quarantine, run_cols)
    assert _rows(lake.read(DAILY_KPI_TABLE), ["_gold_updated_at"]) == _rows(metrics.daily_kpis(full.silver),
                                                                           ["_gold_updated_at"])
    assert _rows(lake.read(MERCHANT_DAILY_TABLE), ["_gold_updated_at"]) == _rows(
        metrics.merchant_daily(full.silver), ["_gold_updated_at"])
    assert _rows(lake.read(BRONZE_TABLE), ["_ingest_timestamp"]) == _rows(bronze, ["_ingest_timestamp"])


def test_quarantine_monitor_counts_each_batch(spark, scratch):
    root = scratch
    put(root, "landing/batch_00/a.csv", [line("T1"), line("T2", amount="-3")])
    put(root, "landing/batch_01/b.csv", [line("T3", status="refunded")])
    lake = Lakehouse(spark, f"monitor_test_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    streams.monitor_quarantine(spark, lake, root + "/landing", scratch + "/ckpt", RATES, DEFAULT_RULES,
                               relative_to=root, max_files_per_trigger=1)
    put(root, "landing/batch_00/late.csv", [line("T4", amount="x")])
    streams.monitor_quarantine(spark, lake, root + "/landing", scratch + "/ckpt", RATES, DEFAULT_RULES,
                               relative_to=root, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in lake.read(streams.MONITOR_TABLE).select(
        "landing_batch", "rows", "failing_rows", "failing_pct").collect())
    assert got == [("batch_00", 3, 2, 66.67), ("batch_01", 1, 1, 100.0)]


def test_quarantine_monitor_reports_a_batch_once_it_is_complete(spark, scratch, monkeypatch):
    for name in ("batch_00/a.csv", "batch_00/b.csv", "batch_00/c.csv", "batch_01/d.csv"):
        put(scratch, f"landing/{name}", [line(name), line(name, amount="-3")])
        later = time.time() + 10 * len(name) + ord(name[-5])
        os.utime(f"{scratch}/landing/{name}", (later, later))
    lake = Lakehouse(spark, f"monitor_once_test_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    written, replace = [], lake.replace_partitions

    def noted(rows, table, *args, **options):
        if table == streams.MONITOR_TABLE:
            written.extend(tuple(r) for r in rows.orderBy("landing_batch").collect())
        return replace(rows, table, *args, **options)

    monkeypatch.setattr(lake, "replace_partitions", noted)
    for _ in range(2):
        streams.monitor_quarantine(spark, lake, scratch + "/landing", scratch + "/ckpt", RATES, DEFAULT_RULES,
                                   relative_to=scratch, max_files_per_trigger=1)
        assert written == [("batch_00", 6, 3, 50.0), ("batch_01", 2, 1, 50.0)]


def test_merges_follow_the_landing_batches_not_their_files(spark, scratch):
    for batch in range(3):
        for part in range(4):
            put(scratch, f"landing/batch_{batch:02d}/{part}.csv", [line(f"T{batch}-{part}")])
    assert streams.files_of_batches(spark, scratch + "/landing", 2) == 8
