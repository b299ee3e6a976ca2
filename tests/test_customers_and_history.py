"""Merchant affinity, velocity alerts, cohorts, versions and restatements on small hand-made rows."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from paylake.operators.affinity import related_merchants
from paylake.operators.cleaning import Rates
from paylake.operators.customers import card_holder_scores, double_charge_screen, rolling_active_users
from paylake.operators.history import daily_kpi_restatements, silver_versions
from paylake.operators.quality import DEFAULT_RULES
from paylake.operators.reports import weekly_cohort_retention
from paylake.operators.velocity import user_velocity_alerts
from paylake.plans.layers import flag_records
from tests.rows import bronze

RATES = Rates.of({"EUR": "1.08"})
JOBS = ["related_merchants", "user_velocity_alerts", "silver_version_history", "daily_kpi_restatements", "weekly_cohort_retention",
        "rolling_active_users", "card_holder_scores", "transaction_risk_features"]


def test_related_merchants_of_a_card_holder_with_many(spark):
    random = np.random.default_rng(2)
    visits = [("busy", f"M{i:03}") for i in range(150)] + [(f"U{u}", f"M{int(m):03}") for u in range(60) for m in random.integers(0, 40, 8)]
    visits += visits[:20] + [("U1", None), ("alone", "Lonely shop")]
    silver = spark.createDataFrame(visits, "user_id string, merchant_name string")
    holders = defaultdict(set)
    for user, merchant in visits:
        if merchant:
            holders[merchant].add(user)
    want = set()
    for a in holders:
        near = sorted((-len(holders[a] & holders[b]) / len(holders[a] | holders[b]), b) for b in holders if a != b and holders[a] & holders[b])
        want |= {(a, b, i, len(holders[a] & holders[b]), -s) for i, (s, b) in enumerate(near[:5], 1)}
    for part_size in (16, 512):
        assert {tuple(r) for r in related_merchants(silver, part_size=part_size).collect()} == want
    assert related_merchants(silver.limit(0)).count() == 0


def test_velocity_across_midnight_and_slices(spark):
    day = dt.datetime(2024, 1, 1)
    at = lambda *times: [day + dt.timedelta(seconds=s) for s in times]
    users = {"edge": at(82800, 84600, 86400), "midnight": at(86000, 86399, 86401, 86401), "same": at(5, 5, 5), "calm": at(0, 3600, 7200, 10800),
             "busy": at(*np.random.default_rng(1).integers(0, 4 * 86400, 3000).tolist())}
    silver = spark.createDataFrame([(u, t) for u, times in users.items() for t in times], "user_id string, txn_timestamp timestamp")
    want = set()
    for user, times in users.items():
        counts = [(sum(t - dt.timedelta(hours=1) < x <= t for x in times), t) for t in times]
        alerts = [(c, t) for c, t in counts if c > 2]
        if alerts:
            peak = max(c for c, _ in alerts)
            want.add((user, peak, min(t for c, t in alerts if c == peak), min(t for _, t in alerts), len(alerts)))
    assert {w[0] for w in want} == {"midnight", "same", "busy"}
    for hours in (1, 24):
        assert {tuple(r) for r in user_velocity_alerts(silver, slice_hours=hours).collect()} == want


def test_versions_follow_values_not_deliveries(spark):
    send = lambda batch, **change: {"transaction_id": "T", "_source_file": f"landing/batch_{batch:02}/a.csv"} | change
    rows = bronze(spark, send(0, status="pending"), send(1, status="pending"), send(2, status="broken"), send(3), send(5, status="pending"),
                  send(5, status="completed"), send(6, status="pending"), send(7, transaction_id="S", status="broken"), send(8, transaction_id="S"),
                  send(9, transaction_id=None))
    got = silver_versions(flag_records(rows, RATES, DEFAULT_RULES)).orderBy("transaction_id", "version")
    assert [(r.transaction_id, r.version, r.valid_from_batch, r.valid_to_batch, r.status) for r in got.collect()] == [
        ("S", 1, "batch_08", None, "completed"), ("T", 1, "batch_00", "batch_03", "pending"), ("T", 2, "batch_03", "batch_05", "completed"),
        ("T", 3, "batch_05", None, "pending")]


def test_restatements_of_a_date_that_empties_and_fills_again(spark):
    send = lambda batch, day, **change: {"_source_file": f"landing/batch_{batch:02}/a.csv", "timestamp": f"2024-01-{day:02} 10:00:00"} | change
    rows = bronze(spark, send(0, 1, transaction_id="A"), send(1, 1, transaction_id="A"), send(2, 2, transaction_id="A"),
                  send(4, 1, transaction_id="B", user_id="U2", status="failed"), send(5, 1, transaction_id="C", user_id="U2"))
    got = daily_kpi_restatements(silver_versions(flag_records(rows, RATES, DEFAULT_RULES))).orderBy("txn_date", "revision")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert [tuple(r) for r in got.collect()] == [
        (first, "batch_00", 1, 10.0, 1, 1, 10.0, 0.0, 100.0), (first, "batch_02", 2, 0.0, 0, 0, None, None, None),
        (first, "batch_04", 3, 0.0, 1, 1, 10.0, 100.0, 100.0), (first, "batch_05", 4, 10.0, 2, 1, 10.0, 50.0, 100.0),
        (second, "batch_02", 1, 10.0, 1, 1, 10.0, 0.0, 100.0)]


def test_cohorts_start_at_every_card_holders_first_week(spark):
    days = {"a": (1, 7, 8, 22), "b": (3, 8), "c": (14, 15)}  # 2024-01-01 is a Monday
    silver = spark.createDataFrame([(u, dt.date(2024, 1, d)) for u, ds in days.items() for d in itertools.chain(ds, ds)], "user_id string, txn_date date")
    rows = weekly_cohort_retention(silver.withColumn("noise", F.lit(1))).collect()
    assert Counter((r.cohort_week.day, r.weeks_since, r.cohort_users, r.active_users, r.retention_pct) for r in rows) == Counter(
        [(1, 0, 2, 2, 100.0), (1, 1, 2, 2, 100.0), (1, 3, 2, 1, 50.0), (8, 0, 1, 1, 100.0), (8, 1, 1, 1, 100.0)])


def test_active_users_over_gaps(spark):
    random = np.random.default_rng(4)
    visits = [(f"U{int(u)}", dt.date(2024, 1, 1) + dt.timedelta(days=int(d))) for u, d in zip(random.integers(0, 30, 90), random.integers(0, 90, 90))]
    got = rolling_active_users(spark.createDataFrame(visits + visits[:9], "user_id string, txn_date date")).collect()
    users = lambda day, days: len({u for u, d in visits if 0 <= (day - d).days < days})
    assert {tuple(r)[:4] for r in got} == {(d, users(d, 1), users(d, 7), users(d, 28)) for _, d in visits}


def test_equal_values_get_equal_scores(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(f"U{i}", at, float(min(i, 4)), "completed") for i in range(12)] + [("F", at, 1.0, "failed")]
    silver = spark.createDataFrame(rows, "user_id string, txn_timestamp timestamp, amount_usd double, status string")
    got = {r.user_id: (r.recency_score, r.frequency_score, r.spend_score) for r in card_holder_scores(silver).collect()}
    assert got == {f"U{i}": (1, 1, 1 + 5 * min(i, 4) // 12) for i in range(12)}
    assert card_holder_scores(silver.where("status = 'failed'")).count() == 0


def test_third_charge_follows_the_second(spark):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    rows = [("c", at(0), "pending", "M"), ("b", at(0), "completed", "M"), ("a", at(600), "completed", "M"), ("d", at(1201), "completed", "M"),
            ("e", at(5), "failed", "M"), ("f", at(5), "completed", None), ("g", at(6), "completed", None)]
    silver = spark.createDataFrame(rows, "transaction_id string, txn_timestamp timestamp, status string, merchant_name string").withColumns(
        {"user_id": F.lit("U"), "currency": F.lit("USD"), "amount": F.lit(5.0), "amount_usd": F.lit(5.0)})
    assert {tuple(r)[:3] for r in double_charge_screen(silver).collect()} == {("c", "b", 0), ("a", "c", 600)}
