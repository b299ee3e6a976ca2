"""Gold metrics on hand-made silver rows: ties, failed-only days, empty input."""

import datetime as dt

from pyspark.sql import functions as F

from paylake.operators import audit, metrics
from paylake.schema import SILVER_COLUMNS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def silver(spark, rows):
    """rows: (id, user, merchant, category, amount_usd, status, online, date)."""
    data = []
    for tid, user, merchant, cat, usd, status, online, day in rows:
        ts = dt.datetime.combine(day, dt.time(12))
        data.append((tid, user, merchant, cat, usd, "USD", "credit", "US", online, status, ts, "landing/batch_00/a.csv",
                     ts, day, 12, usd, ts))
    schema = ("transaction_id string, user_id string, merchant_name string, merchant_category string, amount double, "
              "currency string, card_type string, country string, is_online boolean, status string, "
              "_ingest_timestamp timestamp, _source_file string, txn_timestamp timestamp, txn_date date, "
              "txn_hour int, amount_usd double, _silver_timestamp timestamp")
    df = spark.createDataFrame(data, schema)
    assert df.columns == SILVER_COLUMNS
    return df


def test_tied_categories_give_one_kpi_row(spark):
    s = silver(spark, [("a", "u1", "m1", "zeta", 5.0, "completed", True, D1),
                       ("b", "u2", "m2", "alpha", 5.0, "completed", False, D1)])
    kpis = metrics.daily_kpis(s).collect()
    assert len(kpis) == 1 and kpis[0].top_category == "alpha"
    assert sorted(r.top_category for r in metrics.top_category(s, ties="all").collect()) == ["alpha", "zeta"]
    ranks = {r.merchant_category: r.rank for r in metrics.category_rank(s).collect()}
    assert ranks == {"alpha": 1, "zeta": 1}


def test_null_category_wins_only_alone(spark):
    s = silver(spark, [("a", "u1", "m1", None, 5.0, "completed", True, D1),
                       ("b", "u2", "m2", "beta", 5.0, "completed", True, D1),
                       ("c", "u3", "m3", None, 9.0, "completed", True, D2)])
    tops = {r.txn_date: r.top_category for r in metrics.top_category(s).collect()}
    assert tops == {D1: "beta", D2: None}


def test_failed_only_day(spark):
    s = silver(spark, [("a", "u1", "m1", "fuel", 7.0, "failed", None, D1)])
    k = metrics.daily_kpis(s).first()
    assert (k.daily_revenue_usd, k.failed_txn_rate_pct, k.online_share_pct, k.top_category) == (0.0, 100.0, 0.0, "fuel")


def test_merchant_in_two_categories_and_rounding(spark):
    s = silver(spark, [("a", "u1", "m1", "fuel", 0.125, "completed", True, D1),
                       ("b", "u1", "m1", "fuel", 0.0, "pending", False, D1),
                       ("c", "u2", "m1", "food", 1.0, "completed", True, D1)])
    md = {r.merchant_category: r for r in metrics.merchant_daily(s).collect()}
    assert set(md) == {"fuel", "food"}
    assert (md["fuel"].total_amount_usd, md["fuel"].avg_amount_usd, md["fuel"].online_pct, md["fuel"].unique_users) == (
        0.13, 0.06, 50.0, 1)


def test_period_failure_rate_is_mean_of_days(spark):
    rows = [("f", "u0", "m", "c", 1.0, "failed", True, D1)]
    rows += [(f"t{i}", f"u{i}", "m", "c", 1.0, "completed", True, D2) for i in range(9)]
    p = metrics.period_totals(metrics.daily_kpis(silver(spark, rows))).first()
    assert (p.total_transactions, p.avg_failed_rate_pct) == (10, 50.0)


def test_empty_input(spark):
    s = silver(spark, [("a", "u1", "m1", "fuel", 7.0, "failed", True, D1)]).where(F.lit(False))
    kpis = metrics.daily_kpis(s)
    assert kpis.count() == 0
    p = metrics.period_totals(kpis).first()
    assert (p.total_revenue_usd, p.total_transactions, p.avg_failed_rate_pct) == (0.0, 0, None)
    assert metrics.peak_day(kpis).count() == 0
    st = audit.dq_split_stats(s, s).first()
    assert (st.good_count, st.bad_count, st.good_pct, st.bad_pct) == (0, 0, None, None)
    assert audit.layer_reconciliation(s, s, s).first().pass_rate_pct is None
