"""The full refresh run again and with a failing layer, and an audit of tables that another process stored."""

import os
import subprocess
import sys

import pytest

from paylake.operators import metrics
from paylake.operators.quality import DEFAULT_RULES
from paylake.plans import refresh
from paylake.operators.audit import stored_gold_audit
from paylake.schema import DAILY_KPI_TABLE, LAYER_TABLES, MERCHANT_DAILY_TABLE, SILVER_TABLE
from paylake.sources.catalog import Lakehouse
from tests.test_streaming import RATES, line, put

REFRESH = """
import sys
from paylake.session import build_session
from paylake.operators.quality import DEFAULT_RULES
from paylake.plans.refresh import run_full_refresh
from paylake.sources.catalog import Lakehouse
from tests.test_streaming import RATES
root = sys.argv[1]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.sql.warehouse.dir": root + "/warehouse"})
run_full_refresh(spark, Lakehouse(spark, "refresh_test", root + "/lake"), root + "/landing", RATES, DEFAULT_RULES, relative_to=root)
"""


def test_refresh_runs_again_and_stops_at_a_failing_layer(spark, scratch, monkeypatch):
    put(scratch, "landing/batch_00/a.csv", [line("T1"), line("T2", amount="5.50", merchant="Café"), line("T3", status="failed"), line("T4", amount="x")])
    put(scratch, "landing/batch_01/b.csv", [line("T1"), line("T5", ts="2024-01-02 09:00:00", amount="40")])
    lake = Lakehouse(spark, f"refresh_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    run = lambda: refresh.run_full_refresh(spark, lake, scratch + "/landing", RATES, DEFAULT_RULES, relative_to=scratch).collect()
    first = run()
    s = first[0]
    assert (s.bronze_rows, s.silver_rows, s.quarantine_rows, s.pass_rate_pct) == (6, 4, 1, 66.7)
    assert (s.total_revenue_usd, s.total_transactions, str(s.peak_date), s.peak_revenue_usd) == (55.5, 4, "2024-01-02", 40.0)
    assert (s.merchant_daily_rows, s.daily_kpi_rows, s.top5_merchants) == (3, 2, ["Shop", "Café"])
    assert run() == first
    assert {t: [h.version for h in lake.history(t).collect()] for t in LAYER_TABLES} == {t: [1, 0] for t in LAYER_TABLES}

    kpis = lake.read(DAILY_KPI_TABLE).drop("_gold_updated_at").collect()
    put(scratch, "landing/batch_02/c.csv", [line("T6", ts="2024-01-03 09:00:00")])

    def fail(*_):
        raise ValueError("no gold today")

    monkeypatch.setattr(metrics, "daily_kpis", fail)
    with pytest.raises(ValueError, match="no gold today"):
        run()
    assert lake.read(DAILY_KPI_TABLE).drop("_gold_updated_at").collect() == kpis
    assert lake.read(SILVER_TABLE).count() == 5
    found = {str(r.txn_date): r.consistent for r in stored_gold_audit(*(lake.read(t) for t in (SILVER_TABLE, MERCHANT_DAILY_TABLE, DAILY_KPI_TABLE))).collect()}
    assert found == {"2024-01-01": True, "2024-01-02": True, "2024-01-03": False}


def test_audit_of_tables_from_another_process(spark, scratch):
    put(scratch, "landing/batch_00/a.csv", [line("T1"), line("T2", ts="2024-01-02 09:00:00", amount="0.125"), line("T3", status="pending")])
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", REFRESH, scratch], check=True, cwd=repo, env=os.environ | {"PYTHONPATH": repo})
    lake = Lakehouse(spark, "refresh_test", scratch + "/lake")
    rows = lambda: sorted(tuple(map(str, r)) for r in stored_gold_audit(*(lake.read(t) for t in (SILVER_TABLE, MERCHANT_DAILY_TABLE, DAILY_KPI_TABLE))).collect())
    assert rows() == [("2024-01-01", "2", "2", "2", "10.0", "10.0", "True"), ("2024-01-02", "1", "1", "1", "0.13", "0.13", "True")]
    # The second day is deliberately lost from one table.
    lake.write(lake.read(MERCHANT_DAILY_TABLE).where("txn_date < '2024-01-02'"), MERCHANT_DAILY_TABLE)
    assert rows()[1] == ("2024-01-02", "1", "0", "1", "0.13", "0.13", "False")
