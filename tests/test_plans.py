"""Physical plans: no Python evaluation, pruned scans, map-side dedup, top-k and window limits."""

from paylake.jobs import gold, reports, silver


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_is_jvm_only_with_partial_dedup(spark, sf001):
    plan = _plan(silver.silver_transactions(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_max" in plan


def test_profile_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.value_domain_profile(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    for col in ("card_type", "country", "currency", "is_online", "status", "merchant_category"):
        assert col in scan
    for col in ("amount", "merchant_name", "timestamp", "transaction_id", "user_id"):
        assert f"{col}#" not in scan


def test_top_merchants_is_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(gold.top_merchants(spark, sf001))


def test_top_category_limits_window_groups(spark, sf001):
    df = gold.top_category(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_landing_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from paylake.plans.inputs import Inputs

    df = Inputs(spark, sf001).landed_scan.where(F.col("landing_batch") == "batch_03").select("amount")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(landing_batch), EqualTo(landing_batch,batch_03)]" in plan
