"""Deduplication precedence and the accepted/quarantined split."""

from pyspark.sql import functions as F

from paylake.operators.cleaning import Rates, clean_transactions
from paylake.operators.quality import DEFAULT_RULES, apply_rules, deduplicate
from paylake.plans.layers import silver_frames, survivors
from tests.rows import BASE, bronze

RATES = Rates.of({"EUR": "1.08"})


def _split(spark, *rows):
    f = silver_frames(bronze(spark, *rows), RATES, DEFAULT_RULES)
    return f.silver.collect(), f.quarantine.collect()


def test_null_ids_are_all_quarantined(spark):
    silver, quarantine = _split(spark, {"transaction_id": None}, {"transaction_id": None})
    assert silver == [] and len(quarantine) == 2
    assert all(q._quarantine_reason == "dq_no_null_txn_id" for q in quarantine)


def test_valid_copy_beats_invalid_copy(spark):
    silver, quarantine = _split(
        spark, {"transaction_id": "X", "amount": "-1", "_source_file": "landing/batch_09/z.csv"},
        {"transaction_id": "X", "_source_file": "landing/batch_01/a.csv"})
    assert [r.amount for r in silver] == [10.0] and quarantine == []


def test_later_file_wins_among_valid_copies(spark):
    silver, _ = _split(spark, {"transaction_id": "X", "status": "pending", "_source_file": "landing/batch_01/a.csv"},
                       {"transaction_id": "X", "status": "completed", "_source_file": "landing/batch_05/b.csv"})
    assert [(r.status, r._source_file) for r in silver] == [("completed", "landing/batch_05/b.csv")]


def test_exact_copies_collapse_and_ids_compare_exactly(spark):
    silver, _ = _split(spark, {"transaction_id": "X"}, {"transaction_id": "X"}, {"transaction_id": "x"},
                       {"transaction_id": " X"})
    assert sorted(r.transaction_id for r in silver) == [" X", "X", "x"]


def test_failing_only_copies_keep_one_quarantined(spark):
    silver, quarantine = _split(spark, {"transaction_id": "X", "status": "refunded"},
                                {"transaction_id": "X", "status": "chargeback", "_source_file": "landing/batch_02/c.csv"})
    assert silver == [] and [q.status for q in quarantine] == ["chargeback"]


def test_layers_add_up(spark, sf001):
    from paylake.plans.inputs import validated

    _, bronze_rows, f = validated(spark, sf001)
    b, s, q = bronze_rows.count(), f.silver.count(), f.quarantine.count()
    dups = f.survivors.count()
    assert s + q == dups <= b
    assert f.silver.select("transaction_id").distinct().count() == s
    assert f.quarantine.where("_quarantine_reason = ''").count() == 0


def test_hot_id_is_reduced_before_the_shuffle(spark):
    """A third of all rows share one transaction id; one survivor comes out, chosen by precedence."""
    n = 60000
    fixed = [F.lit(v).alias(c) for c, v in BASE.items() if c not in ("transaction_id", "_source_file", "amount")]
    # Hot copies spread over batch folders 00-27; the copy with id 27 (batch_27) fails a rule.
    rows = (spark.range(n).select("id", *fixed)
            .withColumn("transaction_id", F.when(F.col("id") % 3 == 0, F.lit("HOT"))
                        .otherwise(F.concat(F.lit("T"), F.col("id").cast("string"))))
            .withColumn("amount", F.when(F.col("id") == 27, F.lit("-1.00")).otherwise(F.lit("10.00")))
            .withColumn("_source_file", F.format_string("landing/batch_%02d/f.csv", (F.col("id") % 30).cast("int")))
            .drop("id").select(*BASE).repartition(6))
    out = deduplicate(apply_rules(clean_transactions(rows, RATES), DEFAULT_RULES))
    hot = out.where(F.col("transaction_id") == "HOT").collect()
    assert len(hot) == 1 and hot[0]._source_file == "landing/batch_27/f.csv" and hot[0]._dq_passed
    assert out.count() == n - n // 3 + 1
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_columns_that_follow_from_others_are_not_shuffled(spark):
    setting = "spark.sql.debug.maxToStringFields"
    spark.conf.set(setting, 200)
    try:
        plan = silver_frames(bronze(spark, {}), RATES, DEFAULT_RULES).survivors._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(setting)
    copies = next(step for step in plan.splitlines() if "Aggregate" in step)
    assert "merchant_name" in copies
    assert not [c for c in ("txn_date", "amount_usd", "_silver_timestamp", "dq_valid_amount") if c in copies]


def test_only_copies_of_repeated_ids_are_compared(spark):
    """Records whose id came once, or that have none, reach the result without a shuffle; the result stays the same."""
    rows = bronze(spark, {"transaction_id": "X", "status": "pending"}, {"transaction_id": "X", "_source_file": "landing/batch_01/b.csv"},
                  {"transaction_id": "Y", "amount": "-1"}, {"transaction_id": "Y"}, {"transaction_id": None}, {"transaction_id": None}, {}, {})
    at = F.lit("2024-01-03").cast("timestamp")
    listed, shuffled, too_many = (survivors(rows, RATES, DEFAULT_RULES, at, listed=n) for n in (5, 0, 1))
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate") and plan.count("Aggregate") == 1
    expected = sorted(map(str, shuffled.collect()))
    assert len(expected) == 6
    assert sorted(map(str, listed.collect())) == sorted(map(str, too_many.collect())) == expected
