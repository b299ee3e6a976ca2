"""Approximate counts and percentiles within their bounds; seeded faults independent of layout."""

import math

from pyspark.sql import functions as F

from paylake.operators import faults, sketches


def test_approx_distinct_bounds(spark):
    # Group g has g * 37 distinct users (0 to about 7,000), repeated twice.
    rows = spark.range(0, 200000).select(
        (F.col("id") % 200).alias("g"), (F.floor(F.col("id") / 200) % (F.col("id") % 200 * 37 + 1)).cast("string").alias("u"))
    exact = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("u").alias("n")).collect()}
    est = {r.g: r.n for r in sketches.approx_distinct(rows, ["g"], "u", "n").collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        if n <= 100:
            assert est[g] == n
        assert abs(est[g] - n) <= 0.05 * n


def test_approx_percentile_rank_error(spark):
    rows = spark.range(0, 50000).select(F.lit("m").alias("merchant_name"), (F.col("id") * 7 % 50000 / 100.0).alias(
        "amount_usd"))
    r = sketches.approx_amount_percentiles(rows).first()
    values = sorted(x.amount_usd for x in rows.collect())
    n = len(values)
    for p, got in ((0.5, r.p50_usd_approx), (0.95, r.p95_usd_approx)):
        pos = values.index(got) + 1
        assert abs(pos - math.ceil(p * n)) <= math.ceil(0.01 * n)
    assert r.txn_count == n


def test_faults_are_seeded_and_layout_independent(spark):
    base = spark.range(0, 200000).select(F.col("id"), F.lit(10.0).alias("amount"))
    a = faults.inject_faults(base.repartition(3), [F.col("id")], seed=7)
    b = faults.inject_faults(base.repartition(11), [F.col("id")], seed=7)
    fa = {r.id: r.fault for r in a.collect()}
    fb = {r.id: r.fault for r in b.collect()}
    assert fa == fb
    n = len(fa)
    neg = sum(v == "negated" for v in fa.values()) / n
    spk = sum(v == "spiked" for v in fa.values()) / n
    assert abs(neg + spk - 0.03) <= 0.002 and abs(neg - 0.015) <= 0.0015 and abs(spk - 0.015) <= 0.0015
    sample = {r.fault: r.faulted_amount for r in a.collect()}
    assert sample["negated"] == -10.0 and sample["spiked"] == 500.0 and sample["none"] == 10.0
