"""Lakehouse tables: atomic replace, history, drops, appends and partition replacement."""

import datetime as dt

from pyspark.sql import functions as F

from paylake.sources.catalog import Lakehouse


def _lake(spark, scratch, name="lh_test"):
    lake = Lakehouse(spark, f"{name}_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    lake.ensure_namespace()
    return lake


def test_replace_rows_and_schema_and_history(spark, scratch):
    lake = _lake(spark, scratch)
    lake.write(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), "t")
    lake.write(spark.createDataFrame([(3.5,)], "x double"), "t")
    back = lake.read("t")
    assert back.columns == ["x"] and [r.x for r in back.collect()] == [3.5]
    hist = lake.history("t").collect()
    assert [(h.version, h.operation, h.num_output_rows) for h in hist] == [(1, "overwrite", 1), (0, "overwrite", 2)]


def test_drop_keeps_history_and_missing_drop_is_fine(spark, scratch):
    lake = _lake(spark, scratch, "lh_drop")
    lake.drop("missing")
    lake.write(spark.range(3), "t")
    lake.drop("t")
    assert not lake.exists("t")
    lake.write(spark.range(5), "t")
    assert lake.read("t").count() == 5
    assert [h.version for h in lake.history("t").collect()] == [1, 0]


def test_failed_write_keeps_previous_rows(spark, scratch):
    lake = _lake(spark, scratch, "lh_fail")
    lake.write(spark.range(4), "t")
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).select(
        F.assert_true(F.lit(False)).alias("boom"))
    try:
        lake.write(bad, "t")
    except Exception:
        pass
    assert lake.read("t").count() == 4


def test_append_batch_is_idempotent(spark, scratch):
    lake = _lake(spark, scratch, "lh_append")
    lake.append_batch(spark.range(3), "t", "s:0")
    lake.append_batch(spark.range(3), "t", "s:0")
    lake.append_batch(spark.range(2), "t", "s:1")
    assert lake.read("t").count() == 5
    assert lake.applied("t", "s:1") and not lake.applied("t", "s:2")


def test_replace_partitions_touches_only_given_dates(spark, scratch):
    lake = _lake(spark, scratch, "lh_parts")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    lake.write(spark.createDataFrame([(d1, 1), (d2, 2)], "txn_date date, v int"), "g", partition_by=["txn_date"])
    lake.replace_partitions(spark.createDataFrame([(d2, 20)], "txn_date date, v int"), "g", ["txn_date"])
    assert sorted((r.txn_date, r.v) for r in lake.read("g").collect()) == [(d1, 1), (d2, 20)]
    assert lake.read("g").columns == ["txn_date", "v"]


def test_one_pass_fills_several_tables(spark, scratch):
    """Rows are computed once for all tables, and a table that gets none can still be read."""
    lake = Lakehouse(spark, f"split_{abs(hash(scratch)) % 10**8}", scratch + "/lake")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def even(n):
        computed.add(1)
        return n % 2 == 0

    rows = spark.range(10).select("id", F.expr("date_add(DATE'2024-01-01', CAST(id % 3 AS INT))").alias("day"), even("id").alias("even"))
    for part, counts in (rows, (5, 5, 0)), (rows.where("id % 2 = 0"), (5, 0, 0)):
        tables = {"evens": (F.col("even"), ["id", "day"]), "odds": (~F.col("even"), ["day", "id", "even"]), "none": (F.lit(False), ["id", "day"])}
        assert lake.write_split(part, tables, ["day"]) == dict(zip(tables, counts))
        assert [lake.read(name).count() for name in tables] == [lake.row_count(name) for name in tables] == list(counts)
        assert [lake.read(name).columns for name in tables] == [columns for _, columns in tables.values()]
        assert dict(lake.read("odds").dtypes)["day"] == "date"
    assert computed.value == 15
    assert sorted(r.id for r in lake.read("evens").collect()) == [0, 2, 4, 6, 8]
