import datetime as dt

from pyspark.sql import functions as F

from paylake.functions.parsing import parse_amount, parse_event_time, parse_flag, utc_date, utc_hour
from paylake.functions.text import batch_of_path, strip_spaces, strip_whitespace


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amount_accepts_plain_decimals_only(spark):
    texts = ["12.50", " 7.25 ", "\t3.5", "-5", "+4.5", "0.004", "1,204.50", "NaN", "n/a", "", None, "1e3", ".5", "12."]
    got = _one(spark, texts, lambda c: parse_amount(c).cast("double"))
    assert got == [12.5, 7.25, 3.5, -5.0, 4.5, 0.004, None, None, None, None, None, None, None, None]


def test_flag_texts(spark):
    texts = ["True", "false", " YES ", "n", "1", "0", "t", "F", "maybe", "", None, "2"]
    assert _one(spark, texts, parse_flag) == [True, False, True, False, True, False, True, False, None, None, None,
                                              None]


def test_event_time_exact_layout_only(spark):
    texts = ["2024-01-01 12:00:00", "2024-02-30 00:00:00", "2024-01-01T12:00:00", "2024-01-01 12:00:00.5",
             "01/01/2024 12:00:00", "2024-01-01 24:00:00", " 2024-01-01 12:00:00", "2024-01-01 12:00:00 junk",
             "not-a-time", None]
    got = _one(spark, texts, parse_event_time)
    assert got[0] is not None and all(v is None for v in got[1:])


def test_time_parts_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2024-01-01 23:30:00",), ("1969-12-31 00:15:00",)], "t string")
        rows = df.select(utc_date(parse_event_time("t")).alias("d"), utc_hour(parse_event_time("t")).alias("h")).collect()
        assert [(r.d, r.h) for r in rows] == [(dt.date(2024, 1, 1), 23), (dt.date(1969, 12, 31), 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_helpers(spark):
    assert _one(spark, ["  a b  ", "\ta\t", " x\t"], strip_spaces) == ["a b", "\ta\t", "x\t"]
    assert _one(spark, ["  a ", " b\t", "c"], strip_whitespace) == ["a", "b", "c"]
    assert _one(spark, ["landing/batch_07/x.csv", "root/landing_batch=batch_03/p.csv", "x.csv"], batch_of_path) == [
        "batch_07", "batch_03", None]
