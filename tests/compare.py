"""Helpers comparing Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["txn_landing", "landing_files", "merchants", "fx_rates", "dq_rules"]
# Run-time stamps differ between engines and runs by design.
RUN_TIME_COLUMNS = {"_ingest_timestamp", "_silver_timestamp", "_gold_updated_at"}


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, float_digits) if float_digits is not None else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    return v


def normalise(cols, rows, skip=RUN_TIME_COLUMNS, float_digits=None):
    keep = [i for i, c in enumerate(cols) if c not in skip]
    return [tuple(_norm(r[i], float_digits) for i in keep) for r in rows]


def assert_same_rows(spark_df, tables_dir, sql, float_digits=None, ordered=False):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), run times aside."""
    d_cols, d_rows = duck_rows(tables_dir, sql)
    s_cols = spark_df.columns
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    a = normalise(s_cols, s_rows, float_digits=float_digits)
    b = normalise(d_cols, d_rows, float_digits=float_digits)
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:5]
    only_duck = list((cb - ca).elements())[:5]
    assert ca == cb, f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
