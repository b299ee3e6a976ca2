"""Builders for small hand-made bronze rows."""

from __future__ import annotations

import datetime as dt

from paylake.schema import BRONZE_COLUMNS

BASE = {
    "amount": "10.00", "card_type": "credit", "country": "US", "currency": "USD", "is_online": "True",
    "merchant_category": "fuel", "merchant_name": "Shop A", "status": "completed",
    "timestamp": "2024-01-01 12:00:00", "transaction_id": "T1", "user_id": "U1",
    "_ingest_timestamp": dt.datetime(2024, 1, 2), "_source_file": "landing/batch_00/a.csv",
}


def bronze(spark, *changes):
    """Bronze frame of one valid base row per ``changes`` dict, each overriding some fields."""
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE)
        r["transaction_id"] = f"T{i}"
        r.update(ch)
        rows.append(tuple(r[c] for c in BRONZE_COLUMNS))
    schema = ", ".join(f"`{c}` {'timestamp' if c == '_ingest_timestamp' else 'string'}" for c in BRONZE_COLUMNS)
    return spark.createDataFrame(rows, schema)
