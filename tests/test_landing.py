"""CSV landing zone: byte-exact round trips, non-data files and header checks."""

import os

import pytest
from pyspark.sql import functions as F

from paylake.schema import RAW_COLUMNS
from paylake.sources.landing import read_changing_landing, read_landing, write_landing

# Made-up landing records with deliberately dirty text.
DIRTY = [
    (" 12.50 ", "credit", " us", "USD", "True", "fuel", "Café \"Corner\", Ltd\t", " Completed ",
     "2024-01-01 00:00:01", "T1", "U1", "batch_00"),
    ("", None, "GB", None, "", "retail", "  Shop  ", "failed", "not-a-time", None, "U2", "batch_00"),
    ("1,204.50", "debit", "CA", "eur", "maybe", None, "Étoile", "pending", "01/01/2024 00:00:00", "T3", None,
     "batch_01"),
]


def test_write_read_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(DIRTY, ", ".join(f"`{c}` string" for c in RAW_COLUMNS + ["landing_batch"]))
    root = scratch + "/landing"
    write_landing(df, root)
    back = read_landing(spark, root)
    from paylake.functions.text import batch_of_path

    got = sorted(tuple(r) for r in back.select(*RAW_COLUMNS, batch_of_path("_source_file")).collect())
    assert got == sorted(DIRTY, key=lambda t: tuple("" if v is None else v for v in t)) or sorted(
        got, key=str) == sorted(DIRTY, key=str)


def test_small_batches_are_one_file_and_large_ones_several(spark, scratch):
    text = [F.sha2(F.concat(F.col("id").cast("string"), F.lit(c)), 256).alias(c) for c in RAW_COLUMNS]
    rows = spark.range(0, 8000, numPartitions=8).select(*text, F.when(F.col("id") < 10, "small").otherwise("large").alias("landing_batch"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256KB")
    try:
        write_landing(rows, scratch + "/landing")
    finally:
        spark.conf.set(size, before)
    files = {b: len([f for f in os.listdir(f"{scratch}/landing/landing_batch={b}") if f.endswith(".csv")]) for b in ("small", "large")}
    assert files["small"] == 1 < files["large"]
    assert read_landing(spark, scratch + "/landing").count() == 8000


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_only_csv_data_files_are_read(spark, scratch):
    header = ",".join(RAW_COLUMNS) + "\n"
    line = "1.00,credit,US,USD,True,fuel,Shop,completed,2024-01-01 00:00:00,T1,U1\n"
    _write(f"{scratch}/landing/batch_00/part-1.csv", header + line + line)
    _write(f"{scratch}/landing/batch_00/part-2.csv", header)
    _write(f"{scratch}/landing/batch_00/_SUCCESS", "")
    _write(f"{scratch}/landing/batch_00/notes.txt", header + line)
    _write(f"{scratch}/landing/batch_01/deep/part-3.csv", header + line)
    rows = read_landing(spark, f"{scratch}/landing", relative_to=scratch).collect()
    assert sorted(r._source_file for r in rows) == ["landing/batch_00/part-1.csv"] * 2 + [
        "landing/batch_01/deep/part-3.csv"]
    assert len({r._ingest_timestamp for r in rows}) == 1


def test_reordered_header_is_rejected(spark, scratch):
    cols = RAW_COLUMNS[1:] + RAW_COLUMNS[:1]
    _write(f"{scratch}/landing/batch_00/bad.csv",
           ",".join(cols) + "\ncredit,US,USD,True,fuel,Shop,completed,2024-01-01 00:00:00,T1,U1,1.00\n")
    with pytest.raises(Exception):
        read_landing(spark, f"{scratch}/landing").collect()


def test_listing_a_live_landing_zone(spark, scratch):
    from paylake.operators.audit import landing_inventory
    from paylake.sources.landing import list_landing

    header = ",".join(RAW_COLUMNS) + "\n"
    _write(f"{scratch}/landing/batch_00/part-1.csv", header + "1,credit,US,USD,True,f,S,completed,x,T1,U1\n")
    _write(f"{scratch}/landing/batch_00/part-2.csv", header)
    _write(f"{scratch}/landing/batch_01/part-3.csv", header)
    _write(f"{scratch}/landing/batch_01/readme.txt", "notes")
    listing = list_landing(spark, f"{scratch}/landing", relative_to=scratch)
    assert listing.columns == ["path", "landing_batch", "file_name", "length", "modified_at"]
    paths = sorted(r.path for r in listing.collect())
    assert paths == ["landing/batch_00/part-1.csv", "landing/batch_00/part-2.csv", "landing/batch_01/part-3.csv",
                     "landing/batch_01/readme.txt"]
    inv = {r.landing_batch: (r.csv_files, r.csv_bytes) for r in landing_inventory(listing).collect()}
    assert inv["batch_00"][0] == 2 and inv["batch_01"] == (1, len(header))


def test_columns_that_change_over_time(spark, scratch):
    files = {"batch_00/a.csv": 'id,amount\n1," 2,5 "\n2,\n', "batch_01/b [1] +é.csv": "AMOUNT,Id\n7,3\n", "batch_01/c.csv": 'id,Channel\n4,""\n',
             "batch_02/header only.csv": "id,note\n", "batch_02/empty.csv": "", "batch_02/d.txt": "id\n9\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    rows = read_changing_landing(spark, scratch, relative_to=scratch, columns=["amount", "id"])
    assert rows.columns == ["amount", "id", "channel", "note", "_ingest_timestamp", "_source_file"]
    assert sorted(tuple(r) for r in rows.drop("_ingest_timestamp").fillna("-").collect()) == [
        (" 2,5 ", "1", "-", "-", "batch_00/a.csv"), ("-", "2", "-", "-", "batch_00/a.csv"), ("-", "4", "", "-", "batch_01/c.csv"),
        ("7", "3", "-", "-", "batch_01/b [1] +é.csv")]


def test_a_column_named_twice_is_refused(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as out:
        out.write("id,ID\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        read_changing_landing(spark, scratch)
