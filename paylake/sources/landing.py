"""The CSV landing zone: batch folders of headered transaction files.

Files land under ``<root>/.../batch_NN/<file>.csv``.  Next to the data files the
folders hold ``_SUCCESS`` markers, hidden ``.crc`` checksums and header-only
files; only ``.csv`` files are data.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.text import batch_of_path
from paylake.schema import LANDING_SCHEMA, RAW_COLUMNS

# Writer and reader agree on RFC 4180 quoting and keep white space: the landing
# text is dirty on purpose and the cleaning layer, not the codec, must see it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# An unquoted empty field is NULL and a quoted empty field ("") is empty text.
_NULL_SENTINEL = "\u0000"


def landed_bronze(landed: DataFrame, ingest_at: Column | None = None,
                  file_col: str = "landing_file") -> DataFrame:
    """Bronze rows from landed records already held as a table.

    Each record keeps its eleven raw text fields untouched and gains lineage:
    ``_source_file`` (its landing file) and ``_ingest_timestamp`` (one load time
    for the whole run).
    """
    stamp = ingest_at if ingest_at is not None else F.current_timestamp()
    return landed.select(
        *RAW_COLUMNS,
        stamp.cast("timestamp").alias("_ingest_timestamp"),
        F.col(file_col).alias("_source_file"),
    )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI Spark reports for ``path`` (as in ``_metadata.file_path``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().toString().rstrip("/")


def relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """``path`` relative to the folder ``root``; paths outside ``root`` stay as they are.

    Spark spells a local file URI ``file:/x`` while a qualified folder may be
    ``file:///x``; both spellings of the root are recognised.
    """
    qualified = qualified_uri(spark, root) + "/"
    prefixes = {qualified, qualified.replace("file:///", "file:/", 1)}
    out = path
    for prefix in sorted(prefixes):
        out = F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(out)
    return out


def source_file(spark: SparkSession, relative_to: str | None) -> Column:
    """The path of the file a row was read from, as it is written on disk (Spark reports it URI-encoded)."""
    path = F.col("_metadata.file_path")
    if relative_to is not None:
        path = relative_path(spark, path, relative_to)
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_landing(spark: SparkSession, root: str, relative_to: str | None = None,
                 schema: T.StructType = LANDING_SCHEMA, ingest_at: Column | None = None) -> DataFrame:
    """Read every CSV file under ``root`` (any depth) as all-text bronze rows.

    The schema is declared, in the files' column order, and every file header is
    checked against it (``enforceSchema=false``): a file with renamed or
    reordered columns fails the read instead of silently binding fields to the
    wrong names.  Only ``*.csv`` files are read.  ``_source_file`` is the file
    path, relative to ``relative_to`` when given.
    """
    reader = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("mode", "PERMISSIVE")
    )
    df = reader.csv(root)
    # Unquoted empty fields carry no text at all: NULL.
    fields = [F.when(F.col(c) != _NULL_SENTINEL, F.col(c)).alias(c) for c in schema.fieldNames()]
    stamp = ingest_at if ingest_at is not None else F.current_timestamp()
    return df.select(*fields, stamp.cast("timestamp").alias("_ingest_timestamp"), source_file(spark, relative_to).alias("_source_file"))


def _first_lines(batches):
    """Arrow function: each file's path with the column names in its first line, in lower case.  Only the start of a file is read."""
    for batch in batches:
        paths, headers = batch.column("path").to_pylist(), []
        for path in paths:
            filesystem, name = FileSystem.from_uri(quote(path, safe="/:@"))
            with io.TextIOWrapper(filesystem.open_input_file(name), encoding="utf-8-sig", newline="") as lines:
                headers.append([column.strip().lower() for column in next(csv.reader(lines), [])])
        yield pa.record_batch({"path": pa.array(paths, pa.string()), "header": pa.array(headers, pa.list_(pa.string()))})


def read_changing_landing(spark: SparkSession, root: str, relative_to: str | None = None, columns: list[str] = RAW_COLUMNS,
                          ingest_at: Column | None = None) -> DataFrame:
    """Read CSV files whose columns were reordered, renamed in case, dropped or added over time as one set of bronze rows.

    Fields go to the columns that their file's header names, ignoring case.  The result has ``columns``, then every
    other column that any header names, in text order; a column is NULL for files without it.  Files are read together
    with all others of the same header, so there is one scan for each layout and none for each file.  A header that
    names a column twice is an error.  Files without a first line hold no rows.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root).select("path"))
    layouts = defaultdict(list)
    for path, header in files.mapInArrow(_first_lines, "path string, header array<string>").toLocalIterator():
        layouts[tuple(header)].append(path)
    layouts.pop((), None)
    for header, paths in layouts.items():
        if len(set(header)) < len(header):
            raise ValueError(f"{paths[0]} names a column twice: {', '.join(header)}")
    added = sorted({name for header in layouts for name in header} - set(columns))
    stamp = (ingest_at if ingest_at is not None else F.current_timestamp()).cast("timestamp").alias("_ingest_timestamp")

    def read(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", _NULL_SENTINEL).option("emptyValue", "")
                .csv([re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]))  # a path is no pattern
        field = lambda name: F.when(F.col(f"`{name}`") != _NULL_SENTINEL, F.col(f"`{name}`")) if name in header else F.lit(None).cast("string")
        return rows.select(*[field(name).alias(name) for name in (*columns, *added)], stamp, source_file(spark, relative_to).alias("_source_file"))

    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns])).select(
            "*", stamp, F.lit(None).cast("string").alias("_source_file"))
    return reduce(DataFrame.unionAll, [read(header, paths) for header, paths in sorted(layouts.items())])


def write_landing(df: DataFrame, root: str, batch_col: str = "landing_batch",
                  max_records_per_file: int = 0) -> None:
    """Write records as headered CSV, one folder per batch value.

    One distributed job writes all batches; dynamic partition overwrite replaces
    the batches present in ``df`` and keeps the others.  A small batch is one
    file; adaptive execution splits a large one over several writer tasks.
    ``max_records_per_file`` caps file size.  NULL is written as an empty field
    and empty text as ``""``.
    """
    (
        df.select(*RAW_COLUMNS, batch_col).hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .partitionBy(batch_col)
        .csv(root)
    )


def list_landing(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """List every file under ``root`` as (path, landing_batch, file_name, length, modified_at).

    The same shape as a stored landing listing, so the inventory and audit
    reports run on a live landing zone too.  Spark's ``binaryFile`` source
    lists in parallel and, with only path, length and modification time
    selected, never reads file contents.  Hidden files (``.crc`` checksums,
    names starting with ``_`` or ``.``) are skipped by the file source itself.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    path = relative_path(spark, F.col("path"), relative_to) if relative_to is not None else F.col("path")
    return files.select(
        path.alias("path"), batch_of_path(path).alias("landing_batch"),
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
