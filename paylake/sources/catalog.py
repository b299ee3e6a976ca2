"""Lakehouse tables: atomic replace, appends, partition replace and a write log.

Each table is a catalog view over a Parquet folder under the lakehouse root.  A
full replace writes a *new* folder and then repoints the view in one catalog
call, so a failed write leaves the previous contents readable and the table is
never dropped first.  Every write appends one entry (version, time, operation,
rows after the write) to the table's folder under ``_write_log`` (one small JSON file per write), which survives
drops, gives the table its history, and lets a later process find it again.

Old version folders are kept for readers that are still scanning them;
reclaiming them is a retention decision left to the operator.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("num_output_rows", T.LongType(), False),
    T.StructField("location", T.StringType(), False),
    T.StructField("partition_by", T.StringType(), True),
    T.StructField("source_batch", T.StringType(), True),
    T.StructField("row_schema", T.StringType(), True),
])


# Ids are most of a record's bytes, and snappy, Spark's default, cannot compress them.
CODEC = "zstd"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows grouped by the partition columns before a partitioned write.

    The REBALANCE hint lets adaptive execution size the write tasks: small
    partitions are packed together (few files, no per-task sort over many
    partitions) and a very large partition is split over several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Lakehouse:
    """Named tables of one catalog namespace, stored under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        # Each table's last log entry, as read or written by this instance.
        self._last: dict[str, dict] = {}

    # -- namespace -----------------------------------------------------------------
    def ensure_namespace(self) -> None:
        """Create the namespace if it is missing; an existing one is fine."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}")

    def qualified(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        """Whether the table can be read; one that an earlier process wrote is put back into the catalog."""
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return True
        latest = self._latest(table)
        if latest is None or latest["operation"] == "drop":
            return False
        self._point(table, latest["location"], T.StructType.fromJson(json.loads(latest["row_schema"])))
        return True

    def drop(self, table: str) -> None:
        """Remove the table from the catalog; a missing table is fine.

        The data folders and the write log stay, so the history survives.
        """
        if not self.exists(table):
            return
        kind = self.spark.catalog.getTable(f"{self.database}.{table}").tableType
        verb = "VIEW" if kind in ("VIEW", "TEMPORARY") else "TABLE"
        self.spark.sql(f"DROP {verb} IF EXISTS {self.qualified(table)}")
        latest = self._latest(table)
        if latest is not None:
            self._append_log(table, latest["version"], "drop", 0, latest["location"], None)

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        return self.spark.table(self.qualified(table))

    # -- write log -----------------------------------------------------------------
    def _file(self, path: str):
        """A path and its file system, for small files that need no Spark job."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def has_file(self, path: str) -> bool:
        files, target = self._file(path)
        return bool(files.exists(target))

    def write_file(self, path: str, text: str) -> None:
        files, target = self._file(path)
        out = files.create(target, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _log_folder(self, table: str) -> str:
        return f"{self.root}/_write_log/{table}"

    def _latest(self, table: str) -> dict | None:
        """The table's last log entry.  File names sort by version and time, so only the last file is read."""
        if table not in self._last:
            files, folder = self._file(self._log_folder(table))
            names = [f.getPath().toString() for f in files.listStatus(folder)] if files.exists(folder) else []
            if not names:
                return None
            content = files.open(self._file(max(names))[1])
            try:
                self._last[table] = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8"))
            finally:
                content.close()
        return self._last[table]

    def version(self, table: str) -> int:
        """The number of the table's last write, counted from 0; -1 before the first one."""
        latest = self._latest(table)
        return -1 if latest is None else latest["version"]

    def row_count(self, table: str) -> int:
        """The table's rows after its last write."""
        latest = self._latest(table)
        return 0 if latest is None else latest["num_output_rows"]

    def partitioning(self, table: str) -> list[str] | None:
        """The columns that the table is partitioned by; None if it does not exist."""
        latest = self._latest(table)
        if latest is None or latest["operation"] == "drop":
            return None
        return latest["partition_by"].split(",") if latest["partition_by"] else []

    @staticmethod
    def _batch_tag(source_batch: str | None) -> str:
        return hashlib.sha256(source_batch.encode("utf-8")).hexdigest()[:24] if source_batch else "none"

    def _append_log(self, table: str, version: int, operation: str, rows: int,
                    location: str, partition_by: list[str] | None, source_batch: str | None = None,
                    schema: T.StructType | None = None) -> None:
        """Log a write; without ``schema`` the table keeps the one it has."""
        row_schema = schema.json() if schema is not None else self._latest(table)["row_schema"]
        now = dt.datetime.now(dt.timezone.utc)
        record = dict(zip(LOG_SCHEMA.fieldNames(), (
            table, version, now.strftime("%Y-%m-%d %H:%M:%S.%f"), operation, rows, location,
            ",".join(partition_by) if partition_by else None, source_batch, row_schema)))
        name = f"{version:012d}-{now:%Y%m%d%H%M%S%f}-{self._batch_tag(source_batch)}.json"
        self.write_file(f"{self._log_folder(table)}/{name}", json.dumps(record) + "\n")
        self._last[table] = record

    def applied(self, table: str, source_batch: str) -> bool:
        """Whether a write tagged ``source_batch`` was already logged for ``table``.

        Incremental writers tag each write with their micro-batch, so a batch
        replayed after a restart is not applied twice.
        """
        files, pattern = self._file(f"{self._log_folder(table)}/*-{self._batch_tag(source_batch)}.json")
        return bool(files.globStatus(pattern))

    def history(self, table: str, n: int = 5) -> DataFrame:
        """The latest ``n`` writes of ``table``, newest first."""
        if self._latest(table) is None:
            log = self.spark.createDataFrame([], LOG_SCHEMA)
        else:
            log = self.spark.read.schema(LOG_SCHEMA).option("timestampFormat", LOG_TIME_FORMAT).json(self._log_folder(table))
        return (log.where(F.col("operation") != "drop")
                .select("table_name", "version", "written_at", "operation", "num_output_rows")
                .orderBy(F.col("version").desc()).limit(n))

    # -- writes --------------------------------------------------------------------
    def _point(self, table: str, location: str, schema: T.StructType) -> None:
        cols = ", ".join(f"CAST({_quote(f.name)} AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
                         for f in schema.fields)
        self.ensure_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS "
                       f"SELECT {cols} FROM parquet.`{location}`")

    def _count(self, location: str) -> int:
        # Parquet row counts come from file footers, not a data scan.
        return self.spark.read.parquet(location).count()

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
              operation: str = "overwrite", sort_within: list[str] | None = None,
              source_batch: str | None = None) -> int:
        """Replace the table's rows and schema with ``df``; returns the row count.

        The rows go to a new folder and the view is repointed afterwards, so the
        old contents stay readable until the new ones are complete.
        """
        latest = self._latest(table)
        version = 0 if latest is None else latest["version"] + 1
        location = f"{self.root}/{table}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        out = _rebalanced(df, partition_by)
        out = out.sortWithinPartitions(*sort_within) if sort_within else out
        written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        rows = int(written.get["rows"])
        if partition_by and not rows:
            self._leave_columns(df, location, partition_by)
        self._point(table, location, df.schema)
        self._append_log(table, version, operation, rows, location, partition_by, source_batch, df.schema)
        return rows

    @staticmethod
    def _leave_columns(df: DataFrame, location: str, partition_by: list[str]) -> None:
        """Where no partition was written, nothing holds the columns: leave an empty file that does."""
        default = "/".join(f"{c}={_HIVE_NULL}" for c in partition_by)
        df.limit(0).drop(*partition_by).write.parquet(f"{location}/{default}")

    def write_split(self, df: DataFrame, tables: dict[str, tuple[Column, list[str]]], partition_by: list[str]) -> dict[str, int]:
        """Replace several tables, each by the rows of ``df`` where its condition holds; returns their row counts.

        Every row must meet exactly one condition.  Each table shows the columns listed for it.  All rows are written in
        one pass, so ``df`` is neither computed again nor kept in memory for the next table, and no table changes before
        all are written.
        """
        location, written = f"{self.root}/split/{uuid.uuid4().hex[:12]}", Observation(f"rows_{uuid.uuid4().hex[:8]}")
        table_of = F.coalesce(*[F.when(condition, F.lit(table)) for table, (condition, _) in tables.items()])
        counts = [F.count_if(F.col("stored_in") == table).alias(table) for table in tables]
        (_rebalanced(df.withColumn("stored_in", table_of), ["stored_in", *partition_by]).observe(written, *counts)
         .write.mode("errorifexists").option("compression", CODEC).partitionBy("stored_in", *partition_by).parquet(location))
        rows = {table: int(n) for table, n in written.get.items()}
        for table, (_, columns) in tables.items():
            own, shown = f"{location}/stored_in={table}", df.select(*columns)
            if not rows[table]:
                self._leave_columns(shown, own, partition_by)
            self._point(table, own, shown.schema)
            self._append_log(table, self.version(table) + 1, "overwrite", rows[table], own, partition_by, schema=shown.schema)
        return rows

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows to the table's current folder (creating the table if missing)."""
        latest = self._latest(table)
        if latest is None or not self.exists(table):
            return self.write(df, table, operation="append")
        location = latest["location"]
        partition_by = latest["partition_by"].split(",") if latest["partition_by"] else None
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        rows = self._count(location)
        self._append_log(table, latest["version"] + 1, "append", rows, location, partition_by)
        return rows

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str],
                           source_batch: str | None = None, emptied: Sequence[Row] = (), added: int | None = None,
                           grouped: bool = False) -> int:
        """Rewrite only the partitions present in ``df`` and clear those listed in ``emptied``; others stay untouched.

        ``added`` says how many rows the table gains, if that is known; without it all files' row counts are read.
        ``grouped`` says that each file behind ``df`` holds few partitions, so its rows need no shuffle to be brought together.

        The table must have been written partitioned by ``partition_by``.  Old partitions are removed before the new
        ones take their place, so a stop in between leaves some missing: keep ``df`` in storage until the write is
        logged, and write it again after a stop.
        """
        latest = self._latest(table)
        if latest is None or not self.exists(table):
            return self.write(df, table, partition_by=partition_by, operation="merge", source_batch=source_batch)
        location = latest["location"]
        ((df if grouped else _rebalanced(df, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", CODEC).partitionBy(*partition_by).parquet(location))
        for row in emptied:
            # An empty file takes the place of the partition's rows.
            folder = "/".join(f"{c}={_HIVE_NULL if row[c] is None else row[c]}" for c in partition_by)
            df.limit(0).drop(*partition_by).write.mode("overwrite").parquet(f"{location}/{folder}")
        rows = self._count(location) if added is None else latest["num_output_rows"] + added
        self._append_log(table, latest["version"] + 1, "merge", rows, location, partition_by, source_batch)
        return rows

    def append_batch(self, df: DataFrame, table: str, source_batch: str) -> int:
        """Append one micro-batch idempotently.

        The rows go to their own sub-folder named after the batch, written in
        overwrite mode: a batch replayed after a failure rewrites the same
        folder instead of adding its rows twice, and one that is logged is left
        alone.  The first batch creates the table.
        """
        if self.applied(table, source_batch):
            return self._latest(table)["num_output_rows"]
        latest = self._latest(table)
        known = latest is not None and self.exists(table)
        version = 0 if latest is None else latest["version"] + 1
        location = latest["location"] if known else f"{self.root}/{table}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        safe = "".join(ch if ch.isalnum() else "_" for ch in source_batch)
        added = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", CODEC).parquet(f"{location}/batch_key={safe}")
        rows = int(added.get["rows"]) + (latest["num_output_rows"] if known else 0)
        if not known:
            self._point(table, location, df.schema)
        self._append_log(table, version, "append", rows, location, None, source_batch, df.schema)
        return rows
