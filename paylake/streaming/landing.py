"""Incremental ingestion of the landing zone with Structured Streaming.

The file stream source records every file it has handed out in its checkpoint
(the durable progress), so each landed file is read exactly once across stops
and restarts, and files that land late in an older batch folder are still
picked up.  Each micro-batch is processed by ``foreachBatch`` with writes that
are idempotent per batch id, so a batch replayed after a failure is not
applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.money import pct
from paylake.functions.text import batch_of_path
from paylake.operators.cleaning import Rates
from paylake.operators.quality import Rule
from paylake.plans.incremental import merge_silver, refresh_gold
from paylake.plans.layers import flag_records
from paylake.plans.staging import StagingArea, stage
from paylake.schema import BRONZE_TABLE, LANDING_SCHEMA
from paylake.sources.catalog import Lakehouse
from paylake.sources.landing import CSV_OPTIONS, _NULL_SENTINEL, list_landing, source_file

MONITOR_TABLE = "landing_quality_monitor"
COUNTS_TABLE = "landing_quality_counts"


def landing_stream(spark: SparkSession, landing_root: str, relative_to: str | None = None,
                   max_files_per_trigger: int = 8) -> DataFrame:
    """A stream of bronze rows from every ``*.csv`` file under ``landing_root``.

    Files are taken oldest first, at most ``max_files_per_trigger`` per
    micro-batch.  ``maxFileAge`` is effectively unlimited so a late file in an
    old folder is never skipped.
    """
    raw = (spark.readStream.schema(LANDING_SCHEMA)
           .options(**CSV_OPTIONS)
           .option("enforceSchema", "false")
           .option("nullValue", _NULL_SENTINEL)
           .option("emptyValue", "")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv")
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .option("maxFileAge", "36500d")
           .csv(landing_root))
    fields = [F.when(F.col(c) != _NULL_SENTINEL, F.col(c)).alias(c) for c in LANDING_SCHEMA.fieldNames()]
    return raw.select(*fields, source_file(spark, relative_to).alias("_source_file"))


def files_of_batches(spark: SparkSession, landing_root: str, batches: int) -> int:
    """How many ``*.csv`` files so many landing batches hold on average.

    As ``max_files_per_trigger`` it makes the number of merges follow the landing batches, however many files each has.
    """
    listed = list_landing(spark, landing_root).where(F.endswith("file_name", F.lit(".csv")))
    files, folders = listed.agg(F.count(F.lit(1)), F.count_distinct("landing_batch")).first()
    return max(batches, batches * files // max(folders, 1))


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_time(batch: DataFrame) -> Column:
    return F.lit(batch.sparkSession.sql("SELECT current_timestamp() AS t").first()["t"])


def ingest_bronze(spark: SparkSession, lake: Lakehouse, landing_root: str, checkpoint: str,
                  relative_to: str | None = None, max_files_per_trigger: int = 8) -> None:
    """Append every new landing file's rows to the bronze table, once each.

    ``_ingest_timestamp`` is the time of the micro-batch that read the row.
    """
    tag = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_ingest_timestamp", _batch_time(batch))
        rows = rows.select(*LANDING_SCHEMA.fieldNames(), "_ingest_timestamp", "_source_file")
        lake.append_batch(rows, BRONZE_TABLE, f"{tag}:{batch_id}")

    _run(landing_stream(spark, landing_root, relative_to, max_files_per_trigger), checkpoint, handle)


def maintain_silver_and_gold(spark: SparkSession, lake: Lakehouse, landing_root: str, checkpoint: str,
                             rates: Rates, rules: list[Rule], relative_to: str | None = None,
                             max_files_per_trigger: int = 8, gold: bool = True) -> None:
    """Merge every new landing file into silver/quarantine and refresh the touched gold dates.

    Records re-sent in later batches replace earlier copies under the
    deduplication precedence, and late records update the gold rows of their
    own event dates.
    """
    tag = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = _batch_time(batch)
        key = f"{tag}:{batch_id}"
        bronze = batch.withColumn("_ingest_timestamp", at.cast("timestamp"))
        area = StagingArea(batch.sparkSession)
        try:
            dates = merge_silver(batch.sparkSession, lake, bronze, rates, rules, key, at, area)
            if gold:
                refresh_gold(batch.sparkSession, lake, dates, key, at)
            area.done()
        finally:
            area.clear()

    _run(landing_stream(spark, landing_root, relative_to, max_files_per_trigger), checkpoint, handle)


def _report_batches(spark: SparkSession, lake: Lakehouse, key: str, complete: Column | None = None) -> None:
    """Put the counted batches that are ``complete`` into the monitor table, unless it has them with the same counts."""
    counts = lake.read(COUNTS_TABLE)
    rows = (counts if complete is None else counts.where(complete)).select(
        "landing_batch", "rows", "failing_rows", pct(F.col("failing_rows"), F.col("rows"), 2).alias("failing_pct"))
    area = StagingArea(spark)
    try:
        new = stage(spark, rows.subtract(lake.read(MONITOR_TABLE)) if lake.exists(MONITOR_TABLE) else rows, "monitor-rows", area)
        if not new.isEmpty():
            lake.replace_partitions(new, MONITOR_TABLE, ["landing_batch"], source_batch=key)
    finally:
        area.clear()


def monitor_quarantine(spark: SparkSession, lake: Lakehouse, landing_root: str, checkpoint: str,
                       rates: Rates, rules: list[Rule], relative_to: str | None = None,
                       max_files_per_trigger: int = 8) -> None:
    """Report every landing batch's rows and failing rows once the batch is complete.

    A stateful streaming aggregation (state kept in the checkpoint) keeps the running totals of every batch folder in a
    table of their own.  A batch is complete when a later one has begun, or when no landed file is left to read, and
    then gets its one row in the monitor table.  A file that lands in an old folder afterwards corrects that row.
    """
    rows = landing_stream(spark, landing_root, relative_to, max_files_per_trigger)
    flagged = flag_records(rows.withColumn("_ingest_timestamp", F.current_timestamp()), rates, rules)
    counts = (flagged.groupBy(batch_of_path("_source_file").alias("landing_batch"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_dq_passed")).alias("failing_rows")))
    tag = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch, COUNTS_TABLE, ["landing_batch"], source_batch=f"{tag}:{batch_id}")
        newest = lake.read(COUNTS_TABLE).agg(F.max("landing_batch")).first()[0]
        _report_batches(spark, lake, f"{tag}:{batch_id}", F.col("landing_batch") < F.lit(newest))

    _run(counts, checkpoint, handle, output_mode="update")
    if lake.exists(COUNTS_TABLE):
        _report_batches(spark, lake, f"{tag}:all")
