"""Audit and profiling reports: quarantine, reconciliation, duplicates, landing files.

Counts across layers are taken in one pass over a tagged union of the inputs
(one aggregation, no joins of one-row frames), so reconciling three tables
costs three scans and a single tiny shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import MONEY, money, pct
from paylake.functions.parsing import parse_event_time, utc_date
from paylake.functions.text import batch_of_path, strip_spaces, strip_whitespace
from paylake.operators.quality import Rule
from paylake.schema import RAW_COLUMNS


def _tagged(frames: dict[str, DataFrame], keys: list[Column | str] | None = None) -> DataFrame:
    """One narrow row per input row: the grouping keys plus a 0/1 indicator per frame."""
    parts = []
    names = list(frames)
    for name, df in frames.items():
        cols = [(F.col(k) if isinstance(k, str) else k) for k in (keys or [])]
        flags = [F.lit(1 if other == name else 0).alias(other) for other in names]
        parts.append(df.select(*cols, *flags))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- quarantine -----------------------------------------------------------------------

def quarantine_breakdown(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per whole reason string, largest first (then reason)."""
    return (quarantine.groupBy("_quarantine_reason").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("_quarantine_reason").asc()))


def dq_split_stats(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Accepted and quarantined counts after dedup, and their percentage split."""
    t = _tagged({"good": silver, "bad": quarantine})
    counts = t.agg(F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("good_count"),
                   F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad_count"))
    total = F.col("good_count") + F.col("bad_count")
    return counts.select("good_count", "bad_count", pct(F.col("good_count"), total, 1).alias("good_pct"),
                         pct(F.col("bad_count"), total, 1).alias("bad_pct"))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Bronze, silver and quarantine counts, duplicates removed, and the pass rate against bronze."""
    t = _tagged({"b": bronze, "s": silver, "q": quarantine})
    c = t.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in ("b", "s", "q")])
    return c.select(
        F.col("b").alias("bronze_rows"), F.col("s").alias("silver_rows"), F.col("q").alias("quarantine_rows"),
        F.greatest(F.col("b") - F.col("s") - F.col("q"), F.lit(0)).alias("duplicates_removed"),
        pct(F.col("s"), F.col("b"), 1).alias("pass_rate_pct"),
    )


def rule_failure_counts(quarantine: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule (all of them, in order): quarantined rows failing it.

    One aggregation counts every rule's failures; ``stack`` then turns the
    single row into one row per rule.
    """
    counts = quarantine.agg(*[F.count_if(~F.col(r.name)).alias(f"__f{i}") for i, r in enumerate(rules)])
    parts = [part for i, r in enumerate(rules) for part in (F.lit(r.order).cast("long"), F.lit(r.name), F.col(f"__f{i}"))]
    return counts.select(F.stack(F.lit(len(rules)), *parts).alias("rule_order", "rule_name", "failed_rows"))


def quarantine_by_batch(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (landing batch of the source file, reason)."""
    return (quarantine.withColumn("landing_batch", batch_of_path("_source_file"))
            .groupBy("landing_batch", "_quarantine_reason").agg(F.count(F.lit(1)).alias("rows")))


def source_file_reconciliation(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per source file: bronze rows and where they went (silver, quarantine, removed duplicates)."""
    t = _tagged({"b": bronze, "s": silver, "q": quarantine}, ["_source_file"])
    c = t.groupBy("_source_file").agg(*[F.sum(x).cast("long").alias(x) for x in ("b", "s", "q")])
    return c.where(F.col("b") > 0).select(
        "_source_file", F.col("b").alias("bronze_rows"), F.col("s").alias("silver_rows"),
        F.col("q").alias("quarantine_rows"),
        F.greatest(F.col("b") - F.col("s") - F.col("q"), F.lit(0)).alias("removed"))


def batch_quality_trend(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per landing batch: bronze, silver and quarantine rows and the pass rate."""
    batch = batch_of_path("_source_file").alias("landing_batch")
    t = _tagged({"b": bronze, "s": silver, "q": quarantine}, [batch])
    c = t.groupBy("landing_batch").agg(*[F.sum(x).cast("long").alias(x) for x in ("b", "s", "q")])
    return c.where(F.col("b") > 0).select(
        "landing_batch", F.col("b").alias("bronze_rows"), F.col("s").alias("silver_rows"),
        F.col("q").alias("quarantine_rows"), pct(F.col("s"), F.col("b"), 2).alias("pass_rate_pct"))


# -- landed records -------------------------------------------------------------------

def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, files, distinct versions, first/last file."""
    version = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    repeated = landed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("transaction_id")
    return (landed.join(repeated, "transaction_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("landing_file").alias("files"),
                 F.count_distinct(version).alias("versions"), F.min("landing_file").alias("first_file"),
                 F.max("landing_file").alias("last_file")))


def status_corrections(landed: DataFrame, silver: DataFrame) -> DataFrame:
    """Ids re-sent with different (standardised) statuses, and the status silver kept.

    ``collect_set`` is partially aggregated, so a heavily re-sent id only
    carries its few distinct statuses through the shuffle.
    """
    status = F.lower(strip_spaces("status"))
    changed = (landed.where(F.col("transaction_id").isNotNull())
               .select("transaction_id", status.alias("__status"))
               .where(F.col("__status").isNotNull())
               .groupBy("transaction_id").agg(F.array_sort(F.collect_set("__status")).alias("statuses"))
               .where(F.size("statuses") >= 2))
    kept = silver.select("transaction_id", F.col("status").alias("silver_status"))
    return changed.join(kept, "transaction_id", "left")


def late_arrivals(landed: DataFrame, span_start: date = date(2024, 1, 1)) -> DataFrame:
    """Rows landing in a later batch than their UTC event date, by batch and days late.

    Batch ``batch_NN`` stands for ``span_start`` plus NN days.
    """
    nn = F.regexp_extract(F.col("landing_batch"), r"batch_([0-9]+)", 1).try_cast("int")
    batch_date = F.date_add(F.lit(span_start), nn)
    event_date = utc_date(parse_event_time("timestamp"))
    return (landed.select("landing_batch", "transaction_id",
                          F.datediff(batch_date, event_date).alias("days_late"))
            .where(F.col("days_late") > 0)
            .groupBy("landing_batch", "days_late")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("distinct_ids")))


def column_null_profile(landed: DataFrame) -> DataFrame:
    """Per landing column: NULL, empty, padded (leading/trailing space or tab) and all rows."""
    cols = landed.columns
    aggs = []
    for i, c in enumerate(cols):
        text = F.col(c).cast("string")
        aggs += [F.count_if(text.isNull()).alias(f"__n{i}"), F.count_if(text == "").alias(f"__e{i}"),
                 F.count_if((text != "") & text.rlike(r"^[ \t]|[ \t]$")).alias(f"__p{i}")]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    args = ", ".join(f"'{c}', __n{i}, __e{i}, __p{i}, __rows" for i, c in enumerate(cols))
    return landed.agg(*aggs).selectExpr(
        f"stack({len(cols)}, {args}) AS (column_name, null_rows, empty_rows, padded_rows, rows)")


# Coded columns whose raw values are profiled.
CODED_COLUMNS = ["card_type", "country", "currency", "is_online", "status", "merchant_category"]


def value_domain_profile(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per coded column, every distinct raw value (NULL included) and its row count."""
    columns = columns or CODED_COLUMNS
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in columns]))
    return (landed.select(pairs.alias("__p")).select("__p.column_name", "__p.value")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


# -- merchants ------------------------------------------------------------------------

def merchant_directory_check(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Silver (merchant, category) pairs unknown to the directory or filed under another category."""
    pairs = silver.groupBy("merchant_name", "merchant_category").agg(F.count(F.lit(1)).alias("rows"))
    directory = merchants.select(F.col("merchant_name").alias("__dir_name"),
                                 F.col("merchant_category").alias("directory_category"))
    joined = pairs.join(directory, F.col("merchant_name") == F.col("__dir_name"), "left")
    issue = (F.when(F.col("__dir_name").isNull(), F.lit("unknown_merchant"))
             .when(F.col("merchant_category").isNull(), F.lit("missing_category"))
             .when(F.col("merchant_category") != F.col("directory_category"), F.lit("category_mismatch")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("merchant_name", "merchant_category", "issue", "directory_category", "rows"))


def name_key(col: str) -> Column:
    """Comparison key of a merchant name: edge white space removed, case folded."""
    return F.lower(F.upper(strip_whitespace(col)))


def merchant_name_resolution(landed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each distinct raw merchant name, its row count and the directory name it resolves to."""
    variants = (landed.where(F.col("merchant_name").isNotNull())
                .groupBy("merchant_name").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("__key", name_key("merchant_name")))
    directory = merchants.select(F.col("merchant_name").alias("directory_name"),
                                 name_key("merchant_name").alias("__key"))
    return (variants.join(directory, "__key", "left")
            .select("merchant_name", "rows", "directory_name"))


# -- landing zone ---------------------------------------------------------------------

def landing_inventory(files: DataFrame) -> DataFrame:
    """Per batch folder holding ``.csv`` files: the number of such files and their bytes."""
    return (files.where(F.col("file_name").endswith(".csv"))
            .groupBy("landing_batch")
            .agg(F.count(F.lit(1)).alias("csv_files"), F.sum("length").cast("long").alias("csv_bytes")))


def landing_file_audit(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed ``.csv`` files matched against the rows read from them.

    Status is ``missing_listing`` for rows from an unlisted file, ``empty`` for
    a listed file without rows and ``ok`` otherwise.
    """
    listed = files.where(F.col("file_name").endswith(".csv")).select(
        "path", "length", F.lit(True).alias("__listed"))
    read = landed.groupBy(F.col("landing_file").alias("path")).agg(F.count(F.lit(1)).alias("__rows"))
    j = listed.join(read, "path", "full")
    is_listed = F.coalesce(F.col("__listed"), F.lit(False))
    rows = F.coalesce(F.col("__rows"), F.lit(0)).cast("long")
    status = (F.when(~is_listed, F.lit("missing_listing")).when(rows == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return j.select("path", is_listed.alias("listed"), "length", rows.alias("rows"), status.alias("status"))


def ingest_lineage(bronze: DataFrame) -> DataFrame:
    """Per source file: its batch folder, bronze rows and distinct load times."""
    return (bronze.groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_ingest_timestamp").alias("ingest_times"))
            .select("_source_file", batch_of_path("_source_file").alias("landing_batch"), "rows", "ingest_times"))


def preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n silver rows with the smallest transaction ids, a few columns."""
    return (silver.select("transaction_id", "merchant_name", "amount_usd", "status", "txn_date")
            .orderBy("transaction_id").limit(n))


def merchant_category_drift(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per directory merchant and Monday-start week: rows filed under another category than the directory's.

    Only merchants found in the directory (exact name) are scored; a NULL
    category counts as drift.  ``drift_pct`` is the drifted share of the
    week's rows, 2 decimals, half away from zero.
    """
    from paylake.operators.reports import week_start

    directory = merchants.select("merchant_name", F.col("merchant_category").alias("__dir_category"))
    joined = silver.join(directory, "merchant_name")
    drifted = ~F.coalesce(F.col("merchant_category") == F.col("__dir_category"), F.lit(False))
    return (joined.withColumn("week_start", week_start())
            .groupBy("merchant_name", "week_start")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(drifted).alias("drifted_rows"))
            .withColumn("drift_pct", pct(F.col("drifted_rows"), F.col("rows"), 2)))


def stored_gold_audit(silver: DataFrame, merchant_day: DataFrame, kpis: DataFrame) -> DataFrame:
    """For every date in any of the three tables: their transaction counts and revenue, and whether they agree."""
    completed = F.when(F.col("status") == "completed", money("amount_usd"))
    none = F.lit(None)
    figures = lambda df, a, b, c, usd, kpi_usd: df.select(
        "txn_date", a.cast("long").alias("silver_txns"), b.cast("long").alias("merchant_table_txns"), c.cast("long").alias("kpi_table_txns"),
        usd.cast(MONEY).alias("silver_revenue_usd"), kpi_usd.cast(MONEY).alias("kpi_revenue_usd"))
    rows = (figures(silver, F.lit(1), none, none, completed, none)
            .unionByName(figures(merchant_day, none, F.col("total_txn_count"), none, none, none))
            .unionByName(figures(kpis, none, none, F.col("total_transactions"), none, money("daily_revenue_usd"))))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("silver_txns", "merchant_table_txns", "kpi_table_txns")]
    revenues = [F.round(F.coalesce(F.sum(c), F.lit(0)), 2).alias(c) for c in ("silver_revenue_usd", "kpi_revenue_usd")]
    agree = ((F.col("silver_txns") == F.col("merchant_table_txns")) & (F.col("silver_txns") == F.col("kpi_table_txns"))
             & (F.col("silver_revenue_usd") == F.col("kpi_revenue_usd")))
    return (rows.groupBy("txn_date").agg(*counts, *revenues).withColumn("consistent", agree)
            .withColumns({c: F.col(c).cast("double") for c in ("silver_revenue_usd", "kpi_revenue_usd")}))
