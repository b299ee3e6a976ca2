"""The input tables of a run, read lazily from a folder of Parquet datasets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from paylake.operators.cleaning import Rates
from paylake.operators.quality import Rule, rules_from_table
from paylake.sources.landing import landed_bronze
from paylake.plans.staging import stage
from paylake.sources.tables import read_input, table_path


class Inputs:
    """Landed records, the landing listing, merchant directory, rates and rule catalogue."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.tables_dir, name)

    @property
    def landed_scan(self) -> DataFrame:
        """The stored landed records as scanned (file metadata columns available)."""
        return self.table("txn_landing")

    @property
    def landed(self) -> DataFrame:
        """One row per data line of a landed CSV file, with its batch and file."""
        return self.landed_scan

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    def bronze(self, ingest_at: Column | None = None) -> DataFrame:
        """The landed records as bronze rows (raw text plus lineage)."""
        return landed_bronze(self.landed, ingest_at)

    @cached_property
    def rates(self) -> Rates:
        return _cached_catalogue(self.spark, table_path(self.tables_dir, "fx_rates"),
                                 lambda: Rates.from_table(self.table("fx_rates")))

    @cached_property
    def rules(self) -> list[Rule]:
        return _cached_catalogue(self.spark, table_path(self.tables_dir, "dq_rules"),
                                 lambda: rules_from_table(self.table("dq_rules")))


# Small catalogues (rates, rules) turned into plan expressions, keyed by the
# table's path and modification time so a rewritten table is read again.
_CATALOGUES: dict[tuple, object] = {}


def _cached_catalogue(spark: SparkSession, path: str, load):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (spark.sparkContext.applicationId, path, int(fs.getFileStatus(hpath).getModificationTime()))
    if key not in _CATALOGUES:
        _CATALOGUES[key] = load()
    return _CATALOGUES[key]


def validated(spark: SparkSession, tables_dir: str, staged: bool = False):
    """Bronze rows of the landed records and their silver/quarantine split.

    Returns ``(inputs, bronze, frames)``.  With ``staged`` the deduplicated
    survivors are written once to the shared folder, for jobs that read them
    more than once; otherwise every frame is a lazy plan over the inputs.
    """
    from paylake.operators.quality import accepted, quarantined
    from paylake.plans.layers import SilverFrames, silver_frames

    inputs = Inputs(spark, tables_dir)
    bronze = inputs.bronze()
    frames = silver_frames(bronze, inputs.rates, inputs.rules)
    if staged:
        kept = stage(spark, frames.survivors, "survivors")
        frames = SilverFrames(kept, accepted(kept), quarantined(kept, inputs.rules))
    return inputs, bronze, frames


def outcomes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze rows, and the source files of accepted and of rejected rows: what counting them needs."""
    _, bronze, frames = validated(spark, tables_dir)
    kept = stage(spark, frames.survivors.select("_source_file", "_dq_passed"), "outcomes")
    return bronze, kept.where("_dq_passed"), kept.where("NOT _dq_passed")
