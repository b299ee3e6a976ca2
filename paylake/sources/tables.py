"""Input tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of input table ``name``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``<tables_dir>/<name>.parquet``.

    Parquet keeps predicate pushdown and column pruning, so a job that needs two
    columns reads two columns.
    """
    return spark.read.parquet(table_path(tables_dir, name))
