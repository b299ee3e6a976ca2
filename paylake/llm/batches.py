"""Running Arrow functions of this package on the executors, in pieces of bounded size."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this many bytes (one text at least), which bounds memory."""


@cache
def _ship(context: SparkContext) -> None:
    """Send this package to the executors once, so that they need not have it installed."""
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        archive = f"{tempfile.mkdtemp(prefix='paylake-package-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function that lives in this package."""
    _ship(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``limit`` bytes together, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def on_executors(df: DataFrame) -> DataFrame:
    """``df`` itself, once the executors have this package: call it before ``applyInArrow`` with a function from here."""
    _ship(df.sparkSession.sparkContext)
    return df
