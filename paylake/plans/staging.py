"""Staging intermediate results in the cluster's shared folder.

A frame that feeds several outputs of one job is written once as Parquet under
the session's shared checkpoint folder and read back: the lineage is cut (a
lost executor re-reads files instead of recomputing the parse and the
shuffle), and Parquet keeps column pruning and filter pushdown for every
consumer, which an RDD checkpoint would not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylake.session import shared_dir


def stage(spark: SparkSession, df: DataFrame, label: str, area: "StagingArea | None" = None) -> DataFrame:
    """Write ``df`` under the shared folder and return a frame reading it back.

    With ``area`` the folder is recorded there, to be removed once the caller
    no longer reads it.
    """
    path = f"{shared_dir(spark).rstrip('/')}/staged/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    if area is not None:
        area.paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


class StagingArea:
    """The staged folders of one unit of work (for example one micro-batch).

    ``clear()`` deletes exactly the folders this area's ``stage`` calls
    created, after the work that reads them has finished.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []
        self._until_done: list[str] = []

    def keep_until_done(self, path: str) -> None:
        """A folder to be removed only if the work succeeds: a later run finishes stopped work from it."""
        self._until_done.append(path)

    def done(self) -> None:
        """The work has succeeded."""
        self.paths += self._until_done
        self._until_done = []

    def clear(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self.paths:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(conf).delete(path, True)
