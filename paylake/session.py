"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every paylake job relies on: event times are UTC wall-clock text, and
# adaptive execution re-plans shuffles (partition coalescing, skew splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "paylake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for paylake jobs.

    The web UI stays off: batch jobs report through tables, not a server.
    """
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if master.startswith("local") and "spark.driver.memory" not in (extra or {}):
        # Local mode runs every task inside the driver JVM.
        builder = builder.config("spark.driver.memory", "16g")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    This is the session's ``spark.checkpoint.dir``, the folder a cluster shares
    between executors.  Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error,
    because a machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paylake-checkpoints-"))
    return sc.getCheckpointDir()
