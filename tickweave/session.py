"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that write tables (sinks, streaming checkpoints, lineage cuts) put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage and is set by whoever runs the cluster; only a local
session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tickweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    and no web UI. ``shuffle_partitions`` defaults to Spark's own value on a
    cluster and to the core count in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder). When neither is set and the session is local, a fresh
    folder is created and registered; a non-local session without the
    setting is an error, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="tickweave-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def landed(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder under the work root and read back from it.

    For tables that a job reads several times. They are stored by column and compressed,
    so they take a fraction of a checkpoint's space, and a reader skips other columns.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
