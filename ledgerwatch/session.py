"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ledgerwatch", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session set up for the jobs of this library.

    UTC session time, adaptive execution with skew-join splitting, Arrow for
    pandas exchange and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions or 8),
    }
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that write tables, checkpoints or stream state put them here.  The
    location comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when neither is set and Spark runs in local mode is a
    fresh local folder created and registered as the checkpoint directory;
    on a cluster an unset directory is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerwatch jobs")
        root = tempfile.mkdtemp(prefix="ledgerwatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    path = root.rstrip("/")
    for p in parts:
        path = f"{path}/{p}"
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """An unused folder name under the work directory for one run of a job; Spark creates it on the first write."""
    return f"{work_dir(spark, name)}/run-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for some steps only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work directory and read it back, so that later steps do not compute it again.

    What was shuffled for it is removed from the executors' disks once it is written.
    """
    path = fresh_dir(df.sparkSession, name)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
