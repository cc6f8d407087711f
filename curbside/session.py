"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "curbside",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the dispatch jobs.

    ``checkpoint_dir`` must be a folder that the driver and all executors
    share; leave it out where the cluster already sets ``spark.checkpoint.dir``,
    which can only be given before the session starts.

    Adaptive query execution re-plans joins from runtime sizes and splits
    skewed shuffle partitions, which matters because one market, one taxi rank
    or one probe device can hold a large share of all rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All jobs read and write times in UTC; pin the session clock to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared, durable location (HDFS, object store);
    the jobs write routed durations, state snapshots and outputs below it so
    that a lost executor never loses work that was already paid for.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "curbside", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new folder below the checkpoint root and return them from there.

    For large tables that later steps read more than once: columns that repeat
    values take a small part of the space that a checkpoint of whole rows does.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
