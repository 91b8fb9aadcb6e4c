"""Session settings and shared folders that the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Put the session in the mode every job expects.

    Timestamps in the feeds are UTC instants and run dates are UTC calendar
    days, so the session zone is pinned to UTC.  Adaptive execution re-plans
    joins and coalesces shuffle partitions from runtime sizes, and splits
    skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep state tables, landed lake days and stream checkpoints below it,
    so that they survive the loss of any executor.  On a cluster the setting
    must point to storage every executor can reach, and it is never invented.
    Only a single-machine session (``local`` master), which has no other
    executors, gets a private folder when the setting is absent.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="ledgerloom-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that keep tables or checkpoints"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerloom/{purpose}/{uuid.uuid4().hex}"
