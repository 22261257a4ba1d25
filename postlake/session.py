"""Session settings the jobs rely on, and where jobs keep their intermediate layers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times without a zone are UTC, and calendar dates and hours of day are taken in UTC, so
    every job sets this before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting points to shared storage, and jobs keep their layers and stream
    checkpoints there. Only a local session without the setting gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", "") or ""
    if not root:
        root = spark.sparkContext.getCheckpointDir() or ""
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
        root = tempfile.mkdtemp(prefix="postlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/postlake/{name}/{uuid.uuid4().hex}"
