"""Session-level settings shared by the jobs: working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint dir). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share "
                "(HDFS, S3, ...) before running tabloom jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tabloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's written tables, under the session's checkpoint folder.

    ``fresh=True`` gives a new, unique folder per call, so concurrent or
    repeated runs never clobber each other. ``fresh=False`` gives the same folder
    in every session, for tables that later runs replace or resume from: it lies
    beside the subfolder that Spark names anew in each session, not inside it.
    """
    root = checkpoint_root(spark)
    if fresh:
        return f"{root}/tabloom/{name}/{uuid.uuid4().hex}"
    return f"{root.rsplit('/', 1)[0]}/tabloom/{name}"


def materialize(df):
    """Write a small, reused intermediate table to the checkpoint folder once and
    continue from the stored copy (cuts lineage; survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
