"""Session settings the jobs rely on, and where durable state goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution.
JOB_CONFIGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume to an existing session."""
    for key, value in JOB_CONFIGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Durable stream state and written tables of the jobs live under it
    (Spark's default stream checkpoint root is used when it is unset); a
    session with neither cannot run a job that needs durable state.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; durable jobs need a shared folder for their state")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
