"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects. Time parts are taken in UTC, so the session
#: time zone must be UTC; AQE re-plans joins and coalesces small shuffles, but
#: not below 256 KB per task: the text stages are CPU-bound, so a small shuffle
#: is still worth several tasks (large shuffles are unaffected). Rows go to
#: Python in batches of 8 MB, so that long texts don't fill an executor.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a running session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that need scratch space (stream checkpoints, written tables that cut
    lineage) put it under this folder, which a cluster shares between all
    executors. It is never guessed: a session without either is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/tickerpulse/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed and written to the shared checkpoint folder, which cuts its lineage."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession) + "/tickerpulse/rdd")
    return df.checkpoint(eager=True)
