"""Session helpers: building a session for command-line use and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: adaptive execution re-plans joins at
# run time (broadcast conversion with a measured size, skew splitting, partition
# coalescing) and the session clock is UTC so that date parts of epoch values match. Day-partitioned
# tables have about a thousand folders whatever their size; a low minimum lets several tasks share
# the writing of small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "mercalake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (command-line use)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``).
    Where neither is set, it is a folder beside the tables of the session's warehouse, which every
    executor can reach; jobs never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root; nothing else uses it."""
    folder = f"{shared_root(spark)}/mercalake-runs/{job}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/mercalake-checkpoints")
    return folder
