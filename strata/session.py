"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are designed for.  Adaptive execution re-plans shuffles
# at run time: it coalesces small partitions and splits a partition made
# large by one hot key in sort-merge joins.  Streaming state lives in
# RocksDB, off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> None:
    """Landing times carry no zone and are read as UTC; pin the session to it,
    and read JSON objects with repeated keys.

    Parsing text into timestamps and cutting timestamps to days both follow
    the session time zone, so every job calls this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object that repeats a key is valid; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for job output and lineage cuts.

    Taken from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    folder, which must be on storage that every executor can reach.  Only a
    local session may leave both unset; its warehouse folder then serves.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        # On a local master every task runs on this machine, so any folder is shared.
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/strata-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/strata-checkpoints")
    return sc.getCheckpointDir()
