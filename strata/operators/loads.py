"""Load bookkeeping: what earlier runs did and which files are still due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRONZE_LAYER = "bronze"


def runs_summary(log: DataFrame) -> DataFrame:
    """Per run: distinct files, outcomes, first start, last finish, stopped."""

    def status(s: str):
        return F.count(F.when(F.col("status") == s, F.lit(1)))

    return log.groupBy("run_id").agg(
        F.count_distinct("source_file").alias("files"),
        status("ok").alias("ok"),
        status("failed").alias("failed"),
        status("running").alias("running"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_finish"),
        (status("running") > 0).alias("stopped"),
    )


def loaded_files(log: DataFrame, layer: str = BRONZE_LAYER) -> DataFrame:
    """Files with a successful attempt at ``layer``."""
    return (
        log.where((F.col("layer") == layer) & (F.col("status") == "ok"))
        .select("source_file")
        .distinct()
    )


def file_states(landing: DataFrame, log: DataFrame, layer: str = BRONZE_LAYER) -> DataFrame:
    """Every landing file with its rows, attempts and load state.

    State: ``loaded`` with an ``ok`` attempt; else ``stopped`` when the
    latest attempt (by start, then load id) is still ``running``; else
    ``failed`` with any attempt; else ``new``.
    """
    files = landing.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    attempts = (
        log.where(F.col("layer") == layer)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max((F.col("status") == "ok").cast("int")).alias("_ok"),
            F.max(F.struct("started_at", "load_id", "status")).alias("_last"),
        )
    )
    joined = files.join(attempts, "source_file", "left")
    state = (
        F.when(F.col("_ok") == 1, F.lit("loaded"))
        .when(F.col("_last.status") == "running", F.lit("stopped"))
        .when(F.col("attempts") > 0, F.lit("failed"))
        .otherwise(F.lit("new"))
    )
    return joined.select(
        "source_file",
        "records",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        state.alias("state"),
    )


def due_rows(landing: DataFrame, log: DataFrame, layer: str = BRONZE_LAYER) -> DataFrame:
    """Landing rows of files without a successful attempt (names exact)."""
    return landing.join(loaded_files(log, layer), "source_file", "left_anti")


def ok_entries(log: DataFrame, files: DataFrame, run_id: str, started: dt.datetime, layer: str) -> DataFrame:
    """Log entries of one successful attempt at each of ``files`` (a ``source_file`` column)."""
    top = log.agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("_top"))
    tries = log.where(F.col("layer") == layer).groupBy("source_file").agg(F.count(F.lit(1)).alias("_tries"))
    # ``top`` is one row; ids are unique (not dense) above the largest id.
    return (
        files.join(tries, "source_file", "left")
        .crossJoin(F.broadcast(top))
        .select(
            (F.col("_top") + 1 + F.monotonically_increasing_id()).alias("load_id"),
            F.lit(layer).alias("layer"),
            "source_file",
            F.lit(run_id).alias("run_id"),
            (F.coalesce(F.col("_tries"), F.lit(0)) + 1).cast("int").alias("attempt"),
            F.lit("ok").alias("status"),
            F.lit(started).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
        )
    )
