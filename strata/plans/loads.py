"""Restartable loads driven by the load log.

A lake's own load log lives beside its bronze table.  A run writes its
bronze rows into one ``run`` partition, which appears whole, and then its log
entries into a ``run`` partition of the log.  A run that stopped between the
two is repaired at the next start: its entries are written under its own id
from the rows it committed.  So a file's rows and its log entry always end up
together, and no file is loaded twice or left out, however often runs stop.

The gold refresh keeps its own state in the same log, under layer ``gold``.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import loads as ld
from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.plans import common as c
from strata.plans.refresh import DEFAULT_FORMAT
from strata.schemas import BRONZE, GOLD
from strata.sources.inputs import load_log
from strata.sources.tables import folders, path_exists, read_table, write_table

RUN = "run"
GOLD_LAYER = "gold"
LOADED_BRONZE = T.StructType([T.StructField("source_file", T.StringType()), *BRONZE.fields])

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def load_runs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per earlier run: files attempted, outcomes and whether it stopped."""
    c.start(spark)
    return ld.runs_summary(load_log(spark, tables_dir))


def pending_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file with its load state."""
    c.start(spark)
    return ld.file_states(c.landing(spark, tables_dir), load_log(spark, tables_dir))


class LoadLog:
    """The earlier log (input) plus the lake's own appended entries."""

    def __init__(self, spark: SparkSession, earlier: DataFrame, path: str):
        self.spark = spark
        self.earlier = earlier.select(*LOG_SCHEMA.fieldNames())
        self.path = path

    def own(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return read_table(self.spark, self.path, LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def all(self) -> DataFrame:
        return self.earlier.unionByName(self.own())

    def write_ok(self, files: DataFrame, run_id: str, started: dt.datetime, layer: str) -> None:
        """Log one ``ok`` attempt per file of ``files`` (a ``source_file``
        column) as the entries of run ``run_id``, which appear all at once."""
        entries = ld.ok_entries(self.all(), files, run_id, started, layer)
        _write_run(entries, self.path, run_id)


def _write_run(rows: DataFrame, path: str, run_id: str) -> None:
    """Write the partition of one run; it appears whole or not at all."""
    write_table(
        rows.withColumn(RUN, F.lit(run_id)), path, partition_by=[RUN], partition_mode="dynamic"
    )


def _new_run_id() -> str:
    return uuid.uuid4().hex[:8]


def _claim_run_id(spark: SparkSession, run_id: str | None, *paths: str) -> str:
    """A new run id, or the given one if no earlier run has it."""
    if run_id is None:
        return _new_run_id()
    if not re.fullmatch(r"[0-9A-Za-z_-]+", run_id):
        raise ValueError(f"run id {run_id!r} holds more than letters, digits, - and _")
    if any(path_exists(spark, f"{path}/{RUN}={run_id}") for path in paths):
        raise ValueError(f"run id {run_id!r} belongs to an earlier run")
    return run_id


def incremental_bronze_load(
    spark: SparkSession,
    tables_dir: str,
    lake: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the landing files without a successful bronze attempt.

    Returns every row this lake's bronze holds, with ``source_file``: after
    the first successful run, exactly the rows of the due files, once each.
    A ``run_id`` of an earlier run is refused.
    """
    c.start(spark)
    root = c.lake_root(spark, lake, "incremental")
    bronze_path = c.layer_path(root, "bronze")
    log = LoadLog(spark, load_log(spark, tables_dir), c.layer_path(root, "load_log"))
    run_id = _claim_run_id(spark, run_id, bronze_path, log.path)
    started = dt.datetime.now(dt.timezone.utc)

    for stopped in _run_partitions(spark, bronze_path) - _run_partitions(spark, log.path):
        log.write_ok(_files_of_run(spark, bronze_path, stopped), stopped, started, ld.BRONZE_LAYER)

    due = ld.due_rows(c.landing(spark, tables_dir), log.all())
    _write_run(to_bronze(due, keep=["source_file"]), bronze_path, run_id)
    if path_exists(spark, f"{bronze_path}/{RUN}={run_id}"):
        log.write_ok(_files_of_run(spark, bronze_path, run_id), run_id, started, ld.BRONZE_LAYER)
    return read_table(spark, bronze_path, LOADED_BRONZE)


def _files_of_run(spark: SparkSession, bronze_path: str, run_id: str) -> DataFrame:
    """The files whose rows a run committed."""
    rows = read_table(spark, f"{bronze_path}/{RUN}={run_id}", LOADED_BRONZE)
    return rows.select("source_file").distinct()


def _run_partitions(spark: SparkSession, path: str) -> set[str]:
    """Run ids with a committed partition under a table's folder."""
    return {name.removeprefix(f"{RUN}=") for name in folders(spark, path) if name.startswith(f"{RUN}=")}


def gold_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    lake: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Refresh gold only for the days touched by newly loaded files.

    The earlier gold covers the files with a successful bronze attempt in the
    given load log; new files are all others that no refresh of this lake has
    covered.  Their days (NULL included) are computed again from all rows of
    the day.  The table is partitioned by day alone, so a touched day is
    replaced whole, even where people have moved to another age group since.
    Untouched days keep the ages of the ``as_of`` they were written with.
    """
    c.start(spark)
    run = c.run_date(as_of)
    root = c.lake_root(spark, lake, "gold_incremental")
    gold_path = c.layer_path(root, "gold", "users_by_day")
    log = LoadLog(spark, load_log(spark, tables_dir), c.layer_path(root, "load_log"))
    started = dt.datetime.now(dt.timezone.utc)
    silver = to_silver(to_bronze(c.landing(spark, tables_dir), keep=["source_file"]), run, keep=["source_file"])
    write = {"fmt": fmt, "partition_by": ["dt_base"], "cluster": True, "partition_mode": "dynamic"}

    before = ld.loaded_files(log.earlier)
    if not path_exists(spark, gold_path):
        write_table(to_gold(silver.join(before, "source_file", "left_semi")), gold_path, **write)

    covered = before.unionByName(ld.loaded_files(log.own(), GOLD_LAYER))
    new_files = silver.join(covered, "source_file", "left_anti")
    day = F.to_date("dt_update")
    # Broadcast: one row per calendar day at most.
    touched = F.broadcast(new_files.select(day.alias("_touched")).distinct())
    days = silver.join(touched, day.eqNullSafe(F.col("_touched")), "left_semi")
    write_table(to_gold(days), gold_path, **write)
    log.write_ok(new_files.select("source_file").distinct(), _new_run_id(), started, GOLD_LAYER)
    return read_table(spark, gold_path, GOLD, fmt)


# --- DuckDB SQL stating each job's result -------------------------------
LOAD_RUNS_SUMMARY_SQL = """
SELECT run_id, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       min(started_at) AS first_start, max(finished_at) AS last_finish,
       bool_or(status = 'running') AS stopped
  FROM load_log GROUP BY run_id"""

PENDING_LANDING_FILES_SQL = """
WITH files AS (SELECT source_file, CAST(count(*) AS BIGINT) AS records FROM user_landing GROUP BY ALL),
     a AS (SELECT source_file, count(*) AS attempts, bool_or(status = 'ok') AS any_ok,
                  arg_max(status, (started_at, load_id)) AS last_status
             FROM load_log WHERE layer = 'bronze' GROUP BY ALL)
SELECT files.source_file, files.records, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       CASE WHEN a.any_ok THEN 'loaded' WHEN a.last_status = 'running' THEN 'stopped'
            WHEN a.attempts > 0 THEN 'failed' ELSE 'new' END AS state
  FROM files LEFT JOIN a USING (source_file)"""

INCREMENTAL_BRONZE_LOAD_SQL = f"""WITH {c.BRONZE_SQL_CTE}
SELECT source_file, dt_update, email, endereco, dt_nascimento, nome, profissao, sexo, telefone
  FROM bronze
 WHERE source_file NOT IN (SELECT source_file FROM load_log WHERE layer = 'bronze' AND status = 'ok')"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""WITH {c.BRONZE_SQL_CTE}, {c.SILVER_SQL_CTE}
{c.gold_sql()}"""

# Bronze rows with their landing file, every landing row once.
STREAMED_BRONZE_SQL = f"""WITH {c.BRONZE_SQL_CTE}
SELECT source_file, dt_update, email, endereco, dt_nascimento, nome, profissao, sexo, telefone
  FROM bronze"""
