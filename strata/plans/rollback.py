"""Undoing one load run.

Bronze and silver are kept in folders by the run that loaded them, as is the load log.
Several runs may share a folder (:func:`shared_folder`), so that a long history does not
split every table into a folder a night.  A rollback only writes the folders that hold rows
of its run again, and gold, which is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.layers import to_gold
from strata.operators.loads import BRONZE_LAYER
from strata.plans import common as c
from strata.plans.erasure import GOLD_TABLE
from strata.plans.loads import LOADED_BRONZE, LOG_SCHEMA, RUN
from strata.schemas import SILVER
from strata.sources.changes import Change, LakeTable, finish_changes, mark, mark_keys

UNDONE = "undone"
# Folders of each table that the runs of a lake's history share.
SHARED_FOLDERS = 16
_RUN = T.StructField(RUN, T.StringType())
BRONZE_RUNS = LakeTable("bronze/users", T.StructType([*LOADED_BRONZE.fields, _RUN]), (RUN,))
SILVER_RUNS = LakeTable("silver/users", T.StructType([LOADED_BRONZE["source_file"], *SILVER.fields, _RUN]), (RUN,))
LOG_RUNS = LakeTable("load_log/users", T.StructType([*LOG_SCHEMA.fields, _RUN]), (RUN,))


def shared_folder(run_id: Column | str) -> Column:
    """The folder, of a bounded number, for the rows of an earlier run."""
    return F.pmod(F.xxhash64(run_id), F.lit(SHARED_FOLDERS)).cast("string")


def roll_back_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Take the rows that only run ``run_id`` has loaded out of bronze, silver and gold.

    Files that another run has loaded too stay.  The run's successful log entries become
    ``undone``, so the next load takes its files again.  Without a ``run_id`` the run of
    the latest successful attempt is undone.  Returns gold; an unknown run and a second
    rollback change nothing.

    No table changes until all new content is written.  If the job stops after that, the
    next call first completes the rollback.
    """
    c.start(spark)
    finish_changes(spark, root)
    success = (F.col("layer") == BRONZE_LAYER) & (F.col("status") == "ok")
    loads = LOG_RUNS.read(spark, root).where(success)
    if run_id is None:
        latest = loads.agg(F.max(F.struct("started_at", "load_id", "run_id"))["run_id"].alias("run_id"))
        run_id = latest.first()["run_id"]
    own = F.col("run_id").eqNullSafe(F.lit(run_id))
    files = loads.groupBy("source_file").agg(F.bool_and(own).alias("own")).where("own").select("source_file")
    change = Change(spark, root)
    change.edit(BRONZE_RUNS, mark_keys(files, "source_file"))
    _, gone = change.edit(SILVER_RUNS, mark_keys(files, "source_file"))
    _, undone = change.edit(LOG_RUNS, mark(success & own), {"status": F.lit(UNDONE)})
    if gone:
        left = SILVER_RUNS.read(spark, root).join(files, "source_file", "left_anti")
        change.replace(GOLD_TABLE, to_gold(left))
    if undone:
        change.commit()
    return GOLD_TABLE.read(spark, root)
