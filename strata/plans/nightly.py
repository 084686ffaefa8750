"""The nightly run: everything new in landing goes through the whole lake.

The lake keeps bronze, quarantine, silver and the load log in folders by run, so that a
night can be rolled back (:mod:`strata.plans.rollback`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.operators.loads import BRONZE_LAYER, due_rows, ok_entries
from strata.operators.quality import split_quarantine
from strata.operators.users import merge_users
from strata.plans import common as c
from strata.plans.erasure import GOLD_TABLE
from strata.plans.loads import RUN
from strata.plans.rollback import BRONZE_RUNS, LOG_RUNS, SILVER_RUNS
from strata.plans.users import MERGE_DIR, read_users, table_versions
from strata.schemas import USERS
from strata.session import ensure_checkpoint_dir
from strata.sources.changes import Change, LakeTable, finish_changes
from strata.sources.tables import path_exists, write_table

USERS_PATH = "users/current"
QUARANTINE_RUNS = LakeTable(
    "quarantine/users",
    T.StructType()
    .add("source_file", "string")
    .add("record_pos", "integer")
    .add("reasons", T.ArrayType(T.StringType()))
    .add("dt_update", "string")
    .add("nascimento", "string")
    .add(RUN, "string"),
    (RUN,),
)


def _rows(spark: SparkSession, root: str, table: LakeTable) -> int:
    """Rows of a table, 0 if a stop left none; those that gold covers for gold."""
    if not path_exists(spark, f"{root}/{table.path}"):
        return 0
    rows = F.sum("total_users") if table is GOLD_TABLE else F.count(F.lit(1))
    return table.read(spark, root).agg(F.coalesce(rows, F.lit(0)).alias("n")).first()["n"]


def _load(spark: SparkSession, root: str, due: DataFrame) -> tuple[int, int]:
    """Add the rows of new files to bronze, quarantine, log and users, all or none.

    Returns the number of users added and changed.
    """
    started, run = dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex[:8]
    fit, held = split_quarantine(due)
    current = read_users(spark, f"{root}/{USERS_PATH}")
    known = current.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("merge_id"), F.lit(0)).alias("id")).first()
    version = table_versions(spark, f"{root}/{USERS_PATH}")[-1] + 1
    entries = ok_entries(LOG_RUNS.read(spark, root), due.select("source_file").distinct(), run, started, BRONZE_LAYER)

    change = Change(spark, root)
    for table, rows in (
        (BRONZE_RUNS, to_bronze(fit, keep=["source_file"])),
        (QUARANTINE_RUNS, held),
        (LOG_RUNS, entries),
    ):
        change.replace(table, rows.withColumn(RUN, F.lit(run)), [run])
    merged = merge_users(current, fit, known["id"] + 1, started)
    users = change.replace(LakeTable(f"{USERS_PATH}/{MERGE_DIR}{version}", USERS), merged)
    after = users.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("merge_id") > known["id"]).alias("written")).first()
    change.commit()
    added = after["n"] - known["n"]
    return added, after["written"] - added


def refresh_nightly(spark: SparkSession, landing: DataFrame, root: str, as_of=None) -> DataFrame:
    """Bring the lake at ``root`` up to date with ``landing`` at the date ``as_of``.

    Records of files without a successful load go to bronze, or with their reasons to
    quarantine, and are merged into the user table; silver and gold are then written again
    from all of bronze, because ages move with the date.  Returns per store the rows
    before, those added and, for users, those changed; gold counts the records it covers.

    A run may be stopped at any time: the next one completes it and loads no file twice.
    It reports what was left to do.
    """
    c.start(spark)
    finish_changes(spark, root)
    stores = {"bronze": BRONZE_RUNS, "silver": SILVER_RUNS, "gold": GOLD_TABLE, "quarantine": QUARANTINE_RUNS}
    before = {name: _rows(spark, root, table) for name, table in stores.items()}
    people = read_users(spark, f"{root}/{USERS_PATH}").count()

    # Read once: landing is large, what is new in it is not, and four tables need it.
    # None of them keeps the photo URL.
    ensure_checkpoint_dir(spark)
    due = due_rows(landing.drop("foto"), LOG_RUNS.read(spark, root)).checkpoint()
    added, changed = (0, 0) if due.isEmpty() else _load(spark, root, due)

    keep = ["source_file", RUN]
    silver = to_silver(BRONZE_RUNS.read(spark, root), c.run_date(as_of), keep=keep)
    # Bronze files each belong to one run, so silver needs no shuffle to be written by run.
    write_table(silver, f"{root}/{SILVER_RUNS.path}", partition_by=SILVER_RUNS.partitions)
    GOLD_TABLE.write(to_gold(SILVER_RUNS.read(spark, root)), f"{root}/{GOLD_TABLE.path}")

    report = [(name, n, _rows(spark, root, stores[name]) - n, 0) for name, n in before.items()]
    return spark.createDataFrame(
        [*report, ("users", people, added, changed)],
        "store string, rows_before bigint, rows_added bigint, rows_changed bigint",
    )
