"""Erasing people from a lake, on their request.

The lake of this module keeps its row-level tables in folders by person: all records of
an e-mail are in one folder of each table.  An erasure reads one
column of each table to find the folders it touches, and only writes those again.  Every
kept version of the user table is a folder too, so no version keeps an erased person.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import email_key
from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.plans import common as c
from strata.schemas import BRONZE, GOLD, GOLD_PARTITIONS, LISTED_LANDING, SILVER, USERS
from strata.sources.changes import Change, LakeTable, finish_changes, mark
from strata.sources.tables import write_table

PERSON_FOLDERS = 64
PERSON, MERGE = "person", "merge"


def _with(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(column, T.StringType())])


GOLD_TABLE = LakeTable("gold/users", GOLD, tuple(GOLD_PARTITIONS), summary=True)
PERSON_TABLES = {
    "landing": LakeTable("landing/users", _with(LISTED_LANDING, PERSON), (PERSON,)),
    "bronze": LakeTable("bronze/users", _with(BRONZE, PERSON), (PERSON,)),
    "silver": LakeTable("silver/users", _with(SILVER, PERSON), (PERSON,)),
    "users": LakeTable("users/current", _with(USERS, MERGE), (MERGE,)),
}


def write_person_lake(
    spark: SparkSession, landing: DataFrame, root: str, as_of=None, folders: int = PERSON_FOLDERS
) -> None:
    """Build landing, bronze, silver and gold at ``root``, each with that many folders by person."""
    folder = F.pmod(F.xxhash64(F.coalesce(email_key("email"), F.lit(""))), F.lit(folders)).cast("string")
    tables = PERSON_TABLES
    tables["landing"].write(landing.withColumn(PERSON, folder), f"{root}/{tables['landing'].path}")
    # Landing files each belong to one folder, so the next layers need no shuffle.
    bronze = to_bronze(tables["landing"].read(spark, root), keep=[PERSON])
    write_table(bronze, f"{root}/{tables['bronze'].path}", partition_by=[PERSON])
    silver = to_silver(tables["bronze"].read(spark, root), c.run_date(as_of), keep=[PERSON])
    write_table(silver, f"{root}/{tables['silver'].path}", partition_by=[PERSON])
    GOLD_TABLE.write(to_gold(tables["silver"].read(spark, root)), f"{root}/{GOLD_TABLE.path}")


def erase_users(spark: SparkSession, root: str, emails: Iterable[str]) -> DataFrame:
    """Remove every record of ``emails`` from the lake at ``root``.

    E-mails match without regard to case or surrounding white space; NULL and empty ones
    never match.  Gold is summarised again from what is left.  Returns, per store, the
    records before the erasure and those erased; gold counts the records it covers.

    Nothing is erased until all new content is written.  If the job stops after that, the
    next call, whatever its e-mails, first completes the erasure.
    """
    c.start(spark)
    finish_changes(spark, root)
    asked = spark.createDataFrame([(e,) for e in emails], "email string").select(email_key("email").alias("key"))
    # As many rows as the caller has listed.
    keys = [r["key"] for r in asked.where("key IS NOT NULL").distinct().collect()]
    gone = F.coalesce(email_key("email").isin(keys), F.lit(False))
    change = Change(spark, root)
    counts = {name: change.edit(table, mark(gone)) for name, table in PERSON_TABLES.items()}
    users = F.coalesce(F.sum("total_users"), F.lit(0)).alias("n")
    before = GOLD_TABLE.read(spark, root).agg(users).first()["n"]
    if counts["silver"][1]:
        left = PERSON_TABLES["silver"].read(spark, root).where(~gone)
        after = change.replace(GOLD_TABLE, to_gold(left)).agg(users).first()["n"]
    else:
        after = before
    counts["gold"] = before, before - after
    if any(erased for _, erased in counts.values()):
        change.commit()
    return spark.createDataFrame(
        [(store, *n) for store, n in counts.items()], "store string, records_before bigint, records_erased bigint"
    )
