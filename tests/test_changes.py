"""Erasures and rollbacks, stopped after every step and started again.

People and records are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.operators.loads import due_rows
from strata.plans import common as c
from strata.plans import erasure, rollback
from strata.schemas import LISTED_LANDING, USERS
from strata.sources import changes
from strata.sources.changes import Change, LakeTable, mark
from strata.sources.tables import write_table

AS_OF = dt.date(2024, 7, 1)


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step):
    """Fail at one of the writes of a change; ``None`` lets all pass."""
    seen = []

    def write(*args, **kwargs):
        seen.append(1)
        if len(seen) - 1 == step:
            raise Stopped
        write_table(*args, **kwargs)

    monkeypatch.setattr(changes, "write_table", write)
    return seen


def landing(spark, emails, file="f{}.json"):
    rows = [
        (file.format(i % 3), i, f"P{i}", "M" if i % 2 else "F", "R. 1", "11 9999-0000", e, None, "1990-01-01", "Dev", f"2024-01-0{i % 4 + 1} 10:00:00")
        for i, e in enumerate(emails)
    ]
    return spark.createDataFrame(rows, LISTED_LANDING)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


COLUMNS = T.StructType().add("v", "integer").add("part", "string")
TABLES = [LakeTable("a", COLUMNS), LakeTable("b", COLUMNS, ("part",))]


def test_a_stop_anywhere_leaves_all_or_nothing(spark, tmp_path, monkeypatch):
    before = [(1, "x"), (2, "x"), (3, "odd / name"), (4, "07")]
    frame = spark.createDataFrame(before, COLUMNS)
    gone = mark(F.col("v").isin(1, 3))

    def run(root):
        change = Change(spark, root)
        for table in TABLES:
            change.edit(table, gone)
        change.commit()

    for step in range(100):
        root = str(tmp_path / str(step))
        for table in TABLES:
            table.write(frame, f"{root}/{table.path}")
        seen = stop_at(monkeypatch, step)
        try:
            run(root)
        except Stopped:
            stop_at(monkeypatch, None)
            changes.finish_changes(spark, root)
        left = [sorted(tuple(r) for r in t.read(spark, root).collect()) for t in TABLES]
        # The manifest is the third write; before it nothing has changed.
        assert left == [sorted(before) if step < 3 else [(2, "x"), (4, "07")]] * 2
        # No staged row is left anywhere below the changes.
        assert step == 0 or spark.read.schema("v int").option("recursiveFileLookup", True).parquet(f"{root}/changes").where("v IS NOT NULL").count() == 0
        if len(seen) <= step:
            break
    assert step > 6


@pytest.mark.parametrize("step", [2, 6, 8, None])
def test_erasure(spark, lake_dir, monkeypatch, step):
    emails = ["ana@x.org", " ANA@X.org\n", None, "", "bo@x.org", "cy@x.org", "bo@x.org", "ana@x.org"]
    records = landing(spark, emails)
    erasure.write_person_lake(spark, records, lake_dir, AS_OF)
    people = [(e, *[None] * 5, None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), 1) for e in ("ana@x.org", "dee@x.org")]
    for version in (0, 1):
        write_table(spark.createDataFrame(people, USERS), f"{lake_dir}/users/current/merge={version}")
    asked = ["Ana@X.org ", "ana@x.org", None, "", "nobody@x.org"]
    stop_at(monkeypatch, step)
    try:
        report = erasure.erase_users(spark, lake_dir, asked)
        counts = {r["store"]: (r["records_before"], r["records_erased"]) for r in report.collect()}
        assert counts == dict.fromkeys(["landing", "bronze", "silver", "gold"], (8, 3)) | {"users": (4, 2)}
    except Stopped:
        stop_at(monkeypatch, None)
        erasure.erase_users(spark, lake_dir, asked)
    left = records.where("email IS NULL OR lower(trim(BOTH ' \n' FROM email)) <> 'ana@x.org'")
    tables = erasure.PERSON_TABLES
    assert rows_of(tables["landing"].read(spark, lake_dir).drop("person")) == rows_of(left)
    assert rows_of(tables["silver"].read(spark, lake_dir).drop("person")) == rows_of(to_silver(to_bronze(left), AS_OF))
    assert rows_of(erasure.GOLD_TABLE.read(spark, lake_dir)) == rows_of(to_gold(to_silver(to_bronze(left), AS_OF)))
    assert [r["email"] for r in tables["users"].read(spark, lake_dir).collect()] == ["dee@x.org"] * 2
    again = erasure.erase_users(spark, lake_dir, asked)
    assert again.agg({"records_erased": "sum"}).first()[0] == 0


@pytest.mark.parametrize("step", [1, 5, 7, None])
def test_rollback(spark, lake_dir, monkeypatch, step):
    records = landing(spark, ["a@x.org"] * 9)
    at = dt.datetime(2024, 2, 1)
    # f0 by runs 11 and 22, f1 by 22 only, f2 by 22 only after a failure.
    log = [(1, "f0.json", "11", "ok"), (2, "f0.json", "22", "ok"), (3, "f1.json", "22", "ok"), (4, "f2.json", "11", "failed"), (5, "f2.json", "22", "ok")]
    log = spark.createDataFrame([(i, "bronze", f, r, 1, s, at, at, r) for i, f, r, s in log], rollback.LOG_RUNS.schema)
    rollback.LOG_RUNS.write(log, f"{lake_dir}/load_log/users")
    run = F.when(F.col("source_file") == "f0.json", "11").otherwise("22")
    bronze = to_bronze(records, keep=["source_file"]).withColumn("run", run)
    rollback.BRONZE_RUNS.write(bronze, f"{lake_dir}/bronze/users")
    silver = to_silver(bronze, AS_OF, keep=["source_file", "run"])
    rollback.SILVER_RUNS.write(silver.select(*rollback.SILVER_RUNS.schema.fieldNames()), f"{lake_dir}/silver/users")
    erasure.GOLD_TABLE.write(to_gold(silver), f"{lake_dir}/gold/users")
    want = rows_of(to_gold(silver.where("source_file = 'f0.json'")))

    assert rollback.roll_back_run(spark, lake_dir, "unknown").agg({"total_users": "sum"}).first()[0] == 9
    stop_at(monkeypatch, step)
    try:
        found = rollback.roll_back_run(spark, lake_dir)
    except Stopped:
        stop_at(monkeypatch, None)
        found = rollback.roll_back_run(spark, lake_dir, "22")
    assert rows_of(found) == want
    assert rows_of(rollback.roll_back_run(spark, lake_dir, "22")) == want
    assert {r["source_file"] for r in rollback.BRONZE_RUNS.read(spark, lake_dir).collect()} == {"f0.json"}
    left = rollback.LOG_RUNS.read(spark, lake_dir)
    assert {(r["load_id"], r["status"]) for r in left.collect()} == {(1, "ok"), (2, "undone"), (3, "undone"), (4, "failed"), (5, "undone")}
    assert {r["source_file"] for r in due_rows(records, left).collect()} == {"f1.json", "f2.json"}


def test_rollback_spares_runs_in_the_same_folder(spark, lake_dir):
    at = dt.datetime(2024, 2, 1)
    log = [(i, "bronze", f"f{i}.json", r, 1, "ok", at, at, "0") for i, r in enumerate(["11", "22", "33"])]
    rollback.LOG_RUNS.write(spark.createDataFrame(log, rollback.LOG_RUNS.schema), f"{lake_dir}/load_log/users")
    bronze = to_bronze(landing(spark, ["a@x.org"] * 9), keep=["source_file"]).withColumn("run", F.lit("0"))
    rollback.BRONZE_RUNS.write(bronze, f"{lake_dir}/bronze/users")
    silver = to_silver(bronze, AS_OF, keep=["source_file", "run"])
    rollback.SILVER_RUNS.write(silver.select(*rollback.SILVER_RUNS.schema.fieldNames()), f"{lake_dir}/silver/users")
    erasure.GOLD_TABLE.write(to_gold(silver), f"{lake_dir}/gold/users")
    found = rollback.roll_back_run(spark, lake_dir, "22")
    assert rows_of(found) == rows_of(to_gold(silver.where("source_file <> 'f1.json'")))
    for table in (rollback.BRONZE_RUNS, rollback.SILVER_RUNS):
        assert {r["source_file"] for r in table.read(spark, lake_dir).collect()} == {"f0.json", "f2.json"}


def test_changes_to_one_folder_are_not_shuffled(spark, lake_dir, monkeypatch):
    shuffled, write = [], LakeTable.write
    table = LakeTable("numbers", T.StructType().add("n", "long").add("part", "string"), ("part",))
    table.write(spark.range(6).selectExpr("id AS n", "CAST(id % 3 AS STRING) AS part"), f"{lake_dir}/numbers")
    monkeypatch.setattr(LakeTable, "write", lambda table, *rest: shuffled.append(table.path) or write(table, *rest))
    for part in ("0", "1"):
        change = Change(spark, lake_dir)
        change.replace(table, spark.createDataFrame([(7 + int(part), part)], table.schema), [part])
        change.commit()
    assert not shuffled
    assert sorted(r["n"] for r in table.read(spark, lake_dir).collect()) == [2, 5, 7, 8]


def test_only_landing_is_shuffled_to_build_the_lake_by_person(spark, small_tables, lake_dir, monkeypatch):
    shuffled, write = [], LakeTable.write

    def noted(table, *rest):
        shuffled.append(table.path)
        write(table, *rest)

    monkeypatch.setattr(LakeTable, "write", noted)
    erasure.write_person_lake(spark, c.landing(spark, small_tables), lake_dir, folders=2)
    assert shuffled == ["landing/users", "gold/users"]
    rows = {name: erasure.PERSON_TABLES[name].read(spark, lake_dir).count() for name in ("landing", "bronze", "silver")}
    assert len(set(rows.values())) == 1
