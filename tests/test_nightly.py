"""Nightly runs, stopped at several steps and started again.

People and records are made up for the tests.
"""

import datetime as dt

import pytest

from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.operators.quality import split_quarantine
from strata.plans import nightly
from strata.plans.erasure import GOLD_TABLE
from strata.plans.rollback import BRONZE_RUNS, LOG_RUNS
from strata.plans.users import read_users, start_table
from strata.schemas import USERS
from tests.test_changes import AS_OF, Stopped, landing, rows_of, stop_at


def empty_lake(spark, root):
    """A lake without loads that knows one user of each kind of date."""
    for table in (BRONZE_RUNS, LOG_RUNS, nightly.QUARANTINE_RUNS):
        table.write(spark.createDataFrame([], table.schema), f"{root}/{table.path}")
    people = [(e, *[None] * 5, None, at, at, 4) for e, at in (("ana@x.org", dt.datetime(2020, 1, 1)), ("bo@x.org", dt.datetime(2030, 1, 1)))]
    start_table(spark, f"{root}/{nightly.USERS_PATH}", spark.createDataFrame(people, USERS))


def report(df):
    return {r["store"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("step", [2, 4, 7, None])
def test_each_file_is_loaded_once(spark, lake_dir, monkeypatch, step):
    empty_lake(spark, lake_dir)
    records = landing(spark, ["ana@x.org", " Ana@X.org", "bo@x.org", "cy@x.org", None, "bad@x.org"])
    records = records.replace({"2024-01-02 10:00:00": "yesterday"}, subset=["dt_update"])
    fit, held = split_quarantine(records)
    assert held.count() == 2
    stop_at(monkeypatch, step)
    try:
        done = report(nightly.refresh_nightly(spark, records, lake_dir, AS_OF))
        assert done == dict.fromkeys(["bronze", "silver", "gold"], (0, 4, 0)) | {"quarantine": (0, 2, 0), "users": (2, 1, 1)}
    except Stopped:
        stop_at(monkeypatch, None)
        nightly.refresh_nightly(spark, records, lake_dir, AS_OF)
    assert rows_of(BRONZE_RUNS.read(spark, lake_dir).drop("source_file", "run")) == rows_of(to_bronze(fit))
    assert rows_of(GOLD_TABLE.read(spark, lake_dir)) == rows_of(to_gold(to_silver(to_bronze(fit), AS_OF)))
    assert {(r["record_pos"], *r["reasons"]) for r in nightly.QUARANTINE_RUNS.read(spark, lake_dir).collect()} == {(1, "dt_update"), (5, "dt_update")}
    assert sorted(r["source_file"] for r in LOG_RUNS.read(spark, lake_dir).collect()) == ["f0.json", "f1.json", "f2.json"]
    people = {r["email"]: r["merge_id"] for r in read_users(spark, f"{lake_dir}/{nightly.USERS_PATH}").collect()}
    assert people == {"ana@x.org": 5, "bo@x.org": 4, "cy@x.org": 5}
    again = report(nightly.refresh_nightly(spark, records, lake_dir, AS_OF))
    assert {counts[1:] for counts in again.values()} == {(0, 0)}
