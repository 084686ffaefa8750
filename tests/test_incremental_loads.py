"""Restarts of the incremental loads: nothing doubled, lost or stale."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from strata.operators.layers import to_gold
from strata.plans import common as c
from strata.plans import loads, users
from strata.schemas import LISTED_LANDING


@pytest.fixture()
def zone(spark, tmp_path):
    """An empty tables folder, and a function that lands made-up files in it."""
    folder = str(tmp_path / "tables")
    spark.createDataFrame([], loads.LOG_SCHEMA).write.parquet(f"{folder}/load_log.parquet")

    def land(name, rows=3, birth="1990-01-01", time="2024-03-05 10:00:00"):
        values = [
            (name, i, "Ana", "F", "Rua 1", "11", f"a{i}@x.com", "f", birth, "dev", time) for i in range(rows)
        ]
        text = "nome sexo endereco telefone email foto nascimento profissao dt_update".replace(" ", " string, ")
        frame = spark.createDataFrame(values, f"source_file string, record_pos int, {text} string")
        frame.select(*LISTED_LANDING.fieldNames()).write.mode("append").parquet(f"{folder}/user_landing.parquet")

    return folder, land


def loaded(df):
    return sorted((r.source_file, r.email) for r in df.select("source_file", "email").collect())


def test_two_stops_with_new_files_between(spark, zone, lake_dir):
    folder, land = zone
    land("a.json")
    loads.incremental_bronze_load(spark, folder, lake=lake_dir, run_id="00000001")
    # The run stopped before it logged; so does the next one.
    shutil.rmtree(f"{lake_dir}/load_log/users/run=00000001")
    land("b.json")
    loads.incremental_bronze_load(spark, folder, lake=lake_dir, run_id="00000002")
    shutil.rmtree(f"{lake_dir}/load_log/users/run=00000002")
    land("c.json")
    rows = loads.incremental_bronze_load(spark, folder, lake=lake_dir)
    assert loaded(rows) == [(f"{f}.json", f"a{i}@x.com") for f in "abc" for i in range(3)]
    log = spark.read.parquet(f"{lake_dir}/load_log/users").collect()
    assert sorted(r.source_file for r in log) == ["a.json", "b.json", "c.json"]
    assert {r.source_file: r.run_id for r in log}["b.json"] == "00000002"


def test_run_ids_are_used_once_and_nothing_due_is_fine(spark, zone, lake_dir):
    folder, land = zone
    land("a.json", rows=0)
    assert loads.incremental_bronze_load(spark, folder, lake=lake_dir).count() == 0
    land("a.json")
    assert loads.incremental_bronze_load(spark, folder, lake=lake_dir, run_id="once").count() == 3
    with pytest.raises(ValueError, match="earlier run"):
        loads.incremental_bronze_load(spark, folder, lake=lake_dir, run_id="once")


@pytest.mark.parametrize("gold_first", [True, False])
def test_both_loads_share_a_lake(spark, zone, lake_dir, gold_first):
    folder, land = zone
    land("a.json")
    jobs = [loads.incremental_bronze_load, lambda *a, **k: loads.gold_incremental_refresh(*a, as_of="2024-07-01", **k)]
    for name in ("b.json", "c.json"):
        results = [job(spark, folder, lake=lake_dir) for job in (jobs[::-1] if gold_first else jobs)]
        bronze, gold = results[::-1] if gold_first else results
        assert bronze.count() == gold.agg(F.sum("total_users")).first()[0]
        land(name)


def test_people_who_change_age_group_leave_the_old_one(spark, zone, lake_dir):
    folder, land = zone
    land("a.json", birth="2006-09-01")
    loads.gold_incremental_refresh(spark, folder, as_of="2024-07-01", lake=lake_dir)
    land("b.json", birth="2006-09-01")
    gold = loads.gold_incremental_refresh(spark, folder, as_of="2025-07-01", lake=lake_dir)
    want = to_gold(c.silver(spark, folder, "2025-07-01"))
    assert sorted(map(tuple, gold.collect())) == sorted(map(tuple, want.collect()))
    assert gold.count() == 1


def test_load_time_does_not_depend_on_the_local_zone(spark, tables, lake_dir, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        rows = users.users_upsert(spark, tables, lake=lake_dir)
        seconds = rows.agg(F.max(F.unix_timestamp("loaded_at"))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(seconds - dt.datetime.now(dt.timezone.utc).timestamp()) < 600
