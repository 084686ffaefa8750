"""Writes, overwrites, versions, restarts and merges of lake tables."""

import os
import re
import shutil

import pytest

from strata.operators import loads as ld
from strata.operators.layers import to_gold, to_silver
from strata.plans import loads, refresh, users
from strata.plans import common as c
from strata.schemas import BRONZE_COLUMNS
from strata.sources.inputs import load_log, users_current
from strata.sources.tables import file_metrics, read_table


def test_gold_partitions_replaced_and_values_survive(spark, tables, lake_dir):
    gold = lake_mod_gold(spark, tables, lake_dir)
    days = {r.dt_base for r in gold.select("dt_base").distinct().collect()}
    assert all(d is None or d.year == 2024 for d in days)
    assert None in days
    assert gold.where("grupo_idade = 'Criança'").count() > 0
    listed = os.listdir(f"{lake_dir}/gold/users")
    assert not any(name.startswith("dt_base=2023") for name in listed)


def lake_mod_gold(spark, tables, root):
    """Gold written over an earlier gold of other days."""
    people = users_current(spark, tables).select(*BRONZE_COLUMNS)
    refresh.write_gold(to_gold(to_silver(people, c.run_date(None))), root)
    assert any(name.startswith("dt_base=2023") for name in os.listdir(f"{root}/gold/users"))
    return refresh.silver_to_gold(spark, tables, lake=root)


def test_gold_is_written_by_several_tasks(spark, tables, lake_dir):
    lake_mod_gold(spark, tables, lake_dir)
    # Data files are named after the task that wrote them.
    files = {re.match(r"part-(\d+)", f)[1] for _, _, names in os.walk(f"{lake_dir}/gold/users") for f in names if f.endswith(".parquet")}
    assert len(files) > 1


def test_load_metrics_count_written_files(spark, tables, lake_dir):
    gold = lake_mod_gold(spark, tables, lake_dir)
    m = file_metrics(spark, f"{lake_dir}/gold/users").first()
    pairs = gold.select("dt_base", "grupo_idade").distinct().count()
    assert m.row_count == gold.count() and m.files >= pairs and m.bytes > 0


def test_full_refresh_rerun_is_idempotent(spark, tables, lake_dir):
    a = refresh.full_refresh(spark, tables, as_of="2024-07-01", lake=lake_dir).collect()
    b = refresh.full_refresh(spark, tables, as_of="2024-07-01", lake=lake_dir).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_incremental_load_restart_loads_each_file_once(spark, tables, lake_dir):
    first = loads.incremental_bronze_load(spark, tables, lake=lake_dir, run_id="0000aaaa")
    n = first.count()
    own_log = read_table(spark, f"{lake_dir}/load_log/users")
    assert own_log.count() == first.select("source_file").distinct().count()
    # A stop between committing the rows and logging them: the log is lost.
    shutil.rmtree(f"{lake_dir}/load_log")
    again = loads.incremental_bronze_load(spark, tables, lake=lake_dir, run_id="0000bbbb")
    assert again.count() == n
    repaired = read_table(spark, f"{lake_dir}/load_log/users")
    assert repaired.count() == first.select("source_file").distinct().count()
    assert loads.incremental_bronze_load(spark, tables, lake=lake_dir).count() == n
    due = ld.due_rows(c.landing(spark, tables), load_log(spark, tables)).count()
    assert n == due


def test_users_upsert_rerun_changes_nothing(spark, tables, lake_dir):
    first = users.users_upsert(spark, tables, lake=lake_dir).collect()
    second = users.users_upsert(spark, tables, lake=lake_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def _data_files(root):
    out = set()
    for folder, _dirs, files in os.walk(root):
        out |= {os.path.join(folder, f) for f in files if f.endswith(".parquet")}
    return out


def test_gold_refresh_touches_only_new_days(spark, tables, lake_dir):
    first = loads.gold_incremental_refresh(spark, tables, as_of="2024-07-01", lake=lake_dir)
    files = _data_files(f"{lake_dir}/gold/users_by_day")
    rows = sorted(map(tuple, first.collect()), key=str)
    # Every landing file is now logged: a second refresh has no day to touch.
    second = loads.gold_incremental_refresh(spark, tables, as_of="2024-07-01", lake=lake_dir)
    assert _data_files(f"{lake_dir}/gold/users_by_day") == files
    assert sorted(map(tuple, second.collect()), key=str) == rows


def test_merge_audit_agrees_with_change_counts(spark, tables, lake_dir):
    audit = users.user_merge_audit(spark, tables, lake=lake_dir).collect()
    counts = users.upsert_change_counts(spark, tables).first()
    assert [(r.merge, r.inserted, r.updated, r.unchanged) for r in audit] == [
        (1, counts.inserted, counts.updated, counts.unchanged)
    ]
    # A rerun writes version 2 and changes no row.
    base = f"{lake_dir}/users/current"
    users.merge_into(spark, base, c.landing(spark, tables))
    again = {r.merge: r for r in users.merge_audit(spark, base).collect()}
    assert again[2].inserted == 0 and again[2].updated == 0 and again[2].merge_id is None
