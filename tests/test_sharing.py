"""The mirror's reconciliation and the pseudonymised layer; records are made up."""

import json

import pytest

from strata.operators import mirror as mi
from strata.plans import common as c
from strata.plans import sharing
from strata.schemas import LANDING_FIELDS, LISTED_LANDING
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_as_sql(spark, tables, folder, lake_dir):
    found = sharing.landing_mirror_reconciliation(spark, tables.replace("sf0.01", folder), lake_dir)
    assert_same_rows(found, tables.replace("sf0.01", folder), sharing.LANDING_MIRROR_RECONCILIATION_SQL)
    lone = spark.read.parquet(f"{lake_dir}/differences/mirror")
    sides = found.where("state = 'different'").selectExpr("sum(folder_records + mirror_records - 2 * matching)").first()[0]
    assert lone.count() == (sides or 0)


def test_states_of_hand_made_files(spark):
    def record(**values):
        return {f: values.get(f) for f in LANDING_FIELDS}

    a, b = record(nome="A"), record(nome="null", sexo="M")
    listed = [("same", a), ("same", b), ("same", a), ("lost", a), ("cut", a), ("diff", a), ("diff", b), ("none", a)]
    landing = spark.createDataFrame([(f, i, *r.values()) for i, (f, r) in enumerate(listed)], LISTED_LANDING)
    bodies = [("same", [b, a]), ("gone", [a]), ("diff", [{"nome": "A"}, {"sexo": "M"}, 1]), ("none", [])]
    rows = [(f, json.dumps(v)) for f, v in bodies] + [("cut", json.dumps([a])[:-1])]
    mirror = spark.createDataFrame(rows, "source_file string, body string")
    records = mi.zone_records(landing, mirror)
    files = mi.reconcile(records, mirror)
    assert {tuple(r) for r in files.collect()} == {
        ("same", 2, 2, 2, "equal"), ("lost", 1, 0, 0, "not_mirrored"), ("cut", 1, 0, 0, "unreadable"),
        ("gone", 0, 1, 0, "not_in_folder"), ("diff", 2, 2, 1, "different"), ("none", 1, 0, 0, "different"),
    }
    lone = {(r["source_file"], r["zone"], r["nome"], r["sexo"]) for r in mi.one_sided_records(records, files).collect()}
    assert lone == {("diff", "folder", "null", "M"), ("diff", "mirror", None, "M"), ("none", "folder", "A", None)}


def test_tokens(spark, small_tables):
    shared = sharing.silver_pseudonymized(spark, small_tables, "made-up secret", "2024-07-01")
    assert shared.columns == sharing.SHARED_COLUMNS
    silver = c.silver(spark, small_tables, "2024-07-01")
    rest = [col for col in shared.columns if col != "user_token"]
    assert shared.select(*rest).exceptAll(silver.select(*rest)).count() == 0 and shared.count() == silver.count()

    def tokens(secret):
        keys = silver.select(sharing.email_key("email").alias("k"))
        made = keys.select("k", sharing.token(keys["k"], secret).alias("t")).distinct()
        assert secret not in made._jdf.queryExecution().toString()
        return {r["k"]: r["t"] for r in made.collect()}

    one, two = tokens("made-up secret"), tokens("another made-up secret")
    assert one[None] is None and set(one) == set(two)
    assert {r["user_token"] for r in shared.select("user_token").distinct().collect()} == set(one.values())
    people = [k for k in one if k]
    assert len({one[k] for k in people} | {two[k] for k in people}) == 2 * len(people)
    with pytest.raises(ValueError):
        sharing.silver_pseudonymized(spark, small_tables, "")
