import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import matching
from strata.operators.matching import match_people, name_key
from strata.plans import activity as ac
from strata.plans import common as c
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(ac.user_retention_cohorts, ac.USER_RETENTION_COHORTS_SQL), (ac.visit_user_profiles, ac.VISIT_USER_PROFILES_SQL)])
def test_as_sql(spark, tables, folder, job, sql):
    folder = tables.replace("sf0.01", folder)
    assert_same_rows(job(spark, folder), folder, sql)


def near(estimate, exact):
    return abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_active_users_from_summaries(spark, tables, tmp_path):
    exact = {r[0]: r[1:] for r in duckdb_rows(tables, ac.ROLLING_ACTIVE_USERS_SQL)}
    path = str(tmp_path / "daily")
    landing = c.landing(spark, tables)
    late = F.col("source_file") > "output_2024_04"
    ac.add_daily_summaries(landing.where(~late), path, "first")
    for _ in range(2):  # the second time replaces the first
        ac.add_daily_summaries(landing.where(late), path, "second")
    for found in (ac.active_users(spark.read.parquet(path)), ac.rolling_active_users(spark, tables)):
        rows = {r["dt_base"]: (r["users_7d"], r["users_30d"]) for r in found.collect()}
        assert set(rows) == set(exact)
        assert all(near(a, b) for day in exact for a, b in zip(rows[day], exact[day], strict=True))
    day = dt.date(2024, 5, 10)
    assert near(ac.distinct_users(spark, path, day - dt.timedelta(6), day), exact[day][0])
    assert ac.distinct_users(spark, path, "1999-01-01", "1999-02-01") == 0


def test_signups_find_their_users(spark, tables):
    found = ac.signup_user_matching(spark, tables)
    typed = spark.read.parquet(f"{tables}/desk_signups.parquet").withColumnRenamed("email", "own")
    rows = found.join(typed, "signup_id").collect()
    assert len(rows) == typed.count()
    users = {r["email"] for r in spark.read.parquet(f"{tables}/users_current.parquet").select("email").collect()}
    tested = [r for r in rows if (r["own"] or "").strip() and r["nome"] and r["dt_nascimento"] and r["telefone"]]
    given = [r for r in tested if r["email"]]
    right = [r for r in given if r["email"] == r["own"].strip().lower()]
    assert len(right) >= 0.95 * len(given)
    assert len(right) >= 0.9 * len([r for r in tested if r["own"].strip().lower() in users])


PEOPLE = "id string, nome string, dt_nascimento date, telefone string"


def test_planted_misspellings(spark):
    # Made-up people, each typed once with a slip in every field.
    rng = random.Random(4)
    first, last = ["Ana", "João", "Zuleica", "Caio", "Íris", "Davi"], ["Rocha", "Leitão", "Gusmão", "Paiva", "Serrano", "Holanda"]
    known, typed = [], []
    for i in range(400):
        name = f"{rng.choice(first)} {rng.choice(last)} {rng.choice(last)}"
        born = dt.date(1940, 1, 1) + dt.timedelta(rng.randrange(25_000))
        phone = f"({rng.randint(11, 99)}) 9{rng.randrange(10**8):08d}"
        known.append((f"k{i}", name, born, phone))
        if i < 150:
            at = rng.randrange(1, len(name) - 1)
            slip = rng.choice([name.upper(), name[:at] + name[at + 1 :], name.rsplit(" ", 1)[0]])
            other = dt.date(born.year - 1, born.month, min(born.day, 28)) if i % 4 == 0 and born.day <= 28 else born
            typed.append((f"t{i}", slip, other, phone if i % 3 else phone[:-1] + "0"))
    typed += [("new", "Bento Novais", dt.date(1990, 1, 1), "(10) 900000000"), ("none", None, None, None)]
    found = match_people(spark.createDataFrame(typed, PEOPLE).withColumnRenamed("id", "typed"), spark.createDataFrame(known, PEOPLE), "typed", "id").collect()
    rows = {r["typed"]: r["id"] for r in found}
    assert len(found) == len(typed) and rows["new"] is None and rows["none"] is None
    right = sum(rows[f"t{i}"] == f"k{i}" for i in range(150))
    assert right >= 140 and sum(v is not None for v in rows.values()) - right <= 5


def test_pairs_count_once_and_are_kept_by_grade(spark, monkeypatch):
    # Made-up people who share many keys; those of more than 40 people are not used.
    monkeypatch.setattr(matching, "MAX_SHARED", 40)
    rng = random.Random(1)
    make = lambda tag, n: [
        (f"{tag}{i}", rng.choice("AB") + "na", dt.date(2000, rng.randint(1, 3), rng.randint(1, 3)), f"1199{rng.randint(10, 13)}{rng.randint(0, 3)}555{rng.randint(0, 9)}")
        for i in range(n)
    ]
    typed, known = make("t", 30), make("k", 600)

    def keys(person, dates):
        _, name, _, phone = person
        return {*((d, name[0]) for d in dates), *((d, phone[-4:]) for d in dates), "s" + phone[:6], "e" + phone[-6:]}

    own = {p[0]: keys(p, [p[2]]) for p in known}
    shared = Counter(k for found in own.values() for k in found)
    slips = lambda d: [d, dt.date(d.year, d.day, d.month), dt.date(d.year + 1, d.month, d.day)]
    pairs = sum(any(shared[k] <= 40 for k in keys(t, slips(t[2])) & found) for t in typed for found in own.values())
    assert 0 < pairs < len(typed) * len(known)

    kept, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: kept.append(checkpoint(df)) or kept[-1])
    match_people(spark.createDataFrame(typed, PEOPLE).withColumnRenamed("id", "typed"), spark.createDataFrame(known, PEOPLE), "typed", "id").collect()
    assert kept[0].agg(F.sum("n")).first()[0] == pairs
    assert kept[0].count() < pairs / 2


def test_name_key(spark):
    names = spark.createDataFrame([("Dr. JOÃO  da Silva ",), ("Sra. Ana",), (" ",), (None,)], "n string")
    assert [r[0] for r in names.select(name_key(names["n"])).collect()] == ["joao da silva", "ana", None, None]
