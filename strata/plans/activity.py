"""What users do: who is active, who returns, who made a visit, and who signed up."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.ages import age_group, age_years
from strata.functions.keys import email_key
from strata.functions.temporal import birth_date, record_time
from strata.operators.matching import match_people
from strata.operators.sequences import latest_value
from strata.plans import common as c
from strata.sources.inputs import read_input, users_current
from strata.sources.tables import read_table, write_table

# 2**14 registers estimate distinct users within about 1 %.
SKETCH_SIZE = 14
LOAD = "load"
WEEK, MONTH = 7, 30
PROFILE = ["sexo", "profissao", "endereco"]


def active_records(landing: DataFrame) -> DataFrame:
    """``(key, time)`` of the records that have an e-mail and a time."""
    rows = landing.select(email_key("email").alias("key"), record_time(F.col("dt_update")).alias("time"))
    return rows.where("key IS NOT NULL AND time IS NOT NULL")


def add_daily_summaries(landing: DataFrame, path: str, load: str | None = None) -> None:
    """Add new landing records to the table of daily summaries at ``path``.

    Each day gets a sketch of the users seen on it.  Sketches of one day from several
    loads are merged when read, so earlier records are never read again, and a record
    added twice changes nothing.  A ``load`` given again replaces its summaries.
    """
    users = active_records(landing).groupBy(F.to_date("time").alias("dt_base"))
    sketches = users.agg(F.hll_sketch_agg("key", F.lit(SKETCH_SIZE)).alias("users"))
    named = sketches.withColumn(LOAD, F.lit(load or uuid.uuid4().hex))
    write_table(named, path, partition_by=[LOAD], partition_mode="dynamic")


def distinct_users(spark: SparkSession, path: str, first: dt.date | str, last: dt.date | str) -> int:
    """Estimated distinct users from ``first`` to ``last``, from the summaries alone."""
    days = read_table(spark, path).where(F.col("dt_base").between(c.run_date(first), c.run_date(last)))
    users = days.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n"))
    return users.first()["n"] or 0


def active_users(summaries: DataFrame) -> DataFrame:
    """For every summarised day the estimated users of the 7 and 30 days that end with it."""
    days = summaries.groupBy("dt_base").agg(F.hll_union_agg("users").alias("users"))
    # Every day counts for itself and the days after it: 30 small rows for each.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("ahead")
    counted = days.select(F.col("dt_base").alias("day"), "users", ahead).select(
        F.date_add("day", F.col("ahead")).alias("dt_base"), "ahead", "users"
    )
    week = F.hll_union_agg(F.when(F.col("ahead") < WEEK, F.col("users")))
    windows = counted.groupBy("dt_base").agg(
        F.hll_sketch_estimate(week).alias("users_7d"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_30d")
    )
    return windows.join(days.select("dt_base"), "dt_base", "left_semi")


def rolling_active_users(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Weekly and monthly active users per day, from stored daily summaries."""
    c.start(spark)
    path = c.layer_path(c.lake_root(spark, lake, "activity"), "summaries", "daily_users")
    add_daily_summaries(c.landing(spark, tables_dir), path)
    return active_users(read_table(spark, path))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first record, the share of its users active in each later month."""
    c.start(spark)
    month = F.to_date(F.date_trunc("month", "time"))
    # A user has one entry per month, however many records.
    users = active_records(c.landing(spark, tables_dir)).groupBy("key").agg(F.collect_set(month).alias("months"))
    active = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_users"))
    # One row per month.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_users").alias("cohort_users"))
    return counts.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def profiles_at(visits: DataFrame, landing: DataFrame) -> DataFrame:
    """Every visit with its user's latest record at or before it.

    Visits and records of one user are put in one order, hour by hour, so that a user with
    a large share of all rows is spread over many tasks.
    """
    asked = visits.select("visit_id", "visited_at", email_key("email").alias("email"))
    born = birth_date(F.col("nascimento"))
    records = landing.select(
        email_key("email").alias("email"), record_time(F.col("dt_update")).alias("time"), "source_file", "record_pos",
        F.struct(record_time(F.col("dt_update")).alias("profile_time"), *PROFILE, born.alias("born")).alias("profile"),
    ).where("email IS NOT NULL AND time IS NOT NULL")
    # At equal times records come first.
    events = records.withColumn("visit", F.lit(0)).unionByName(
        asked.where("email IS NOT NULL").select("email", F.col("visited_at").alias("time"), "visit_id", F.lit(1).alias("visit")),
        allowMissingColumns=True,
    )
    events = events.withColumn("hour", F.date_trunc("hour", "time"))
    found = latest_value(events, "email", "hour", ["time", "visit", "source_file", "record_pos"], "profile", "known")
    with_key = found.where("visit = 1").select("visit_id", F.col("time").alias("visited_at"), "email", "known")
    every = with_key.unionByName(asked.where("email IS NULL"), allowMissingColumns=True)
    age = age_years(F.col("known.born"), F.to_date("visited_at"))
    return every.select(
        "visit_id", "visited_at", "email", "known.profile_time", *[f"known.{p}" for p in PROFILE],
        age.alias("idade"), F.when(F.col("known").isNotNull(), age_group(age)).alias("grupo_idade"),
    )


def visit_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with the profile that its user had at that moment."""
    c.start(spark)
    return profiles_at(read_input(spark, tables_dir, "app_visits"), c.landing(spark, tables_dir))


def signup_user_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing user behind each sign-up typed at a desk, found without its e-mail."""
    c.start(spark)
    typed = read_input(spark, tables_dir, "desk_signups").drop("email")
    return match_people(typed, users_current(spark, tables_dir), "signup_id", "email")


# --- DuckDB SQL stating each job's result -------------------------------
_ACTIVE = f"""active AS (SELECT DISTINCT {c.email_key_sql('email')} AS key, CAST({c.time_sql('dt_update')} AS DATE) AS day
                   FROM user_landing WHERE {c.email_key_sql('email')} IS NOT NULL AND {c.time_sql('dt_update')} IS NOT NULL)"""

# Exact counts, which the job estimates.
ROLLING_ACTIVE_USERS_SQL = f"""WITH {_ACTIVE}, days AS (SELECT DISTINCT day FROM active)
SELECT d.day AS dt_base, count(DISTINCT key) FILTER (WHERE a.day > d.day - 7) AS users_7d, count(DISTINCT key) AS users_30d
  FROM days d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""

USER_RETENTION_COHORTS_SQL = f"""WITH {_ACTIVE},
months AS (SELECT DISTINCT key, CAST(date_trunc('month', day) AS DATE) AS month FROM active),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY key) AS cohort_month FROM months),
counts AS (SELECT cohort_month, month, count(*) AS active_users FROM cohorts GROUP BY ALL),
sizes AS (SELECT cohort_month, active_users AS cohort_users FROM counts WHERE month = cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       active_users, active_users / cohort_users AS retention
  FROM counts JOIN sizes USING (cohort_month)"""

VISIT_USER_PROFILES_SQL = f"""
WITH records AS (SELECT {c.email_key_sql('email')} AS key, {c.time_sql('dt_update')} AS time, {c.birth_sql('nascimento')} AS born,
                        source_file, record_pos, sexo, profissao, endereco FROM user_landing),
     visits AS (SELECT visit_id, CAST(visited_at AS TIMESTAMP) AS visited_at, {c.email_key_sql('email')} AS key FROM app_visits),
     found AS (SELECT v.visit_id, arg_max(r, (r.time, r.source_file, r.record_pos)) AS r
                 FROM visits v JOIN records r ON r.key = v.key AND r.time <= v.visited_at GROUP BY ALL),
     aged AS (SELECT v.*, f.r, {c.age_sql('f.r.born', 'CAST(v.visited_at AS DATE)')} AS idade
                FROM visits v LEFT JOIN found f USING (visit_id))
SELECT visit_id, visited_at, key AS email, r.time AS profile_time, r.sexo, r.profissao, r.endereco, idade,
       CASE WHEN r IS NOT NULL THEN {c.group_sql('idade')} END AS grupo_idade FROM aged"""
