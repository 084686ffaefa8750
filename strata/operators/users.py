"""The current user table: one row per e-mail, merged from landing records.

The key is the e-mail trimmed and lower-cased.  Per key, the landing row
with the latest record time wins (ties: greatest file, then position).
The winner is found with a ``max`` over a struct ordered by those fields,
an aggregate whose partial step runs before the shuffle, so a key holding
a large share of rows costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ages import age_group, age_years
from strata.functions.keys import email_key
from strata.functions.temporal import record_time
from strata.operators.layers import mean_age, to_bronze
from strata.operators.sequences import next_value, previous_value
from strata.schemas import USERS_COLUMNS
from strata.session import ensure_checkpoint_dir

PROFILE_FIELDS = ["nome", "sexo", "endereco", "telefone", "dt_nascimento", "profissao"]


def keyed_records(landing: DataFrame) -> DataFrame:
    """Typed landing rows with their merge key; ``usable`` is false for rows
    without a key or without a parseable record time."""
    bronze = to_bronze(landing, keep=["source_file", "record_pos"])
    key = email_key(F.col("email"))
    return bronze.withColumn("key", key).withColumn(
        "usable", key.isNotNull() & F.col("dt_update").isNotNull()
    )


def winner_struct() -> Column:
    """Ordering of a key's records: time, then file, then position."""
    return F.struct("dt_update", "source_file", "record_pos", *PROFILE_FIELDS)


def latest_per_key(landing: DataFrame) -> DataFrame:
    """The winning landing record of every key: ``key`` and ``w`` (a struct
    of ``dt_update, source_file, record_pos`` and the profile)."""
    rows = keyed_records(landing).where("usable")
    return rows.groupBy("key").agg(F.max(winner_struct()).alias("w"))


def merge_plan(current: DataFrame, landing: DataFrame) -> DataFrame:
    """Current rows fully outer-joined with the winners, with the action of
    each key: ``insert``, ``update`` or ``keep``."""
    return winners_plan(current, latest_per_key(landing))


def winners_plan(current: DataFrame, winners: DataFrame) -> DataFrame:
    """As :func:`merge_plan`, from already computed ``key, w`` winners."""
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in USERS_COLUMNS])
    joined = cur.join(winners, cur["c_email"] == winners["key"], "full_outer")
    action = (
        F.when(F.col("c_email").isNull(), F.lit("insert"))
        .when(F.col("key").isNull(), F.lit("keep"))
        .when(F.col("w.dt_update") > F.col("c_dt_update"), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    return joined.withColumn("action", action)


def merge_users(
    current: DataFrame, landing: DataFrame, merge_id: Column | int, loaded_at: dt.datetime
) -> DataFrame:
    """The merged user table: new keys inserted, keys with a later landing
    record updated (NULLs included), every other row kept as it was."""
    return merge_winners(current, latest_per_key(landing), merge_id, loaded_at)


def merge_winners(
    current: DataFrame, winners: DataFrame, merge_id: Column | int, loaded_at: dt.datetime
) -> DataFrame:
    """As :func:`merge_users`, from already computed ``key, w`` winners."""
    plan = winners_plan(current, winners)
    written = F.col("action") != "keep"
    merge_id = F.lit(merge_id) if isinstance(merge_id, int) else merge_id

    def pick(name: str) -> Column:
        return F.when(written, F.col(f"w.{name}")).otherwise(F.col(f"c_{name}"))

    return plan.select(
        F.coalesce(F.col("c_email"), F.col("key")).alias("email"),
        pick("nome").alias("nome"),
        pick("sexo").alias("sexo"),
        pick("endereco").alias("endereco"),
        pick("telefone").alias("telefone"),
        pick("dt_nascimento").alias("dt_nascimento"),
        pick("profissao").alias("profissao"),
        pick("dt_update").alias("dt_update"),
        F.when(written, F.lit(loaded_at).cast("timestamp")).otherwise(F.col("c_loaded_at")).alias("loaded_at"),
        F.when(written, merge_id.cast("bigint")).otherwise(F.col("c_merge_id")).alias("merge_id"),
    )


def change_counts(current: DataFrame, landing: DataFrame) -> DataFrame:
    """What one merge does: keys inserted, updated, left alone; rows skipped."""
    plan = merge_plan(current, landing)
    counts = plan.agg(
        F.count(F.when(F.col("action") == "insert", F.lit(1))).alias("inserted"),
        F.count(F.when(F.col("action") == "update", F.lit(1))).alias("updated"),
        F.count(F.when(F.col("c_email").isNotNull() & (F.col("action") == "keep"), F.lit(1))).alias(
            "unchanged"
        ),
    )
    skipped = keyed_records(landing).agg(
        F.count(F.when(~F.col("usable"), F.lit(1))).alias("skipped_rows")
    )
    # Two one-row aggregates.
    return counts.crossJoin(skipped)


def demographics(users: DataFrame, as_of) -> DataFrame:
    """People (not records) per age group and sex in a user table."""
    idade = age_years(F.col("dt_nascimento"), as_of)
    aged = users.select(idade.alias("idade"), "sexo").withColumn("grupo_idade", age_group(F.col("idade")))
    return aged.groupBy("grupo_idade", "sexo").agg(
        F.count(F.lit(1)).alias("people"), mean_age().alias("idade_media")
    )


HISTORY_FIELDS = ["nome", "sexo", "endereco", "telefone", "nascimento", "profissao"]


def change_history(landing: DataFrame) -> DataFrame:
    """Each key's profile versions as validity intervals.

    Records are ordered by time, file and position (copies, which share
    their order values, count once); a version starts at the first record and wherever the
    profile (six fields as exact text, NULLs equal) differs from the
    previous record's.  Neighbours are found per (key, hour of record time)
    so that no key is windowed in one task.
    """
    rows = landing.select(
        email_key(F.col("email")).alias("email"),
        record_time(F.col("dt_update")).alias("ts"),
        "source_file",
        "record_pos",
        *HISTORY_FIELDS,
    ).where(F.col("email").isNotNull() & F.col("ts").isNotNull())
    # Copies of a record share its order values, so they sit next to each
    # other, and a copy never differs from its neighbour: no version starts
    # at a copy, and no shuffle is spent removing copies first.
    rows = rows.withColumn("_hour", F.date_trunc("hour", F.col("ts"))).withColumn(
        "_profile", F.struct(*HISTORY_FIELDS)
    )
    # Each neighbour search reads its input twice (rows and bucket edges):
    # checkpoint the inputs so the landing table is scanned once.
    ensure_checkpoint_dir(landing.sparkSession)
    rows = rows.checkpoint()
    order = ["ts", "source_file", "record_pos"]
    with_prev = previous_value(rows, "email", "_hour", order, "_profile", "_prev")
    same = F.lit(True)
    for f in HISTORY_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_prev.{f}"))
    starts = with_prev.where(F.col("_prev").isNull() | ~same).drop("_prev", "_profile").checkpoint()
    with_next = next_value(starts, "email", "_hour", order, "ts", "valid_to")
    return with_next.select(
        "email",
        F.col("ts").alias("valid_from"),
        "valid_to",
        *HISTORY_FIELDS,
        F.col("valid_to").isNull().alias("is_current"),
    )
