"""The three lake layers as pure transforms.

* bronze: landing text typed; ``foto`` dropped; every row kept.
* silver: bronze plus ``idade`` and ``grupo_idade`` at a run date.
* gold:   per day, age group and sex, the rounded mean age and row count.

Bronze and silver are narrow projections (no shuffle).  Gold is one hash
aggregate whose partial step runs before the shuffle, so at most a few
rows per (day, group, sex) leave each task whatever the key skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ages import age_group, age_years
from strata.functions.temporal import birth_date, record_day, record_time
from strata.schemas import GOLD_COLUMNS, SILVER_COLUMNS

AsOf = dt.date | str | Column | None


def to_bronze(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type landing records: parse the record time and birth date, drop the
    photo URL, copy the other text unchanged.  ``keep`` names extra columns
    (such as ``source_file``) carried in front."""
    return landing.select(
        *[F.col(c) for c in keep],
        record_time(F.col("dt_update")).alias("dt_update"),
        F.col("email"),
        F.col("endereco"),
        birth_date(F.col("nascimento")).alias("dt_nascimento"),
        F.col("nome"),
        F.col("profissao"),
        F.col("sexo"),
        F.col("telefone"),
    )


def with_age(df: DataFrame, as_of: AsOf, birth: str = "dt_nascimento") -> DataFrame:
    """Add ``idade`` and ``grupo_idade`` computed at ``as_of``."""
    idade = age_years(F.col(birth), as_of)
    return df.withColumn("idade", idade).withColumn("grupo_idade", age_group(F.col("idade")))


def to_silver(bronze: DataFrame, as_of: AsOf = None, keep: Sequence[str] = ()) -> DataFrame:
    """Add age and age group to every bronze row, in silver's column order.

    ``as_of`` is the run's clock; ``None`` takes today's date once for the
    whole query, so a run never mixes two dates.
    """
    return with_age(bronze, as_of).select(*keep, *SILVER_COLUMNS)


def mean_age(age: Column | str = "idade") -> Column:
    """Mean of the non-NULL ages rounded half away from zero to 2 places."""
    return F.round(F.avg(age), 2)


def gold_aggregates() -> list[Column]:
    return [
        mean_age().alias("idade_media"),
        F.count(F.lit(1)).alias("total_users"),
    ]


def to_gold(silver: DataFrame, day: Column | None = None) -> DataFrame:
    """Daily demographics: one row per (day, age group, sex); NULL keys are
    groups of their own and every row is counted."""
    day = record_day(F.col("dt_update")) if day is None else day
    return (
        silver.groupBy(day.alias("dt_base"), F.col("grupo_idade"), F.col("sexo"))
        .agg(*gold_aggregates())
        .select(*GOLD_COLUMNS)
    )


def gold_at_record_time(bronze: DataFrame) -> DataFrame:
    """Gold where each record's age is taken on the day it was made, so past
    days never change from run to run."""
    day = record_day(F.col("dt_update"))
    aged = bronze.withColumn("_day", day).transform(
        lambda d: with_age(d, F.col("_day"))
    )
    return to_gold(aged, F.col("_day"))


def gold_monthly(silver: DataFrame) -> DataFrame:
    """Gold per calendar month (first day of the month of ``dt_update``)."""
    month = F.trunc(F.col("dt_update"), "month")
    return (
        silver.groupBy(month.alias("dt_month"), "grupo_idade", "sexo")
        .agg(*gold_aggregates())
        .select("dt_month", "grupo_idade", "sexo", "idade_media", "total_users")
    )


def gold_weekly(silver: DataFrame) -> DataFrame:
    """Gold per ISO week (the Monday that starts the week of ``dt_update``)."""
    week = F.to_date(F.date_trunc("week", F.col("dt_update")))
    return (
        silver.groupBy(week.alias("dt_week"), "grupo_idade", "sexo")
        .agg(*gold_aggregates())
        .select("dt_week", "grupo_idade", "sexo", "idade_media", "total_users")
    )


def gold_rollup(silver: DataFrame) -> DataFrame:
    """Gold with subtotals per (day, group), per day and overall.

    One ``ROLLUP`` aggregate: Spark expands each row into its four grouping
    sets before the partial aggregate, so it is still one shuffle.
    ``grouping_id`` tells a subtotal's NULL from a NULL key.
    """
    day = record_day(F.col("dt_update")).alias("dt_base")
    level = (
        F.when(F.grouping_id() == 0, F.lit("group"))
        .when(F.grouping_id() == 1, F.lit("day_group"))
        .when(F.grouping_id() == 3, F.lit("day"))
        .otherwise(F.lit("all"))
    )
    return (
        silver.rollup(day, "grupo_idade", "sexo")
        .agg(*gold_aggregates(), level.alias("rollup_level"))
        .select("rollup_level", *GOLD_COLUMNS)
    )

