"""Report jobs over the layers, computed in memory from the input tables.

None of these writes a layer; each is one scan of the landing table and
one or two aggregates whose partial step runs before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.ages import age_group, age_years, days_between
from strata.functions.keys import email_key
from strata.functions.temporal import birth_date, record_day, record_time
from strata.operators import layers, profiles
from strata.plans import common as c
from strata.schemas import GOLD_COLUMNS, GOLD_KEYS

# Default clocks of the comparison jobs: a run date and one a year later.
YEAR_LATER = dt.timedelta(days=365)

# Default back-fill: the seven daily runs of the last week of June 2024.
DEFAULT_SERIES = [dt.date(2024, 6, 24) + dt.timedelta(days=i) for i in range(7)]

# The load-test account that holds a large share of landing rows.
TEST_EMAIL = "teste@example.com"


def _unique_records(df: DataFrame) -> DataFrame:
    """Rows listed twice are identical copies: keep one per (file, position)."""
    return df.dropDuplicates(["source_file", "record_pos"])


def bronze_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze layer computed in memory, without writing it."""
    c.start(spark)
    return c.bronze(spark, tables_dir)


def silver_users(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The silver layer computed in memory at ``as_of``."""
    c.start(spark)
    return c.silver(spark, tables_dir, as_of)


def gold_users(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The gold layer computed in memory at ``as_of``."""
    c.start(spark)
    return layers.to_gold(c.silver(spark, tables_dir, as_of))


def temporal_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing record's time and birth date parsed from text, and its day."""
    c.start(spark)
    rec = _unique_records(c.landing(spark, tables_dir))
    ts = record_time("dt_update")
    return rec.select(
        "source_file",
        "record_pos",
        F.col("dt_update").alias("dt_update_text"),
        ts.alias("dt_update"),
        record_day(ts).alias("dt_base"),
        F.col("nascimento").alias("nascimento_text"),
        birth_date(F.col("nascimento")).alias("dt_nascimento"),
    )


def age_years_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Days lived and age in whole years at ``as_of`` for every landing record."""
    c.start(spark)
    run = c.run_date(as_of)
    rec = _unique_records(c.bronze(spark, tables_dir, keep=["source_file", "record_pos"]))
    return rec.select(
        "source_file",
        "record_pos",
        "dt_nascimento",
        days_between(F.col("dt_nascimento"), run).alias("days"),
        age_years(F.col("dt_nascimento"), run).alias("idade"),
    )


def age_groups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per age group: rows, rows with an age, and the age range."""
    c.start(spark)
    return (
        c.silver(spark, tables_dir, as_of)
        .groupBy("grupo_idade")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("idade").alias("with_age"),
            F.min("idade").alias("min_idade"),
            F.max("idade").alias("max_idade"),
        )
    )


def age_histogram(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows at each whole age (NULL included) and their share of all rows."""
    c.start(spark)
    hist = c.silver(spark, tables_dir, as_of).groupBy("idade").agg(
        F.count(F.lit(1)).alias("records")
    )
    # One row: the total is a single-row aggregate, safe to broadcast.
    total = hist.agg(F.sum("records").alias("_all"))
    return hist.crossJoin(F.broadcast(total)).select(
        "idade", "records", (F.col("records") / F.col("_all")).cast("double").alias("share")
    )


def gold_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gold per calendar month, age group and sex."""
    c.start(spark)
    return layers.gold_monthly(c.silver(spark, tables_dir, as_of))


def gold_weekly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gold per ISO week, age group and sex."""
    c.start(spark)
    return layers.gold_weekly(c.silver(spark, tables_dir, as_of))


def gold_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gold with per-day-and-group, per-day and overall subtotals."""
    c.start(spark)
    return layers.gold_rollup(c.silver(spark, tables_dir, as_of))


def daily_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: rows, distinct e-mails and the busiest e-mail's share."""
    c.start(spark)
    return profiles.daily_user_counts(c.landing(spark, tables_dir))


def approx_distinct_emails_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: rows and a sketch estimate of distinct e-mails."""
    c.start(spark)
    return profiles.approx_distinct_emails_daily(c.landing(spark, tables_dir))


def approx_age_quantiles(
    spark: SparkSession, tables_dir: str, as_of=None, accuracy: int = 10_000
) -> DataFrame:
    """Per (age group, sex): ages known, and approximate median and 90th
    percentile age.  A rank error of ``1 / accuracy`` of the group size is
    guaranteed by the Greenwald-Khanna summary behind ``percentile_approx``."""
    c.start(spark)
    q = F.percentile_approx("idade", [0.5, 0.9], accuracy)
    return (
        c.silver(spark, tables_dir, as_of)
        .groupBy("grupo_idade", "sexo")
        .agg(F.count("idade").alias("ages"), q.alias("_q"))
        .select(
            "grupo_idade",
            "sexo",
            "ages",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def _aged_twice(bronze: DataFrame, a: dt.date, b: dt.date) -> DataFrame:
    return bronze.select(
        record_day(F.col("dt_update")).alias("dt_base"),
        "sexo",
        age_years(F.col("dt_nascimento"), a).alias("idade_a"),
        age_years(F.col("dt_nascimento"), b).alias("idade_b"),
    ).select(
        "*",
        age_group(F.col("idade_a")).alias("group_a"),
        age_group(F.col("idade_b")).alias("group_b"),
    )


def gold_between_runs(
    spark: SparkSession, tables_dir: str, as_of_a=None, as_of_b=None
) -> DataFrame:
    """Gold at two run dates side by side, flagging the groups that change.

    One scan: each bronze row is aged at both dates and expanded into its
    two (date, group) entries, then one aggregate builds both golds, so NULL
    keys match without a null-safe join.
    """
    c.start(spark)
    a = c.run_date(as_of_a)
    b = c.run_date(as_of_b) if as_of_b is not None else a + YEAR_LATER
    aged = _aged_twice(c.bronze(spark, tables_dir), a, b)
    entries = aged.select(
        "dt_base",
        "sexo",
        F.explode(
            F.array(
                F.struct(F.lit("a").alias("run"), F.col("group_a").alias("g"), F.col("idade_a").alias("i")),
                F.struct(F.lit("b").alias("run"), F.col("group_b").alias("g"), F.col("idade_b").alias("i")),
            )
        ).alias("e"),
    ).select("dt_base", F.col("e.g").alias("grupo_idade"), "sexo", "e.run", "e.i")

    def users(run):
        return F.count(F.when(F.col("run") == run, F.lit(1)))

    def mean(run):
        return F.round(F.avg(F.when(F.col("run") == run, F.col("i"))), 2)

    both = entries.groupBy(*GOLD_KEYS).agg(
        users("a").alias("users_a"),
        users("b").alias("users_b"),
        mean("a").alias("mean_a"),
        mean("b").alias("mean_b"),
    )
    changed = (F.col("users_a") != F.col("users_b")) | ~F.col("mean_a").eqNullSafe(F.col("mean_b"))
    return both.select("*", changed.alias("changed"))


def age_band_transitions(
    spark: SparkSession, tables_dir: str, as_of_a=None, as_of_b=None
) -> DataFrame:
    """Rows per (group at date a, group at date b), equal pairs included."""
    c.start(spark)
    a = c.run_date(as_of_a)
    b = c.run_date(as_of_b) if as_of_b is not None else a + YEAR_LATER
    return (
        _aged_twice(c.bronze(spark, tables_dir), a, b)
        .groupBy("group_a", "group_b")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def gold_as_of_series(
    spark: SparkSession, tables_dir: str, as_of_dates: Sequence[dt.date | str] = DEFAULT_SERIES
) -> DataFrame:
    """Gold recomputed at each of a list of run dates, in one pass.

    Each bronze row is expanded into one entry per date (the list is a
    small parameter), and a single aggregate keyed by date builds every
    gold, instead of one scan per date.
    """
    c.start(spark)
    dates = sorted({c.run_date(d) for d in as_of_dates})
    bronze = c.bronze(spark, tables_dir)
    per_date = bronze.select(
        F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of"), *bronze.columns
    )
    aged = layers.with_age(per_date, F.col("as_of"))
    return (
        aged.groupBy("as_of", record_day(F.col("dt_update")).alias("dt_base"), "grupo_idade", "sexo")
        .agg(*layers.gold_aggregates())
        .select("as_of", *GOLD_COLUMNS)
    )


def hot_key_gold(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    test_email: str = TEST_EMAIL,
    mode: str = "without",
) -> DataFrame:
    """Gold over only the load-test account's rows, or without them."""
    if mode not in ("only", "without"):
        raise ValueError("mode must be 'only' or 'without'")
    c.start(spark)
    rows = c.landing(spark, tables_dir)
    belongs = F.coalesce(email_key("email") == F.lit(test_email.strip().lower()), F.lit(False))
    rows = rows.where(belongs if mode == "only" else ~belongs)
    return layers.to_gold(layers.to_silver(layers.to_bronze(rows), c.run_date(as_of)))


def gold_age_at_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with each record aged on the day it was made."""
    c.start(spark)
    return layers.gold_at_record_time(c.bronze(spark, tables_dir))


def users_per_landing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, positions, record-time span and write time."""
    c.start(spark)
    return profiles.per_file_summary(c.landing(spark, tables_dir))


def top_emails(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` e-mails with the most landing rows."""
    c.start(spark)
    return profiles.top_emails(c.landing(spark, tables_dir), k)


def late_arriving_records(
    spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600
) -> DataFrame:
    """Per day: records that reached the landing zone late."""
    c.start(spark)
    return profiles.late_arrivals(c.landing(spark, tables_dir), threshold_seconds)


def sampled_gold_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42, as_of=None
) -> DataFrame:
    """Daily gold counts estimated from a Bernoulli sample of landing rows.

    Each row is kept with probability ``fraction`` by a hash of the seed, its
    file's name and its place in the file, so one seed always keeps the same
    rows however the scan is split.  Counts are scaled by ``1 / fraction``.
    """
    c.start(spark)
    row = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    kept = c.landing(spark, tables_dir).where(F.pmod(row, F.lit(10**9)) < F.lit(fraction * 10**9))
    silver = layers.to_silver(layers.to_bronze(kept), c.run_date(as_of))
    return (
        silver.groupBy(record_day(F.col("dt_update")).alias("dt_base"), "grupo_idade", "sexo")
        .agg(F.count(F.lit(1)).alias("sample_rows"))
        .select(
            *GOLD_KEYS,
            (F.col("sample_rows") / F.lit(fraction)).cast("double").alias("est_users"),
            "sample_rows",
        )
    )


# --- DuckDB SQL stating each job's result -------------------------------
_B = c.BRONZE_SQL_CTE
_S = c.SILVER_SQL_CTE

TEMPORAL_PARSING_SQL = f"""
SELECT DISTINCT source_file, record_pos, dt_update AS dt_update_text,
       {c.time_sql('dt_update')} AS dt_update,
       CAST({c.time_sql('dt_update')} AS DATE) AS dt_base,
       nascimento AS nascimento_text, {c.birth_sql('nascimento')} AS dt_nascimento
  FROM user_landing"""

AGE_YEARS_SQL = f"""WITH {_B}
SELECT DISTINCT source_file, record_pos, dt_nascimento,
       CAST(date_diff('day', dt_nascimento, {c.SQL_RUN_DATE}) AS INTEGER) AS days,
       {c.age_sql('dt_nascimento', c.SQL_RUN_DATE)} AS idade
  FROM bronze"""

AGE_GROUPS_SQL = f"""WITH {_B}, {_S}
SELECT grupo_idade, CAST(count(*) AS BIGINT) AS records, CAST(count(idade) AS BIGINT) AS with_age,
       min(idade) AS min_idade, max(idade) AS max_idade
  FROM silver GROUP BY grupo_idade"""

AGE_HISTOGRAM_SQL = f"""WITH {_B}, {_S}
SELECT idade, CAST(count(*) AS BIGINT) AS records,
       count(*) / (SELECT count(*) FROM silver) AS share
  FROM silver GROUP BY idade"""

GOLD_MONTHLY_SQL = f"""WITH {_B}, {_S}
SELECT CAST(date_trunc('month', dt_update) AS DATE) AS dt_month, grupo_idade, sexo,
       {c.mean_sql()} AS idade_media, CAST(count(*) AS BIGINT) AS total_users
  FROM silver GROUP BY ALL"""

GOLD_WEEKLY_SQL = f"""WITH {_B}, {_S}
SELECT CAST(date_trunc('week', dt_update) AS DATE) AS dt_week, grupo_idade, sexo,
       {c.mean_sql()} AS idade_media, CAST(count(*) AS BIGINT) AS total_users
  FROM silver GROUP BY ALL"""

GOLD_ROLLUP_SQL = f"""WITH {_B}, {_S}, d AS (SELECT CAST(dt_update AS DATE) AS dt_base, * FROM silver)
SELECT CASE grouping(dt_base, grupo_idade, sexo) WHEN 0 THEN 'group' WHEN 1 THEN 'day_group'
            WHEN 3 THEN 'day' ELSE 'all' END AS rollup_level,
       dt_base, grupo_idade, sexo, {c.mean_sql()} AS idade_media, CAST(count(*) AS BIGINT) AS total_users
  FROM d GROUP BY ROLLUP (dt_base, grupo_idade, sexo)"""

DAILY_USER_COUNTS_SQL = f"""
WITH k AS (SELECT CAST({c.time_sql('dt_update')} AS DATE) AS dt_base, {c.email_key_sql('email')} AS k
             FROM user_landing),
     per AS (SELECT dt_base, k, count(*) AS n FROM k GROUP BY ALL)
SELECT dt_base, CAST(sum(n) AS BIGINT) AS records, CAST(count(k) AS BIGINT) AS distinct_emails,
       coalesce(max(CASE WHEN k IS NOT NULL THEN n END), 0) / sum(n) AS hot_share
  FROM per GROUP BY dt_base"""

_AS_OF_B = f"({c.SQL_RUN_DATE} + INTERVAL 365 DAY)"

_TWO_RUNS = f"""{_B}, {c.silver_sql_cte(c.SQL_RUN_DATE, 'silver_a')}, {c.silver_sql_cte(_AS_OF_B, 'silver_b')},
ga AS ({c.gold_sql('silver_a')}), gb AS ({c.gold_sql('silver_b')})"""

GOLD_BETWEEN_RUNS_SQL = f"""WITH {_TWO_RUNS}
SELECT coalesce(ga.dt_base, gb.dt_base) AS dt_base, coalesce(ga.grupo_idade, gb.grupo_idade) AS grupo_idade,
       coalesce(ga.sexo, gb.sexo) AS sexo,
       coalesce(ga.total_users, 0) AS users_a, coalesce(gb.total_users, 0) AS users_b,
       ga.idade_media AS mean_a, gb.idade_media AS mean_b,
       (coalesce(ga.total_users, 0) <> coalesce(gb.total_users, 0))
         OR (ga.idade_media IS DISTINCT FROM gb.idade_media) AS changed
  FROM ga FULL OUTER JOIN gb
    ON ga.dt_base IS NOT DISTINCT FROM gb.dt_base AND ga.grupo_idade = gb.grupo_idade
   AND ga.sexo IS NOT DISTINCT FROM gb.sexo"""

AGE_BAND_TRANSITIONS_SQL = f"""WITH {_B}
SELECT {c.group_sql(c.age_sql('dt_nascimento', c.SQL_RUN_DATE))} AS group_a,
       {c.group_sql(c.age_sql('dt_nascimento', _AS_OF_B))} AS group_b,
       CAST(count(*) AS BIGINT) AS records
  FROM bronze GROUP BY ALL"""

GOLD_AS_OF_SERIES_SQL = f"""WITH {_B},
dates AS (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {', '.join(f"('{d}')" for d in DEFAULT_SERIES)}) t(d)),
aged AS (SELECT dates.as_of, bronze.*, {c.age_sql('dt_nascimento', 'dates.as_of')} AS idade
           FROM bronze CROSS JOIN dates),
s AS (SELECT *, {c.group_sql('idade')} AS grupo_idade FROM aged)
SELECT as_of, CAST(dt_update AS DATE) AS dt_base, grupo_idade, sexo,
       {c.mean_sql()} AS idade_media, CAST(count(*) AS BIGINT) AS total_users
  FROM s GROUP BY ALL"""

HOT_KEY_GOLD_SQL = f"""WITH {_B}, {_S}
{c.gold_sql(f"(SELECT * FROM silver WHERE {c.email_key_sql('email')} IS DISTINCT FROM '{TEST_EMAIL}')")}"""

GOLD_AGE_AT_RECORD_TIME_SQL = f"""WITH {_B},
s AS (SELECT a.*, {c.group_sql('a.idade')} AS grupo_idade
        FROM (SELECT *, {c.age_sql('dt_nascimento', 'CAST(dt_update AS DATE)')} AS idade FROM bronze) a)
{c.gold_sql('s')}"""

USERS_PER_LANDING_FILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT record_pos) AS BIGINT) AS distinct_positions,
       min({c.time_sql('dt_update')}) AS first_update, max({c.time_sql('dt_update')}) AS last_update,
       {c.stamp_sql('source_file')} AS written_at
  FROM user_landing GROUP BY source_file"""

TOP_EMAILS_SQL = f"""
WITH k AS (SELECT {c.email_key_sql('email')} AS email, source_file FROM user_landing),
     per AS (SELECT email, CAST(count(*) AS BIGINT) AS records,
                    CAST(count(DISTINCT source_file) AS BIGINT) AS files
               FROM k WHERE email IS NOT NULL GROUP BY email),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, email) AS INTEGER) AS email_rank, *
                  FROM per)
SELECT email_rank, email, records, files FROM ranked WHERE email_rank <= 20"""

LATE_ARRIVING_RECORDS_SQL = f"""
WITH r AS (SELECT source_file, {c.time_sql('dt_update')} AS ts, {c.stamp_sql('source_file')} AS written
             FROM user_landing),
     l AS (SELECT CAST(ts AS DATE) AS dt_base, source_file, epoch_us(written) - epoch_us(ts) AS lag_us
             FROM r WHERE ts IS NOT NULL)
SELECT dt_base, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late_records,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds,
       CAST(count(DISTINCT source_file) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late_files
  FROM l GROUP BY dt_base"""

# Rows and late rows per hour of parsed record time.
HOURLY_LANDING_COUNTS_SQL = f"""
WITH r AS (SELECT {c.time_sql('dt_update')} AS ts, {c.stamp_sql('source_file')} AS written FROM user_landing)
SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE epoch_us(written) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_records
  FROM r WHERE ts IS NOT NULL GROUP BY 1"""
