"""Helpers shared by the jobs: run date, input layers, lake paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.layers import to_bronze, to_silver
from strata.schemas import LISTED_LANDING
from strata.session import use_utc, work_dir
from strata.sources.inputs import table_path


def run_date(as_of: dt.date | str | None) -> dt.date:
    """The run's clock: ``as_of`` or today's UTC date, fixed once per run."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def start(spark: SparkSession) -> None:
    """Session settings every job needs."""
    use_utc(spark)


def lake_root(spark: SparkSession, lake: str | None, job: str) -> str:
    return lake.rstrip("/") if lake else work_dir(spark, job)


def layer_path(root: str, layer: str, entity: str = "users") -> str:
    """``<root>/<layer>/<entity>``, the lake's layout."""
    return f"{root}/{layer}/{entity}"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed landing records, read with the declared schema of the zone."""
    return spark.read.schema(LISTED_LANDING).parquet(table_path(tables_dir, "user_landing"))


def bronze(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return to_bronze(landing(spark, tables_dir), keep=keep)


def silver(spark: SparkSession, tables_dir: str, as_of, keep=()) -> DataFrame:
    return to_silver(bronze(spark, tables_dir, keep=keep), run_date(as_of), keep=keep)


# --- DuckDB SQL stating the layers, over views named as the input tables ---
# The run date of the jobs' defaults is today's date.
SQL_RUN_DATE = "current_date"

# Bronze typing rules of the landing records, with the listing columns kept.
BRONZE_SQL_CTE = """
bronze AS (
  SELECT source_file, record_pos,
         CASE WHEN regexp_full_match(dt_update,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN try_strptime(dt_update, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
         END AS dt_update,
         email, endereco,
         CASE WHEN regexp_full_match(nascimento, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(nascimento, '%Y-%m-%d') AS DATE)
         END AS dt_nascimento,
         nome, profissao, sexo, telefone
    FROM user_landing
)"""


def age_sql(birth: str, as_of: str) -> str:
    """Age in whole years at ``as_of`` in DuckDB."""
    return f"CAST(floor(date_diff('day', {birth}, {as_of}) / 365.25) AS INTEGER)"


def group_sql(age: str) -> str:
    """Age banding in DuckDB."""
    return (
        f"CASE WHEN {age} > 65 THEN 'Idoso' WHEN {age} BETWEEN 18 AND 65 THEN 'Adulto' "
        f"WHEN {age} BETWEEN 13 AND 17 THEN 'Adolescente' ELSE 'Criança' END"
    )


def silver_sql_cte(as_of: str = SQL_RUN_DATE, name: str = "silver", source: str = "bronze") -> str:
    return f"""
{name} AS (
  SELECT a.*, {group_sql('a.idade')} AS grupo_idade
    FROM (SELECT *, {age_sql('dt_nascimento', as_of)} AS idade FROM {source}) a
)"""


def mean_sql(age: str = "idade") -> str:
    """Mean of non-NULL ages rounded half away from zero to 2 places, exactly."""
    return (
        f"CASE WHEN count({age}) = 0 THEN NULL ELSE CAST(sign(sum({age})) * "
        f"((200 * abs(sum({age})) + count({age})) // (2 * count({age}))) AS DOUBLE) / 100 END"
    )


def gold_sql(source: str = "silver") -> str:
    return f"""
SELECT CAST(dt_update AS DATE) AS dt_base, grupo_idade, sexo,
       {mean_sql()} AS idade_media, CAST(count(*) AS BIGINT) AS total_users
  FROM {source}
 GROUP BY ALL"""


SILVER_SQL_CTE = silver_sql_cte()


def time_sql(text: str) -> str:
    """Record-time parsing in DuckDB (NULL unless a real instant in layout)."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') "
        f"THEN try_strptime({text}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"
    )


def birth_sql(text: str) -> str:
    """Birth-date parsing in DuckDB (NULL unless a real yyyy-MM-dd day)."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def email_key_sql(text: str) -> str:
    """E-mail trimmed of surrounding white space, lower-cased, NULL if empty."""
    return f"nullif(lower(regexp_replace({text}, '^\\s+|\\s+$', '', 'g')), '')"


def stamp_sql(name: str) -> str:
    """Write time stamped in a landing file name, in DuckDB."""
    return (
        f"try_strptime(regexp_extract({name}, "
        "'output_([0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d_%H_%M_%S')"
    )
