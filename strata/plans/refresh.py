"""Layer jobs: landing -> bronze -> silver -> gold, and the full refresh.

Each step reads the previous layer from storage and overwrites its own, so
a rerun, or a restart after a stop between layers, leaves the same three
layers.  Gold is written in ``dt_base`` / ``grupo_idade`` directories with
all old partitions replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import objects as obj
from strata.operators.layers import to_bronze, to_gold, to_silver
from strata.plans import common as c
from strata.schemas import BRONZE, GOLD, GOLD_PARTITIONS, SILVER
from strata.sources.inputs import landing_objects
from strata.sources.tables import read_table, write_table

DEFAULT_FORMAT = "parquet"


def write_bronze(bronze: DataFrame, root: str) -> DataFrame:
    """Bronze is always Parquet; returns the rows read back."""
    path = c.layer_path(root, "bronze")
    write_table(bronze.select(*BRONZE.fieldNames()), path, "parquet")
    return read_table(bronze.sparkSession, path, BRONZE, "parquet")


def write_silver(silver: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    path = c.layer_path(root, "silver")
    write_table(silver.select(*SILVER.fieldNames()), path, fmt)
    return read_table(silver.sparkSession, path, SILVER, fmt)


def write_gold(gold: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    path = c.layer_path(root, "gold")
    write_table(
        gold.select(*GOLD.fieldNames()), path, fmt, partition_by=GOLD_PARTITIONS, cluster=True
    )
    return read_table(gold.sparkSession, path, GOLD, fmt)


def refresh_layers(
    spark: SparkSession,
    landing: DataFrame,
    root: str,
    as_of: dt.date | str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> dict[str, DataFrame]:
    """Rebuild bronze, silver and gold at ``root`` from ``landing`` with one
    run date; returns each layer as read back from storage."""
    run = c.run_date(as_of)
    bronze = write_bronze(to_bronze(landing), root)
    silver = write_silver(to_silver(bronze, run), root, fmt)
    gold = write_gold(to_gold(silver), root, fmt)
    return {"bronze": bronze, "silver": silver, "gold": gold}


def landing_to_bronze(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Type every landing record into bronze and write it as Parquet."""
    c.start(spark)
    root = c.lake_root(spark, lake, "bronze")
    return write_bronze(c.bronze(spark, tables_dir), root)


def bronze_to_silver(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    lake: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Add age and age group to every bronze row and write silver."""
    c.start(spark)
    root = c.lake_root(spark, lake, "silver")
    bronze = write_bronze(c.bronze(spark, tables_dir), root)
    return write_silver(to_silver(bronze, c.run_date(as_of)), root, fmt)


def silver_to_gold(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    lake: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Summarise silver into gold, partitioned by day and age group."""
    c.start(spark)
    root = c.lake_root(spark, lake, "gold")
    return write_gold(to_gold(c.silver(spark, tables_dir, as_of)), root, fmt)


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    lake: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Rebuild all three layers from all landing records; return gold."""
    c.start(spark)
    root = c.lake_root(spark, lake, "refresh")
    return refresh_layers(spark, c.landing(spark, tables_dir), root, as_of, fmt)["gold"]


def refreshed_layers(
    spark: SparkSession, tables_dir: str, as_of=None, lake: str | None = None, fmt=DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """The three layers of a full refresh, for reports over them."""
    c.start(spark)
    root = c.lake_root(spark, lake, "refresh")
    return refresh_layers(spark, c.landing(spark, tables_dir), root, as_of, fmt)


def combined_landing_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    lake: str | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Full refresh over both landing zones.

    Bronze is the landing-folder records plus the object-store records,
    unioned without de-duplication; objects whose body is not a usable JSON
    array are written to a quarantine table.  Returns gold.
    """
    c.start(spark)
    root = c.lake_root(spark, lake, "combined")
    objects = landing_objects(spark, tables_dir)
    quarantine = obj.corrupt_objects(objects).where(F.col("reason").isin("not_json", "not_array"))
    write_table(quarantine, c.layer_path(root, "quarantine", "objects"), "parquet")
    local = to_bronze(c.landing(spark, tables_dir))
    remote = obj.objects_to_bronze(objects).select(*BRONZE.fieldNames())
    bronze = write_bronze(local.unionByName(remote), root)
    silver = write_silver(to_silver(bronze, c.run_date(as_of)), root, fmt)
    return write_gold(to_gold(silver), root, fmt)


# --- DuckDB SQL stating each job's result -------------------------------
LANDING_TO_BRONZE_SQL = f"""WITH {c.BRONZE_SQL_CTE}
SELECT dt_update, email, endereco, dt_nascimento, nome, profissao, sexo, telefone FROM bronze"""

BRONZE_TO_SILVER_SQL = f"""WITH {c.BRONZE_SQL_CTE}, {c.SILVER_SQL_CTE}
SELECT dt_update, email, endereco, dt_nascimento, idade, grupo_idade, nome, profissao, sexo, telefone
  FROM silver"""

GOLD_BY_DAY_GROUP_SEX_SQL = f"""WITH {c.BRONZE_SQL_CTE}, {c.SILVER_SQL_CTE}
{c.gold_sql()}"""
