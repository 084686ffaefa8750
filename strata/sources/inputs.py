"""The input tables of the lake, read with their columns pruned by Spark.

``tables_dir`` holds one Parquet table per name (``<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def landing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw objects of the object-store landing zone, one JSON body each."""
    return read_input(spark, tables_dir, "landing_objects")


def users_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user table left by earlier merges, one row per e-mail."""
    return read_input(spark, tables_dir, "users_current")


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze load attempts of earlier runs."""
    return read_input(spark, tables_dir, "load_log")
