"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so
    that later steps neither repeat its plan nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python some megabytes at a time.

    By default a batch is limited by its number of rows.  Of whole documents it then
    holds tens of megabytes, several times over in every task: where Spark builds it,
    in the Python worker and in what is made of it there.  A limit that the session
    already has stays.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def bucket_of(column: str, buckets: int):
    """``crc32`` of a column's text, modulo ``buckets``; NULL counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % buckets
