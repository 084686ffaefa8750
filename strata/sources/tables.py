"""Lake tables on a file system or object store.

Tables are addressed by path.  The format is a parameter (Parquet by
default); a Delta Lake format works the same way where its package is on
the classpath.  Parquet overwrites are not atomic and keep no history, so
:func:`write_version` keeps loads readable by number through a ``version``
partition instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "version"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    cluster: bool = False,
    partition_mode: str = "static",
) -> None:
    """Write ``df`` to ``path``, replacing the whole table on overwrite.

    A partitioned overwrite is static by default: every partition not in
    ``df`` is removed; with ``partition_mode="dynamic"`` only the partitions
    present in ``df`` are replaced.  With ``cluster`` (for small summary tables such as gold) rows
    are first hash-partitioned by the partition columns, so each partition
    directory gets exactly one file
    and the files are written in parallel, by ``spark.sql.shuffle.partitions`` tasks.  Row-level tables are not
    clustered: one hot partition value would become one huge task.  Schema
    replacement is implicit for Parquet and requested explicitly for
    formats that track a schema.
    """
    writer_df = df
    if partition_by and cluster:
        # Without a count, adaptive execution would merge a small table into one task.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer_df = df.repartition(tasks, *partition_by)
    writer = writer_df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", partition_mode)
    if mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table; with ``schema`` the columns come back in its order.

    A partitioned Parquet table returns partition columns last and an empty
    one has no schema to infer, so a declared schema is used where given.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def write_version(df: DataFrame, path: str, version: int, fmt: str = "parquet") -> None:
    """Write ``df`` as load number ``version`` of the table at ``path``.

    Only that version's partition is replaced; earlier loads stay readable.
    """
    (
        df.withColumn(VERSION, F.lit(version).cast("int"))
        .write.format(fmt)
        .mode("overwrite")
        .partitionBy(VERSION)
        .option("partitionOverwriteMode", "dynamic")
        .save(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def read_version(
    spark: SparkSession,
    path: str,
    version: int,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The rows of load ``version``; an error when that load was never written.

    The filter on the partition column prunes the scan to that directory.
    """
    if not path_exists(spark, f"{path.rstrip('/')}/{VERSION}={int(version)}"):
        raise ValueError(f"table {path} has no version {version}")
    df = spark.read.format(fmt).load(path).where(F.col(VERSION) == F.lit(int(version)))
    if schema is not None:
        df = df.select(*schema.fieldNames(), VERSION)
    return df


def file_metrics(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Data files holding at least one row, their total bytes and rows.

    Uses the scan's hidden ``_metadata`` column, so each file is counted
    from its own rows; only the path, size and row counts are read.
    """
    df = spark.read.format(fmt).load(path)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.first(F.col("_metadata.file_size")).alias("size"), F.count(F.lit(1)).alias("n")
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
    )
