"""Changes to several lake tables that a stop cannot leave half done.

Parquet folders cannot be replaced at once, let alone several of them.  A change is
therefore written twice:

1. For every table the new content of the partitions it touches is staged beside the
   lake.  Until all of it is there, no table has changed, and a stop just undoes it.
2. A manifest is written.  From then on the change is certain: the tables' partitions
   are overwritten from the staged rows.  After a stop the next change, or
   :func:`finish_changes`, starts by doing this again.

Only partitions that a change touches are read and written again.  Staged rows are
emptied at the end, so none outlives the table it was made for.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import folders, path_exists, read_table, write_table

CHANGES = "changes"
_MANIFEST = "number int, path string, touched array<string>, columns string, partitions array<string>, summary boolean"
_HIT = "_hit"


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table of a lake: its folder below the root, its columns and those,
    as text, that name its partition folders.  A ``summary`` has one file a folder."""

    path: str
    schema: T.StructType
    partitions: tuple[str, ...] = ()
    summary: bool = False

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return read_table(spark, f"{root}/{self.path}", self.schema)

    def write(self, rows: DataFrame, path: str, partition_mode: str = "static") -> None:
        """Write rows in files of even size: a folder with many rows gets several."""
        if not self.summary:
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partitions])
        write_table(rows, path, partition_by=self.partitions, cluster=self.summary, partition_mode=partition_mode)


class Change:
    """One change to the tables below ``root``; nothing happens before :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        finish_changes(spark, root)
        self.spark, self.root = spark, root
        self.folder = f"{root}/{CHANGES}/{uuid.uuid4().hex}"
        self.manifest: list[tuple] = []

    def edit(self, table: LakeTable, hit: Callable[[DataFrame], DataFrame], values: dict[str, Column] | None = None) -> tuple[int, int]:
        """Remove the rows that ``hit`` names (see :func:`mark`), or set ``values`` in them.

        Returns the number of rows in the table and of those that were hit.
        """
        rows = hit(table.read(self.spark, self.root))
        part = F.col(table.partitions[0]) if table.partitions else F.lit("")
        # One row per partition folder.
        counts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if(_HIT).alias("hit")).collect()
        parts = [r["part"] for r in counts if r["hit"]]
        if parts:
            rows = rows.where(part.isin(parts))
            if values:
                rows = rows.withColumns({c: F.when(F.col(_HIT), v).otherwise(F.col(c)) for c, v in values.items()})
            else:
                rows = rows.where(~F.col(_HIT))
            self.replace(table, rows, parts if table.partitions else None)
        return sum(r["n"] for r in counts), sum(r["hit"] for r in counts)

    def replace(self, table: LakeTable, rows: DataFrame, parts: list[str] | None = None) -> DataFrame:
        """Let ``rows`` be the whole content of the table, or of the folders ``parts`` of
        its first partition column.  Returns the staged rows."""
        staged = f"{self.folder}/{len(self.manifest)}"
        write_table(rows.select(*table.schema.fieldNames()), staged)
        self.manifest.append((len(self.manifest), table.path, parts, table.schema.json(), list(table.partitions), table.summary))
        return read_table(self.spark, staged, table.schema)

    def commit(self) -> None:
        """Make the change certain, then carry it out."""
        write_table(self.spark.createDataFrame(self.manifest, _MANIFEST).coalesce(1), f"{self.folder}/manifest")
        finish_changes(self.spark, self.root)


def mark(hit: Column) -> Callable[[DataFrame], DataFrame]:
    """Names the rows for which a condition holds, for :meth:`Change.edit`."""
    return lambda rows: rows.withColumn(_HIT, F.coalesce(hit, F.lit(False)))


def mark_keys(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Names the rows whose ``column`` is among the distinct ``keys``."""
    found = keys.select(F.col(column), F.lit(True).alias("_found"))
    return lambda rows: rows.join(found, column, "left").withColumn(_HIT, F.col("_found").isNotNull()).drop("_found")


def _carry_out(spark: SparkSession, root: str, folder: str) -> None:
    for entry in spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").orderBy("number").collect():
        schema = T.StructType.fromJson(json.loads(entry["columns"]))
        table = LakeTable(entry["path"], schema, tuple(entry["partitions"]), entry["summary"])
        staged = read_table(spark, f"{folder}/{entry['number']}", schema)
        path, parts = f"{root}/{table.path}", entry["touched"]
        mode = "static" if parts is None else "dynamic"
        if not table.partitions or (parts and len(parts) == 1):
            # Staged files for one folder are copied as they are, without a shuffle.
            write_table(staged, path, partition_by=table.partitions, partition_mode=mode)
        else:
            table.write(staged, path, mode)
        if parts:
            column = table.partitions[0]
            left = {r[0] for r in staged.select(column).distinct().collect()}
            escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
            none = spark.createDataFrame([], schema).drop(*table.partitions)
            for value in set(parts) - left:
                # Rows only replace the folders that they are in.
                write_table(none, f"{path}/{column}={escape(value)}")
    _mark(spark, folder, "applied")


def _mark(spark: SparkSession, folder: str, step: str) -> None:
    write_table(spark.createDataFrame([], "step string"), f"{folder}/{step}")


def _passed(spark: SparkSession, folder: str, step: str) -> bool:
    return path_exists(spark, f"{folder}/{step}/_SUCCESS")


def finish_changes(spark: SparkSession, root: str) -> None:
    """Carry out the changes below ``root`` that were stopped after they became
    certain, and drop what others had staged.  Run no two changes at a time."""
    for name in folders(spark, f"{root}/{CHANGES}"):
        folder = f"{root}/{CHANGES}/{name}"
        if _passed(spark, folder, "done"):
            continue
        if _passed(spark, folder, "manifest") and not _passed(spark, folder, "applied"):
            _carry_out(spark, root, folder)
        # Only now may the staged rows go.
        for staged in folders(spark, folder):
            if staged.isdigit():
                _mark(spark, folder, staged)
        _mark(spark, folder, "done")
