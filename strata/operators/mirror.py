"""Comparing the landing folder with its mirror in a bucket, record by record.

Records are compared by a digest of their nine fields, so only digests are shuffled; the
text of a record is fetched where one side lacks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import json_bodies as jb
from strata.operators.objects import scan_landing_objects
from strata.schemas import LANDING_FIELDS

FOLDER, MIRROR = "folder", "mirror"


def record_digest() -> Column:
    """SHA-256 of the nine fields as JSON, which tells NULL from any text."""
    return F.sha2(F.to_json(F.struct(*LANDING_FIELDS), {"ignoreNullFields": "false"}), 256)


def zone_records(landing: DataFrame, mirror: DataFrame) -> DataFrame:
    """All records of both zones: ``source_file, zone, digest`` and the nine fields."""
    columns = ["source_file", *LANDING_FIELDS]
    folder = landing.select(*columns).withColumn("zone", F.lit(FOLDER))
    copies = scan_landing_objects(mirror, key="source_file").select(*columns).withColumn("zone", F.lit(MIRROR))
    return folder.unionByName(copies).withColumn("digest", record_digest())


def reconcile(records: DataFrame, mirror: DataFrame) -> DataFrame:
    """Per file: distinct records on each side, those on both, and its state.

    ``records`` are :func:`zone_records`; ``mirror`` has one object per ``source_file``.
    State: ``not_mirrored`` without an object, ``not_in_folder`` without a listed record,
    ``unreadable`` if the body is not one JSON array, ``equal`` if both sides hold the
    same set of records, else ``different``.
    """
    in_zone = lambda zone: F.max((F.col("zone") == zone).cast("int"))
    # An object counts even if it has no record; its row has no digest.
    array = jb.variant_elements(jb.body_variant(F.col("body"))).isNotNull()
    objects = mirror.select("source_file", F.lit(None).cast("string").alias("digest"), F.lit(0).alias("a"), F.lit(0).alias("b"), array.alias("readable"))
    found = records.groupBy("source_file", "digest").agg(in_zone(FOLDER).alias("a"), in_zone(MIRROR).alias("b"))
    files = (
        found.withColumn("readable", F.lit(None).cast("boolean"))
        .unionByName(objects)
        .groupBy("source_file")
        .agg(
            F.sum("a").alias("folder_records"),
            F.sum("b").alias("mirror_records"),
            F.sum(F.col("a") * F.col("b")).alias("matching"),
            F.max("readable").alias("readable"),
        )
    )
    same = (F.col("matching") == F.col("folder_records")) & (F.col("matching") == F.col("mirror_records"))
    state = (
        F.when(F.col("readable").isNull(), "not_mirrored")
        .when(F.col("folder_records") == 0, "not_in_folder")
        .when(~F.col("readable"), "unreadable")
        .when(same, "equal")
        .otherwise("different")
    )
    return files.select("source_file", "folder_records", "mirror_records", "matching", state.alias("state"))


def one_sided_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """The records that only one zone holds, in files whose state is ``different``:
    ``source_file, zone`` and the nine fields, each distinct record once."""
    different = files.where("state = 'different'").select("source_file")
    inside = records.join(different, "source_file", "left_semi")
    lone = inside.groupBy("source_file", "digest").agg(F.min("zone").alias("zone"), F.max("zone").alias("_last")).where("zone = _last")
    text = inside.join(lone.select("source_file", "digest"), ["source_file", "digest"], "left_semi")
    return text.dropDuplicates(["source_file", "digest"]).select("source_file", "zone", *LANDING_FIELDS)
