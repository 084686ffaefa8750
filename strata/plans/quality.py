"""Data-quality jobs over both landing zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import objects as obj
from strata.operators import quality as q
from strata.operators.layers import to_bronze
from strata.operators.record_keys import minimal_keys
from strata.plans import common as c
from strata.plans.refresh import write_bronze
from strata.schemas import BRONZE_COLUMNS, LANDING_FIELDS
from strata.session import ensure_checkpoint_dir
from strata.sources.inputs import landing_objects
from strata.sources.tables import path_exists, read_table, write_table


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing field: NULLs, empty strings, distinct values, lengths."""
    c.start(spark)
    return q.landing_profile(c.landing(spark, tables_dir))


def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing record with the rules it breaks."""
    c.start(spark)
    rec = c.landing(spark, tables_dir).dropDuplicates(["source_file", "record_pos"])
    return q.validation_flags(rec)


def landing_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and validation rule: records and how many break the rule."""
    c.start(spark)
    rec = c.landing(spark, tables_dir).dropDuplicates(["source_file", "record_pos"])
    return q.validation_summary(rec)


def landing_quarantine(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write parseable rows to bronze and the rest, with reasons, to a
    quarantine table; return the quarantine (one row per record)."""
    c.start(spark)
    root = c.lake_root(spark, lake, "quarantine")
    fit, held = q.split_quarantine(c.landing(spark, tables_dir))
    write_bronze(to_bronze(fit), root)
    path = c.layer_path(root, "quarantine")
    write_table(held.dropDuplicates(["source_file", "record_pos"]), path)
    return read_table(spark, path).select(
        "source_file", "record_pos", "reasons", "dt_update", "nascimento"
    )


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that occur in two or more landing rows."""
    c.start(spark)
    return q.repeated_records(c.landing(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose content was delivered again under another name."""
    c.start(spark)
    return q.redelivered_files(c.landing(spark, tables_dir))


def bronze_dedup(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Bronze without repeats: one row per distinct typed record, written
    over the bronze layer."""
    c.start(spark)
    root = c.lake_root(spark, lake, "dedup")
    return write_bronze(c.bronze(spark, tables_dir).select(*BRONZE_COLUMNS).dropDuplicates(), root)


def landing_key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest combination of landing fields that identifies a record."""
    c.start(spark)
    return minimal_keys(c.landing(spark, tables_dir), LANDING_FIELDS)


def landing_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object bodies read into rows of nine text fields, one per record."""
    c.start(spark)
    return obj.scan_landing_objects(landing_objects(spark, tables_dir))


def corrupt_object_quarantine(
    spark: SparkSession, tables_dir: str, lake: str | None = None
) -> DataFrame:
    """Objects whose body is not a usable JSON array of records, with the
    reason; their keys are written to a quarantine list."""
    c.start(spark)
    root = c.lake_root(spark, lake, "objects")
    path = c.layer_path(root, "quarantine", "objects")
    write_table(obj.corrupt_objects(landing_objects(spark, tables_dir)), path)
    return read_table(spark, path).select("object_key", "reason", "elements", "size_bytes")


def object_landing_to_bronze(
    spark: SparkSession, tables_dir: str, lake: str | None = None
) -> DataFrame:
    """Object bodies into bronze rows; invalid bodies' keys quarantined.

    The quarantine list and the bronze rows are appended.  Objects whose key
    either of them holds already are skipped, so a rerun adds nothing and a
    zone can be loaded in several runs.
    """
    c.start(spark)
    ensure_checkpoint_dir(spark)
    root = c.lake_root(spark, lake, "objects")
    objects = landing_objects(spark, tables_dir)
    path, bad_path = (c.layer_path(root, layer, "objects") for layer in ("bronze", "quarantine"))
    for done in (path, bad_path):
        if path_exists(spark, done):
            keys = spark.read.schema("object_key string").parquet(done).distinct()
            objects = objects.join(keys, "object_key", "left_anti")
    # Found before the writes change what is skipped.
    objects = objects.checkpoint()
    bad = obj.corrupt_objects(objects).where(F.col("reason").isin("not_json", "not_array"))
    write_table(bad.select("object_key", "reason"), bad_path, mode="append")
    write_table(obj.objects_to_bronze(objects), path, mode="append")
    return read_table(spark, path).select("object_key", "record_pos", *BRONZE_COLUMNS)


def landing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key found in object records and the type holding its values."""
    c.start(spark)
    return obj.infer_landing_schema(landing_objects(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra keys, missing keys and non-text values of object records."""
    c.start(spark)
    return obj.schema_drift(landing_objects(spark, tables_dir))


def reuploaded_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose body repeats an earlier object's body."""
    c.start(spark)
    return obj.reuploaded_objects(landing_objects(spark, tables_dir))


# --- DuckDB SQL stating each job's result -------------------------------
_FIELDS = ["nome", "sexo", "endereco", "telefone", "email", "foto", "nascimento", "profissao", "dt_update"]

LANDING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count({f}) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE {f} = '') AS BIGINT) AS empties,
       CAST(count(DISTINCT {f}) AS BIGINT) AS distinct_values,
       CAST(min(length({f})) AS INTEGER) AS min_length, CAST(max(length({f})) AS INTEGER) AS max_length
  FROM user_landing"""
    for f in _FIELDS
)

LANDING_VALIDATION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM user_landing),
     t AS (SELECT *, {c.time_sql('dt_update')} AS ts, {c.birth_sql('nascimento')} AS born FROM r),
     f AS (SELECT source_file, record_pos,
                  ts IS NULL AS bad_time,
                  born IS NULL AS bad_birth,
                  coalesce(born > CAST(ts AS DATE), false) AS future_birth,
                  NOT coalesce(sexo IN ('M', 'F'), false) AS bad_sexo,
                  NOT coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+'), false) AS bad_email,
                  nome IS NULL OR regexp_full_match(nome, '\\s*') AS missing_name
             FROM t)
SELECT *, NOT (bad_time OR bad_birth OR future_birth OR bad_sexo OR bad_email OR missing_name) AS valid
  FROM f"""

LANDING_QUARANTINE_SQL = f"""
WITH t AS (SELECT DISTINCT source_file, record_pos, dt_update, nascimento,
                  {c.time_sql('dt_update')} IS NULL AS bad_t,
                  nascimento IS NOT NULL AND {c.birth_sql('nascimento')} IS NULL AS bad_b
             FROM user_landing)
SELECT source_file, record_pos,
       list_filter([CASE WHEN bad_t THEN 'dt_update' END, CASE WHEN bad_b THEN 'nascimento' END],
                   lambda x: x IS NOT NULL) AS reasons,
       dt_update, nascimento
  FROM t WHERE bad_t OR bad_b"""

REPEATED_RECORDS_SQL = f"""
SELECT {', '.join(_FIELDS)}, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
  FROM user_landing GROUP BY ALL HAVING count(*) >= 2"""

REDELIVERED_FILES_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, record_pos, {', '.join(_FIELDS)} FROM user_landing),
     content AS (SELECT source_file, CAST(count(*) AS BIGINT) AS records,
                        list(struct_pack(record_pos, {', '.join(_FIELDS)})
                             ORDER BY record_pos, {', '.join(_FIELDS)}) AS body
                   FROM d GROUP BY source_file),
     grp AS (SELECT body, CAST(count(*) AS BIGINT) AS group_files, min(source_file) AS original
               FROM content GROUP BY body HAVING count(*) >= 2)
SELECT content.source_file, grp.original, grp.group_files, content.records
  FROM content JOIN grp ON content.body = grp.body"""

BRONZE_DEDUP_SQL = f"""WITH {c.BRONZE_SQL_CTE}
SELECT DISTINCT dt_update, email, endereco, dt_nascimento, nome, profissao, sexo, telefone FROM bronze"""

# Distinct landing records on the nine fields.
DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {', '.join(_FIELDS)} FROM user_landing"

# Records and rule failures per day of record time.
LANDING_VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({LANDING_VALIDATION_SQL}),
     d AS (SELECT DISTINCT source_file, record_pos, CAST({c.time_sql('dt_update')} AS DATE) AS dt_base
             FROM user_landing),
     j AS (SELECT d.dt_base, v.* FROM v JOIN d USING (source_file, record_pos)),
     per AS (SELECT dt_base, CAST(count(*) AS BIGINT) AS records,
                    {', '.join(f"CAST(sum(CAST({r} AS INTEGER)) AS BIGINT) AS {r}" for r in q.RULES)}
               FROM j GROUP BY dt_base)
SELECT dt_base, rule, records, failing
  FROM per UNPIVOT INCLUDE NULLS (failing FOR rule IN ({', '.join(q.RULES)}))"""
