"""Data-quality checks over landing records.

Distinct counts group by the values themselves; each such aggregate keeps
its partial step before the shuffle, so a value repeated in many rows (an
e-mail holding a tenth of the table) costs one row per task.  Searches for
repeated records start from 128-bit fingerprints, so that only rows that
may repeat are shuffled with their full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.temporal import birth_date, record_day, record_time
from strata.schemas import LANDING_FIELDS

# Record fields that identify a record's content (all nine landing fields).
RECORD_FIELDS = list(LANDING_FIELDS)


def landing_profile(landing: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Per field: rows, NULLs, empty strings, distinct values, text lengths."""
    long = landing.unpivot(
        ids=[], values=list(fields), variableColumnName="field", valueColumnName="value"
    )
    per_value = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("field").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("empties"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def _not_blank(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(r"\A\s*\z")


def validation_flags(landing: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every landing record with one flag per rule it breaks and ``valid``;
    ``extra`` adds named columns computed in the same projection."""
    ts = record_time("dt_update")
    born = birth_date("nascimento")
    flags = {
        "bad_time": ts.isNull(),
        "bad_birth": born.isNull(),
        "future_birth": F.coalesce(born > record_day(ts), F.lit(False)),
        "bad_sexo": ~F.coalesce(F.col("sexo").isin("M", "F"), F.lit(False)),
        "bad_email": ~F.coalesce(F.col("email").rlike(r"\A[^@\s]+@[^@\s]+\z"), F.lit(False)),
        "missing_name": ~_not_blank(F.col("nome")),
    }
    more = [v.alias(k) for k, v in (extra or {}).items()]
    out = landing.select("source_file", "record_pos", *more, *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.withColumn("valid", ~any_flag)


def _unparsed() -> tuple[Column, Column]:
    """Whether the record time and the birth date cannot be parsed."""
    return record_time("dt_update").isNull(), F.col("nascimento").isNotNull() & birth_date("nascimento").isNull()


def quarantine_reasons(landing: DataFrame) -> Column:
    """Sorted names of the fields whose text cannot be parsed."""
    time_bad, birth_bad = _unparsed()
    return F.filter(
        F.array(
            F.when(time_bad, F.lit("dt_update")),
            F.when(birth_bad, F.lit("nascimento")),
        ),
        lambda r: r.isNotNull(),
    )


def split_quarantine(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows fit for bronze, quarantined rows with their reasons)."""
    time_bad, birth_bad = _unparsed()
    # Reasons are only listed for the few rows that have one.
    held = landing.where(time_bad | birth_bad).select(
        "source_file", "record_pos", quarantine_reasons(landing).alias("reasons"), "dt_update", "nascimento"
    )
    return landing.where(~time_bad & ~birth_bad), held


def fingerprint(cols: list[str], seed: str) -> Column:
    """A 64-bit hash of the values and of which of them are NULL.

    Spark's hashes skip NULL values, so the NULL pattern is hashed too;
    otherwise ``(x, NULL)`` and ``(NULL, x)`` would collide.
    """
    flags = F.array(*[F.col(c).isNull() for c in cols])
    return F.xxhash64(F.lit(seed), flags, *[F.col(c) for c in cols])


def repeated_records(landing: DataFrame) -> DataFrame:
    """Records (nine fields, exact text, NULLs equal) held by two or more
    rows, with the rows and distinct files holding them.  Both counts are
    summed before the shuffle, so a record repeated often costs little."""
    per_file = landing.groupBy(*RECORD_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_file.groupBy(*RECORD_FIELDS).agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return per_record.where(F.col("occurrences") >= 2)


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Files whose whole content (distinct position and nine fields) was
    delivered again under another name.

    A file's content is summarised by an order-free fingerprint: the count
    of its distinct records and two sums of independent 64-bit record
    hashes.  Only hashes are shuffled, files are grouped on the
    fingerprint, never compared pairwise, and no file's records are
    collected.
    """
    cols = ["record_pos", *RECORD_FIELDS]
    hashed = landing.select(
        "source_file", fingerprint(cols, "a").alias("h1"), fingerprint(cols, "b").alias("h2")
    ).dropDuplicates()
    # Sums wrap around in 64 bits; decimal sums keep them exact.
    prints = hashed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("h1").cast("decimal(20,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(20,0)")).alias("s2"),
    )
    groups = prints.groupBy("records", "s1", "s2").agg(
        F.count(F.lit(1)).alias("group_files"), F.min("source_file").alias("original")
    ).where(F.col("group_files") >= 2)
    return prints.join(groups, ["records", "s1", "s2"]).select(
        "source_file", "original", "group_files", "records"
    )


RULES = ["bad_time", "bad_birth", "future_birth", "bad_sexo", "bad_email", "missing_name"]


def validation_summary(landing: DataFrame) -> DataFrame:
    """Per day of record time (NULL for unparseable times) and rule: the
    day's records and how many break the rule, to trend data quality."""
    flagged = validation_flags(landing, {"dt_base": record_day(record_time("dt_update"))})
    per_day = flagged.groupBy("dt_base").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(r).cast("int")).cast("bigint").alias(r) for r in RULES],
    )
    return per_day.unpivot(
        ids=["dt_base", "records"], values=RULES, variableColumnName="rule", valueColumnName="failing"
    ).select("dt_base", "rule", "records", "failing")
