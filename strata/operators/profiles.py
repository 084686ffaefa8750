"""Per-day and per-key profiles of landing records.

Counting per (day, e-mail) or (e-mail, file) is always done as a first
aggregate whose partial step runs before the shuffle, so a hot e-mail that
holds a large share of all rows is reduced to one row per task before any
data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.keys import email_key
from strata.functions.temporal import file_stamp, record_day, record_time


def daily_user_counts(landing: DataFrame) -> DataFrame:
    """Per day of record time: rows, distinct normalised e-mails, and the
    share of the day's rows held by its busiest e-mail."""
    keyed = landing.select(
        record_day(record_time("dt_update")).alias("dt_base"), email_key("email").alias("k")
    )
    per_key = keyed.groupBy("dt_base", "k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("dt_base").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("k").alias("distinct_emails"),
        F.coalesce(F.max(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).alias("_top"),
    ).select(
        "dt_base",
        "records",
        "distinct_emails",
        (F.col("_top") / F.col("records")).cast("double").alias("hot_share"),
    )


def approx_distinct_emails_daily(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and a HyperLogLog++ estimate of distinct e-mails.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps the
    estimate within 5% of the exact count with a wide margin, in a fixed
    buffer of about 16 KB per day whatever the data size.
    """
    keyed = landing.select(
        record_day(record_time("dt_update")).alias("dt_base"), email_key("email").alias("k")
    )
    return keyed.groupBy("dt_base").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("k", rsd).alias("approx_emails"),
    )


def per_file_summary(landing: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct positions, span of parsed record
    times, and the write time stamped in the file name."""
    ts = record_time("dt_update")
    return landing.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_pos").alias("distinct_positions"),
        F.min(ts).alias("first_update"),
        F.max(ts).alias("last_update"),
    ).select(
        "source_file",
        "records",
        "distinct_positions",
        "first_update",
        "last_update",
        file_stamp("source_file").alias("written_at"),
    )


def top_emails(landing: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised e-mails with the most rows, ranked from 1.

    Files per e-mail are counted from a (e-mail, file) pre-aggregate; the
    ranking is a top-k that keeps ``k`` rows per task before merging.
    """
    keyed = landing.select(email_key("email").alias("email"), "source_file").where(
        F.col("email").isNotNull()
    )
    per_file = keyed.groupBy("email", "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_file.groupBy("email").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("files")
    )
    top = per_key.orderBy(F.col("records").desc(), F.col("email").asc()).limit(k)
    # ``top`` holds at most k rows, so the un-partitioned ranking window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("email").asc()))
    return top.select(rank.cast("int").alias("email_rank"), "email", "records", "files")


def late_arrivals(landing: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per day of record time: parsed rows, rows written to the landing zone
    more than ``threshold_seconds`` after they were made, the largest lag in
    whole seconds and the files holding a late row."""
    ts = record_time("dt_update")
    rows = landing.select(
        "source_file",
        ts.alias("ts"),
        file_stamp("source_file").alias("written"),
    ).where(F.col("ts").isNotNull())
    lag = F.unix_micros(F.col("written")) - F.unix_micros(F.col("ts"))
    rows = rows.select(
        record_day(F.col("ts")).alias("dt_base"),
        "source_file",
        lag.alias("lag_us"),
    ).withColumn("late", F.coalesce(F.col("lag_us") > threshold_seconds * 1_000_000, F.lit(False)))
    per_file = rows.groupBy("dt_base", "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("late").cast("int")).alias("late_n"),
        F.max("lag_us").alias("max_lag"),
    )
    return per_file.groupBy("dt_base").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum("late_n").cast("bigint").alias("late_records"),
        F.floor(F.max("max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        F.count(F.when(F.col("late_n") > 0, F.lit(1))).alias("late_files"),
    )
