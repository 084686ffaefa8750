"""Streams of landing records: bronze ingest, gold, hourly counts, de-dup
and the user-table merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from strata.functions.json_bodies import NOT_ARRAY, NOT_JSON
from strata.functions.temporal import file_stamp, record_day, record_time
from strata.operators import objects as obj
from strata.operators import users as us
from strata.operators.layers import gold_aggregates, to_bronze, to_silver
from strata.plans import common as c
from strata.plans.users import read_users, table_versions, upsert_winners
from strata.schemas import BRONZE_COLUMNS, GOLD, GOLD_PARTITIONS, LANDING_FIELDS, LISTED_LANDING
from strata.session import RECOMMENDED_CONF, use_utc
from strata.sources.tables import path_exists, read_table, write_table

# Landing objects as dropped into the object stream's folder.
OBJECT_DROP_SCHEMA = (
    "object_key string, bucket string, last_modified timestamp, size_bytes bigint, "
    "etag string, body string"
)



def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """A batch takes all files that have arrived, or ``files_per_batch`` of them."""
    _use_rocksdb(spark)
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_landing_stream(spark: SparkSession, drop_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Listed landing records from a drop folder, with a declared schema."""
    use_utc(spark)
    return _reader(spark, files_per_batch).schema(LISTED_LANDING).json(drop_dir)


def read_object_stream(spark: SparkSession, drop_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing objects from a drop folder of Parquet files."""
    use_utc(spark)
    return _reader(spark, files_per_batch).schema(OBJECT_DROP_SCHEMA).parquet(drop_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state lives in RocksDB rather than on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, None) in (None, "", default):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landing_to_bronze_stream(
    spark: SparkSession, drop_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append typed bronze rows (with ``source_file``) to a Parquet sink.

    The file sink commits each batch in its own log, so after a restart
    no record is lost or written twice.  Processes what is available, then
    returns the sink's committed rows.
    """
    rows = to_bronze(read_landing_stream(spark, drop_dir, files_per_batch), keep=["source_file"])
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.parquet(out_dir).select("source_file", *BRONZE_COLUMNS)


def pinned_as_of(spark: SparkSession, checkpoint: str, as_of) -> dt.date:
    """The run date of a stream, fixed at its first start and kept beside
    its checkpoint so restarts age records with the same clock."""
    path = f"{checkpoint.rstrip('/')}-as_of"
    if path_exists(spark, path):
        return dt.date.fromisoformat(spark.read.json(path).first()["as_of"])
    run = c.run_date(as_of)
    spark.createDataFrame([(run.isoformat(),)], "as_of string").coalesce(1).write.json(path)
    return run


def streaming_gold(
    spark: SparkSession,
    drop_dir: str,
    gold_dir: str,
    checkpoint: str,
    as_of=None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep a gold table current as landing files stream in.

    Running sums and counts per (day, group, sex) are the stream's state;
    every batch rewrites the gold table from the complete state, so late
    records update their day and a replayed batch writes the same table.
    """
    run = pinned_as_of(spark, checkpoint, as_of)
    silver = to_silver(to_bronze(read_landing_stream(spark, drop_dir, files_per_batch)), run)
    running = silver.groupBy(
        record_day(F.col("dt_update")).alias("dt_base"), "grupo_idade", "sexo"
    ).agg(
        F.sum("idade").alias("age_sum"),
        F.count("idade").alias("ages"),
        F.count(F.lit(1)).alias("total_users"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        mean = F.when(F.col("ages") > 0, F.round(F.col("age_sum") / F.col("ages"), 2))
        gold = batch.select("dt_base", "grupo_idade", "sexo", mean.alias("idade_media"), "total_users")
        write_table(gold, gold_dir, partition_by=GOLD_PARTITIONS, cluster=True)

    query = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_table(spark, gold_dir, GOLD)


def hourly_counts_stream(
    spark: SparkSession,
    drop_dir: str,
    out_dir: str,
    checkpoint: str,
    late_after_seconds: int = 3600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rows per hour of record time and rows written late, kept current.

    No watermark: every hour window stays in the state, so a late record
    always updates its hour.  Each batch rewrites the table from the
    complete state.
    """
    rows = read_landing_stream(spark, drop_dir, files_per_batch)
    ts = record_time(F.col("dt_update"))
    lag = F.unix_micros(file_stamp(F.col("source_file"))) - F.unix_micros(ts)
    counts = (
        rows.select(ts.alias("ts"), (lag > late_after_seconds * 1_000_000).alias("late"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_records"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.select(F.col("window.start").alias("window_start"), "records", "late_records"), out_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out_dir)


def watermarked_gold_stream(
    spark: SparkSession,
    drop_dir: str,
    out_dir: str,
    checkpoint: str,
    as_of=None,
    delay: str = "2 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily gold that is final: a day is emitted once the watermark on
    record time passes its end, and records arriving later than ``delay``
    behind the newest record time are dropped.  Appends to a Parquet sink.
    """
    run = pinned_as_of(spark, checkpoint, as_of)
    silver = to_silver(to_bronze(read_landing_stream(spark, drop_dir, files_per_batch)), run)
    daily = (
        silver.where(F.col("dt_update").isNotNull())
        .withWatermark("dt_update", delay)
        .groupBy(F.window("dt_update", "1 day"), "grupo_idade", "sexo")
        .agg(*gold_aggregates())
        .select(F.to_date(F.col("window.start")).alias("dt_base"), "grupo_idade", "sexo", "idade_media", "total_users")
    )
    query = (
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.parquet(out_dir)


def dedup_stream(
    spark: SparkSession, drop_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Emit each distinct record (nine fields, NULLs equal) the first time
    it arrives; records already seen are remembered in the state store
    (RocksDB), across restarts, without expiry."""
    rows = read_landing_stream(spark, drop_dir, files_per_batch).select(*LANDING_FIELDS)
    # The state keeps a digest per record, not its text; JSON text tells NULL from empty.
    record = F.to_json(F.struct(*LANDING_FIELDS), {"ignoreNullFields": "false"})
    query = (
        rows.withColumn("_digest", F.unhex(F.sha2(record, 256)))
        .dropDuplicates(["_digest"])
        .drop("_digest")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.parquet(out_dir).select(*LANDING_FIELDS)


def object_ingest_stream(
    spark: SparkSession, drop_dir: str, lake_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse streamed landing objects into bronze and quarantine the
    unusable bodies.

    Each batch writes its rows into a ``batch`` partition of the bronze and
    quarantine tables with a dynamic overwrite, so a batch replayed after a
    restart replaces its own output instead of doubling it.
    """
    objects = read_object_stream(spark, drop_dir, files_per_batch)
    bronze_dir = f"{lake_dir}/bronze/objects"
    quarantine_dir = f"{lake_dir}/quarantine/objects"

    def load(batch: DataFrame, batch_id: int) -> None:
        unusable = obj.corrupt_objects(batch).where(F.col("reason").isin(NOT_JSON, NOT_ARRAY))
        for df, path in (
            (obj.objects_to_bronze(batch), bronze_dir),
            (unusable.select("object_key", "reason"), quarantine_dir),
        ):
            (
                df.withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .partitionBy("batch")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(path)
            )

    query = (
        objects.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(bronze_dir).select("object_key", "record_pos", *BRONZE_COLUMNS)


def pinned_start_version(spark: SparkSession, checkpoint: str, users_dir: str) -> int:
    """The user-table version a merge stream started from, kept beside its
    checkpoint so restarts merge from the same table."""
    path = f"{checkpoint.rstrip('/')}-start"
    if path_exists(spark, path):
        return int(spark.read.json(path).first()["version"])
    version = table_versions(spark, users_dir)[-1]
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.json(path)
    return version


def upsert_stream(
    spark: SparkSession, drop_dir: str, users_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep a versioned user table merged with streamed landing records.

    The stream's state holds every key's winning record so far (latest
    time, then file, then position), kept with a partial aggregate so a hot
    key costs one row per task.  Each batch merges the keys whose winner
    changed into the table as it stood when the stream started and writes
    the next version, so the final table equals one batch merge of all
    records, and a batch replayed after a restart changes nothing.
    """
    start = pinned_start_version(spark, checkpoint, users_dir)
    rows = us.keyed_records(read_landing_stream(spark, drop_dir, files_per_batch)).where("usable")
    winners = rows.groupBy("key").agg(F.max(us.winner_struct()).alias("w"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_winners(spark, users_dir, batch, start_version=start)

    query = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_users(spark, users_dir)
