"""Streams of visits to the application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import use_utc
from strata.streaming.landing import _reader, _run

VISITS = "visit_id bigint, visited_at timestamp, instance string, email string"


def silent_instances_stream(
    spark: SparkSession,
    drop_dir: str,
    out_dir: str,
    checkpoint: str,
    threshold: str = "24 hours",
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert for every time an instance stops reporting for over ``threshold``:
    ``instance, last_seen, alert_at``.

    Visits arrive in order of time, in whole milliseconds.  Those of an instance form a
    session until a longer pause follows.  The newest visit of any instance moves the
    stream's clock, and a session is over once that clock has passed its last visit by
    more than ``threshold``: the alert waits neither for the silent instance nor for the
    time of day.  Sessions are the stream's state and the file sink commits each batch
    once, so a restart neither repeats nor loses an alert.
    """
    use_utc(spark)
    visits = _reader(spark, files_per_batch).schema(VISITS).parquet(drop_dir)
    # A pause of exactly the threshold still belongs to the session.
    session = F.session_window("visited_at", f"{threshold} 1 millisecond")
    sessions = visits.withWatermark("visited_at", "0 seconds").groupBy(session, "instance").agg(F.max("visited_at").alias("last_seen"))
    alerts = sessions.select("instance", "last_seen", (F.col("last_seen") + F.expr(f"INTERVAL {threshold}")).alias("alert_at"))
    query = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)
    return spark.read.schema(alerts.schema).parquet(out_dir)


# Silences of over a day, in DuckDB.
SILENT_INSTANCES_SQL = """
SELECT instance, CAST(visited_at AS TIMESTAMP) AS last_seen, CAST(visited_at AS TIMESTAMP) + INTERVAL 24 HOUR AS alert_at
  FROM (SELECT instance, visited_at, coalesce(lead(visited_at) OVER (PARTITION BY instance ORDER BY visited_at),
                                              (SELECT max(visited_at) FROM app_visits)) AS next_at FROM app_visits)
 WHERE next_at > visited_at + INTERVAL 24 HOUR"""
