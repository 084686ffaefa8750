"""Previous / next row within a key, safe for keys that hold huge groups.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task;
a load-test account holding a tenth of all rows would become one giant
task.  Here rows are windowed within (key, bucket) partitions, where the
bucket is a coarse cut of the ordering (an hour of record time), and only
the first or last row of each bucket looks across buckets, through a
per-(key, bucket) summary that has one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _neighbor(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    forward: bool,
) -> DataFrame:
    order_cols = [F.col(o) for o in order]
    w_in = Window.partitionBy(key, bucket).orderBy(
        *[o.desc() if forward else o.asc() for o in order_cols]
    )
    within = df.withColumn("_edge", F.row_number().over(w_in) == 1).withColumn(
        "_in", (F.lag(value).over(w_in))
    )
    # Per bucket, the row nearest to the neighbouring bucket.
    pick = F.min if forward else F.max
    edge = df.groupBy(key, bucket).agg(pick(F.struct(*order_cols, F.col(value).alias("_v"))).alias("_e"))
    w_b = Window.partitionBy(key).orderBy(F.col(bucket).asc())
    across = (F.lead if forward else F.lag)("_e").over(w_b)
    edges = edge.select(key, bucket, across.getField("_v").alias("_across"))
    joined = within.join(edges, [key, bucket], "left")
    return joined.withColumn(out, F.when(F.col("_edge"), F.col("_across")).otherwise(F.col("_in"))).drop(
        "_edge", "_in", "_across"
    )


def previous_value(df, key, bucket, order, value, out) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``."""
    return _neighbor(df, key, bucket, order, value, out, forward=False)


def next_value(df, key, bucket, order, value, out) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key by ``order``."""
    return _neighbor(df, key, bucket, order, value, out, forward=True)


def latest_value(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the same key up to each row by
    ``order``, the row itself included.

    ``bucket`` must grow with the first column of ``order``.  As above, buckets are
    bridged by a summary of one row each.
    """
    so_far = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_in", F.last(value, ignorenulls=True).over(so_far))
    held = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))
    ends = df.groupBy(key, bucket).agg(F.max(held).getField("_v").alias("_end"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, bucket, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return within.join(before, [key, bucket]).withColumn(out, F.coalesce("_in", "_before")).drop("_in", "_before")
