"""Bucketed previous/next values against a plain window, with a hot key."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.sequences import next_value, previous_value


def test_neighbours_match_plain_window(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") * 7 % 5000).alias("t"),
        F.col("id").alias("v"),
    ).withColumn("b", (F.col("t") / 250).cast("int"))
    w = Window.partitionBy("k").orderBy("t")
    want = {
        r.v: (r.p, r.n)
        for r in df.select("v", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()
    }
    got_prev = {r.v: r.p for r in previous_value(df, "k", "b", ["t"], "v", "p").collect()}
    got_next = {r.v: r.n for r in next_value(df, "k", "b", ["t"], "v", "n").collect()}
    assert got_prev == {v: p for v, (p, _) in want.items()}
    assert got_next == {v: n for v, (_, n) in want.items()}
