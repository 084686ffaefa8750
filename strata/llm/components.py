"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    ``both_ways`` ties each node's larger neighbours, else its smaller ones.
    """
    if both_ways:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        tied = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = tied.where("a > b").unionByName(least.select("a", F.col("low").alias("b")))
    return tied.distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``links(a, b)``: the smallest id
    that it reaches.

    Rounds alternate between tying larger and smaller neighbours to the
    smallest one, which turns every component into a star in about
    log(n) rounds whatever its shape.  Each round is checkpointed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = cut(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = cut(_hook(_hook(links, both_ways=True), both_ways=False))
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
