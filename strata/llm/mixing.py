"""Sources mixed to target weights over shuffled shards.

Each source's documents fall into random blocks.  A source that must give more
words than it has repeats all blocks, then gives as many further blocks as its
target needs, the last one in part.  The exact numbers of blocks per source are
then split among the output shards by a tree: at each node a multivariate
hypergeometric draw decides how many blocks of each source go left, so every
shard gets the mix that a shuffle of all blocks would give it, without one.
A leaf takes its blocks from where its neighbours stop, and its documents are
shuffled there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.common import cut

# Words a shard and a block should hold, about.
SHARD_WORDS = 4_000_000
BLOCK_WORDS = 250_000
MAX_REPEATS = 3


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space; 0 for NULL."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    words = pc.list_value_length(pc.ascii_split_whitespace(trimmed))
    return pc.if_else(pc.equal(trimmed, ""), 0, words).cast(pa.int64())


def targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], repeats: float = MAX_REPEATS
) -> dict[str | None, float]:
    """Words each source gives, adding up to all sources' words.

    They are shared by weight.  No source gives more than ``repeats`` times
    what it has; the excess is shared again among the others.
    """
    found = {s: 0.0 for s in sizes}
    left, open_ = float(sum(sizes.values())), {s for s, n in sizes.items() if n and weights[s] > 0}
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] >= repeats * sizes[s]}
        for s in full or open_:
            found[s] = repeats * sizes[s] if full else share * weights[s]
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def shard_quota(quotas: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source for one shard.

    Walks from the root, where all blocks are, to the shard's leaf.  A node's
    draw depends on ``seed`` and the node alone, so all leaves agree on it.
    """
    first, quota = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        share = int(quota.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quota, share, method="marginals")
        if shard < middle:
            quota, high = left, middle
        else:
            first, quota, low = first + left, quota - left, middle
    return first, quota


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Keys of documents that fit into their source's ``room``, largest first."""
    rows, room, keys = rows.sort_values(["size", "key"]), rows["room"].iloc[0], []
    for size, key in zip(rows["size"][::-1], rows["key"][::-1], strict=True):
        if size <= room:
            room -= size
            keys.append(key)
    return pd.DataFrame({"key": keys}, dtype="int64")


def draw(
    docs: DataFrame,
    weights,
    seed: int = 0,
    shard_words: int = SHARD_WORDS,
    block_words: int = BLOCK_WORDS,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Where every row of ``docs(doc_id, text, source)`` goes.

    Returns ``doc`` (the row, or its columns named in ``carry``), ``size`` (its words), ``source_size`` and
    ``target`` (of its source), and ``shards``: the shard of each of its
    copies, empty if the mix leaves it out.  ``weights`` maps the sources, a
    list in code point order with NULL last, to a weight each.  Texts without
    a word add nothing and are copied like others of their block.  Repeated
    rows go the same way.  One row per source reaches the driver.
    """
    spark = docs.sparkSession
    row = F.struct(*[docs[c] for c in (docs.columns if carry is None else carry)]).alias("doc")
    measures = (
        F.col("source"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("key"),
    )
    # Everything is planned from three numbers a row; the texts are read again at the end.
    measured = cut(docs.select(*measures))
    by_source = {r["source"]: r["n"] for r in measured.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    goal = targets(by_source, dict(zip(names, weights(names), strict=True)))
    plan = []
    for i, name in enumerate(names):
        have = by_source[name]
        whole = int(goal[name] / have + 1e-9) if have else 0
        blocks = max(1, round(have / block_words))
        plan.append((i, name, have, float(goal[name]), whole, blocks, max(0.0, goal[name] - whole * have)))
    kinds = "at int, name string, source_size bigint, target double, whole int, blocks bigint, rest double"
    # Broadcast: one row per source.
    sources = F.broadcast(spark.createDataFrame(plan, kinds))

    def place(rows: DataFrame) -> DataFrame:
        joined = rows.join(sources, rows["source"].eqNullSafe(sources["name"])).drop("source", "name")
        return joined.withColumn("block", F.pmod("key", "blocks"))

    placed = place(measured)
    # The block in which each source's last, partial pass ends.
    sums = placed.groupBy("at", "rest", "block").agg(F.sum("size").alias("n"))
    running = F.sum("n").over(Window.partitionBy("at").orderBy("block"))
    ends = sums.withColumn("before", running - F.col("n")).where("before <= rest AND before + n > rest")
    edge = {r["at"]: (r["block"], r["rest"] - r["before"]) for r in ends.collect()}
    edge_rows = [(i, *edge.get(i, (-1, 0.0))) for i in range(len(plan))]
    # Broadcast: one row per source.
    edges = F.broadcast(spark.createDataFrame(edge_rows, "at int, edge bigint, room double"))
    last = placed.join(edges, "at").where("block = edge").groupBy("at", "room", "key").agg(F.sum("size").alias("size"))
    partial = last.groupBy("at").applyInPandas(_fill, "key bigint").withColumn("chosen", F.lit(1))
    # Broadcast: some documents of one block per source.
    placed = place(docs.select(row, *measures)).join(edges, "at").join(F.broadcast(cut(partial)), "key", "left")
    copies = F.col("whole") + F.when((F.col("block") < F.col("edge")) | F.col("chosen").isNotNull(), 1).otherwise(0)

    quotas = [p[4] * p[5] + edge.get(p[0], (-1, 0))[0] + 1 for p in plan]
    shards = max(1, round(sum(goal.values()) / shard_words))

    def leaves(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, count = shard_quota(quotas, shards, int(shard), seed)
                yield pd.DataFrame({"at": range(len(first)), "first": first, "n": count, "shard": shard})

    drawn = spark.range(shards).mapInPandas(leaves, "at int, first bigint, n bigint, shard bigint").where("n > 0")
    slots = drawn.select("at", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    sizes = F.broadcast(spark.createDataFrame([(p[0], p[5]) for p in plan], "at int, blocks bigint"))
    by_block = (
        slots.join(sizes, "at")
        .groupBy("at", F.expr("slot % blocks").alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("slot", "shard"))).alias("slots"))
    )
    return placed.join(by_block, ["at", "block"], "left").select(
        "doc",
        "size",
        "source_size",
        "target",
        F.coalesce(F.slice("slots.shard", F.lit(1), copies), F.array().cast("array<bigint>")).alias("shards"),
        "key",
    )


def mix(docs: DataFrame, weights, seed: int = 0, **options) -> DataFrame:
    """The mixed rows of ``docs`` in the order of the shards, each shuffled."""
    copies = draw(docs, weights, seed, **options).select("doc", "key", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "key", "copy")
    return copies.repartition("shard").sortWithinPartitions("shard", order, "key").select("doc.*")
