"""Groups of near-identical vectors by NN-descent.

A graph of each vector's nearest neighbours is refined round by round: a
neighbour's neighbour is likely a neighbour, so every vector introduces the
members of its list to each other.  Links are pairs with a cosine of at least
a threshold, and groups are what links connect.

* The first lists come from sorting the vectors by the signs of random
  projections, which puts similar ones near each other, and comparing
  stretches of the sorted rows.
* A list whose every entry is a link is saturated: it may leave links out, so
  it may grow.
* An audit compares a bounded sample of vectors with all others after each
  round.  Rounds go on until the groups hold nearly all links found so; if that
  never happens, the job fails rather than return groups that are too small.
* At last the members of each group are compared with each other in square
  blocks, which gives every vector's exact number of links in its group.

Equal vectors are one point with a count, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.components import components
from strata.llm.vectors import matrix, unit, usable

MIN_COSINE = 0.95
NEIGHBOURS = 10
SATURATED_NEIGHBOURS = 40
SORTINGS = 4
STRETCH = 256
AUDIT_ROWS = 256
MIN_RECALL = 0.995
MAX_ROUNDS = 16
GROUP_BLOCK = 1024

_EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64())])
_EDGE_TYPE = "a bigint, b bigint, cosine double"


def _best(ids: np.ndarray, units: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest within these rows for each of them."""
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
    a = np.repeat(np.arange(len(ids)), near.shape[1])
    b = near.ravel()
    return pa.record_batch([ids[a], ids[b], cosine[a, b]], schema=_EDGE)


def _sorted_pairs(points: DataFrame, seed: int) -> DataFrame:
    """Neighbours within stretches of the rows sorted by random signs."""

    @F.arrow_udf("bigint")
    def signs(vecs: pa.Array) -> pa.Array:
        rows = matrix(vecs)
        planes = np.random.default_rng(seed).normal(size=(rows.shape[1], 62))
        return pa.array((rows @ planes > 0) @ (1 << np.arange(62)[::-1]), pa.int64())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCH):
                # The last stretch of a batch reaches back, so none is short.
                part = batch.slice(max(0, min(at, batch.num_rows - STRETCH)), STRETCH)
                yield _best(part["id"].to_numpy(), unit(matrix(part["vec"])), NEIGHBOURS)

    placed = points.select("id", "vec", signs("vec").alias("code"))
    ordered = placed.repartitionByRange("code").sortWithinPartitions("code", "id")
    return ordered.mapInArrow(compare, _EDGE_TYPE)


def _lists(edges: DataFrame, min_cosine: float) -> DataFrame:
    """``(a, near)``: the best entries of every list, more if it is saturated."""
    best = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).groupBy("a").agg(
        F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False).alias("near")
    )
    last = F.try_element_at("near", F.lit(NEIGHBOURS))["cosine"]
    length = F.when(last >= min_cosine, SATURATED_NEIGHBOURS).otherwise(NEIGHBOURS)
    return best.select("a", F.slice("near", F.lit(1), length).alias("near"))


def _introduce(lists: DataFrame, points: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the members of every vector's list, in both directions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                ids = members.values.field("id").to_numpy()
                if len(ids) > 1:
                    yield _best(ids, unit(matrix(members.values.field("vec"))), 3)

    forward = lists.select("a", F.explode("near").alias("n")).select("a", "n.b", "n.cosine")
    backward = forward.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    around = _lists(forward.unionByName(backward), min_cosine)
    members = around.select("a", F.explode(F.concat("near.b", F.array("a"))).alias("id")).join(points, "id")
    met = members.groupBy("a").agg(F.collect_list(F.struct("id", "vec")).alias("members"))
    return forward.unionByName(met.select("members").mapInArrow(compare, _EDGE_TYPE))


def _audit(points: DataFrame, min_cosine: float) -> DataFrame:
    """All links ``(a, b)`` of a bounded sample of the points."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(AUDIT_ROWS).toArrow()
    ids, units = sample["id"].to_numpy(), unit(matrix(sample["vec"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = np.nonzero(units @ unit(matrix(batch["vec"])).T >= min_cosine)
                yield pa.record_batch([ids[a], batch["id"].to_numpy()[b]], ["a", "b"])

    return points.mapInArrow(compare, "a bigint, b bigint").where("a <> b")


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """``(id, n_links)`` from comparing each group's members in square blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"]:
                rows = cell.values
                ids, copies = rows.field("id").to_numpy(), rows.field("copies").to_numpy()
                units = unit(matrix(rows.field("vec")))
                own = rows.field("own").to_numpy(zero_copy_only=False)
                other = rows.field("other").to_numpy(zero_copy_only=False)
                linked = units[own] @ units[other].T >= min_cosine
                linked &= ids[own][:, None] != ids[other]
                yield pa.record_batch([ids[own], linked @ copies[other]], ["id", "n"])

    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    placed = members.join(sizes, "component").select(
        "component", F.struct("id", "vec", "copies").alias("row"), F.ceil(F.col("n") / GROUP_BLOCK).alias("blocks")
    )
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row.id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    # Cell (i, j) counts what the rows of block i link to in block j.
    own = placed.select("component", "row", F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("own"))
    other = placed.select("component", "row", every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("own"))
    cells = (
        own.unionByName(other)
        .groupBy("component", "i", "j")
        .agg(F.collect_list(F.struct("row.*", "own", (~F.col("own")).alias("other"))).alias("cell"))
    )
    return cells.select("cell").mapInArrow(compare, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _grouped(rows: DataFrame, min_cosine: float) -> DataFrame:
    """``(vec, n_links, component_id)`` of the distinct vectors of one length."""
    points = cut(rows.groupBy("vec").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    audit = cut(_audit(points, min_cosine))
    edges = _sorted_pairs(points, 0)
    for seed in range(1, SORTINGS):
        edges = edges.unionByName(_sorted_pairs(points, seed))
    for _ in range(MAX_ROUNDS):
        lists = cut(_lists(edges, min_cosine))
        edges = _introduce(lists, points.select("id", "vec"), min_cosine)
        lists = cut(_lists(edges, min_cosine))
        linked = lists.select("a", F.explode("near").alias("n")).where(F.col("n.cosine") >= min_cosine)
        found = components(linked.select("a", "n.b"))
        one, two = (found.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in")) for c in "ab")
        checked = audit.join(one, "a", "left").join(two, "b", "left")
        recall = checked.agg(F.avg(F.coalesce(F.expr("a_in = b_in"), F.lit(False)).cast("int"))).first()[0]
        if recall is None or recall >= MIN_RECALL:
            break
        edges = lists.select("a", F.explode("near").alias("n")).select("a", "n.b", "n.cosine")
    else:
        raise RuntimeError(f"after {MAX_ROUNDS} rounds the groups hold only {recall:.4f} of the audited links")
    members = cut(points.join(found, "id"))
    counted = _count_links(members, min_cosine)
    return points.join(found, "id", "left").join(counted, "id", "left").select(
        "vec",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )


def groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of
    ``embeddings(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``, ``component_id`` is the smallest id reachable over such
    links, and the row of that id is ``kept``.  Rows without a direction link
    with nothing, nor do vectors of different lengths, which are grouped one
    length after the other.
    """
    rows = cut(usable(embeddings))
    lengths = [r[0] for r in rows.select(F.size("vec")).distinct().collect()] or [0]
    by_point = reduce(DataFrame.unionAll, [_grouped(rows.where(F.size("vec") == n), min_cosine) for n in lengths])
    # A copy's row finds its point by the vector itself.
    by_id = rows.join(by_point, "vec").drop("vec")
    return embeddings.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.expr("vec_id = component_id"), F.lit(True)).alias("kept"),
    )
