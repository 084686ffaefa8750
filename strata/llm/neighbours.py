"""Nearest vectors by cosine, over one vantage-point tree per shard.

A tree node holds a vantage point and the median distance to it; one child has
the nearer vectors, the other the farther ones.  By the triangle inequality a
child can be skipped if nothing in it comes closer than the best vectors found
so far.  ``relax`` divides that best distance in the test: 1 keeps the search
exact, larger values skip more.  Distances are chords between unit vectors,
which order pairs as their cosines do.

Every block of queries visits every shard's tree once; the shards' results are
merged per query.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.vectors import cosines, matrix, unit, usable

SHARD_ROWS = 20_000
QUERY_ROWS = 20_000
LEAF_ROWS = 512
# Found 98 % of the nearest ones in tests with 64 dimensions; the more a corpus falls
# into clusters, the more this skips.
RELAX = 5.0
# Rounding error allowed for when two cosines are compared.
SLACK = 1e-12

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class VantageTree:
    """A tree over the distinct vectors of one shard.

    Each keeps its smallest ``k + 1`` ids: no query needs more of them, even if one is
    its own.  ``compared`` counts the pairs that searches have compared.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.rows, point = np.unique(rows, axis=0, return_inverse=True)
        order = np.lexsort((ids, point.ravel()))
        ids, point = ids[order], point.ravel()[order]
        few = np.arange(len(ids)) - np.searchsorted(point, point) <= k
        self.ids, self.first = ids[few], np.searchsorted(point[few], np.arange(len(self.rows) + 1))
        self.units, self.compared = unit(self.rows), 0
        self.root = self._grow(np.arange(len(self.rows)), np.random.default_rng(len(ids)))

    def _grow(self, at: np.ndarray, rng):
        if len(at) <= LEAF_ROWS:
            return at
        point = self.units[rng.choice(at)]
        away = self._away(self.units[at] @ point)
        radius = float(np.median(away))
        near = away < radius
        if not near.any():
            # At least half of the rows are equally near: split them evenly.
            near = np.arange(len(at)) < len(at) // 2
            return None, 0.0, self._grow(at[near], rng), self._grow(at[~near], rng)
        return point, radius, self._grow(at[near], rng), self._grow(at[~near], rng)

    @staticmethod
    def _away(cosine: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))

    def search(self, ids: np.ndarray, rows: np.ndarray, k: int, relax: float) -> pa.RecordBatch:
        """The ``k`` nearest of the shard for each query, ties to smaller ids."""
        queries = unit(rows)
        # One more than asked for, as a query may find itself.
        best = np.full((len(ids), k + 1), -np.inf)
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                cosine = queries[who] @ self.units[node].T
                self.compared += cosine.size
                best[who] = np.partition(np.hstack([best[who], cosine]), -k - 1, axis=1)[:, -k - 1 :]
                q, v = np.nonzero(cosine >= best[who].min(axis=1)[:, None] - SLACK)
                hits.append((who[q], node[v], cosine[q, v]))
                return
            point, radius, near, far = node
            if point is None:
                visit(near, who)
                visit(far, who)
                return
            away = self._away(queries[who] @ point)
            inside = away < radius
            visit(near, who[inside])
            visit(far, who[~inside])
            reach = self._away(best[who].min(axis=1).clip(-1)) / relax + 1e-9
            visit(far, who[inside & (away + reach >= radius)])
            visit(near, who[~inside & (away - reach <= radius)])

        visit(self.root, np.arange(len(ids)))
        q, v, cosine = (np.concatenate(x) for x in zip(*hits, strict=True))
        keep = cosine >= best.min(axis=1)[q] - SLACK
        q, v = q[keep], v[keep]
        score = cosines(rows[q], self.rows[v])
        # Every hit stands for all ids of its vector.
        copies = self.first[v + 1] - self.first[v]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        q, v, score = np.repeat(q, copies), np.repeat(self.first[v], copies) + nth, np.repeat(score, copies)
        order = np.lexsort((self.ids[v], -score, q))
        order = order[ids[q[order]] != self.ids[v[order]]]
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < k
        return pa.record_batch([ids[q[top]], self.ids[v[top]], score[top]], schema=_FOUND)


def nearest(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = RELAX,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``queries`` its
    ``k`` nearest rows of ``embeddings``, both ``(vec_id, embedding)``.

    Rows without a direction (see :func:`strata.llm.vectors.usable`) take no
    part.  A row never finds its own id.  Vectors of another length than a
    query's are no candidates.  Equal scores go to the smaller id.
    """
    rows = cut(usable(embeddings).withColumn("dims", F.size("vec")))
    asked = cut(usable(queries).withColumn("dims", F.size("vec")))
    shards = -(-rows.count() // shard_rows)
    blocks = -(-asked.count() // QUERY_ROWS)

    def build(table: pa.Table) -> pa.Table:
        tree = VantageTree(table["vec_id"].to_numpy(), matrix(table["vec"]), k)
        key = {c: [table[c][0].as_py()] for c in ("dims", "shard")}
        return pa.table(key | {"tree": [pickle.dumps(tree)]}, pa.schema([("dims", pa.int32()), ("shard", pa.int64()), ("tree", pa.binary())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["block"], strict=True):
                ids = block.values.field("vec_id").to_numpy()
                vecs = matrix(block.values.field("vec"))
                yield pickle.loads(tree.as_py()).search(ids, vecs, k, relax)

    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1)))
    trees = (
        rows.withColumn("shard", spread(shards))
        .groupBy("dims", "shard")
        .applyInArrow(build, "dims int, shard bigint, tree binary")
    )
    asked_blocks = (
        asked.withColumn("part", spread(blocks))
        .groupBy("dims", "part")
        .agg(F.collect_list(F.struct("vec_id", "vec")).alias("block"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(shards, 1) - 1).cast("bigint"))))
    )
    visits = trees.join(asked_blocks, ["dims", "shard"]).select("shard", "part", "tree", "block")
    found = visits.repartition(max(shards * blocks, 1), "shard", "part").select("tree", "block")
    found = found.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
