"""Hard negatives for training an embedding: rows of another label that score
nearly as high with an anchor as its own positives do.

Scores are inner products of whole numbers, so they are exact and ties are real:

* Anchors and candidates meet in square groups, each multiplied tile by tile.
* A tile's product takes seven half-sized products instead of eight (Strassen),
  again and again down to small blocks.  Odd sides are padded with zeros.  All
  sums are 64-bit whole numbers, in which the detour cancels out exactly.
* Each tile adds to heaps of bounded size: the best positives of every anchor,
  then, for every positive, the best negatives in its window of scores.  Heaps of
  different tiles and tasks merge into one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.vectors import matrix

# Rows that meet in one task, and those of them that are multiplied at once.
GROUP_ANCHORS, GROUP_CANDIDATES = 4096, 16_384
TILE_ANCHORS, TILE_CANDIDATES = 1024, 4096
# Blocks with a side this short are multiplied directly.
SMALL_SIDE = 16

# Whole numbers below this are exact as doubles.
_EXACT = 2.0**53


def _multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small blocks; in doubles, which are faster, where every
    sum is exact in them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit whole numbers."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL_SIDE:
        return _multiply(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.empty((2 * i, 2 * k), np.int64)
    m = strassen(a11 + a22, b11 + b22)
    out[:i, :k] = m
    out[i:, k:] = m
    m = strassen(a21 + a22, b11)
    out[i:, :k] = m
    out[i:, k:] -= m
    m = strassen(a11, b12 - b22)
    out[:i, k:] = m
    out[i:, k:] += m
    m = strassen(a22, b21 - b11)
    out[:i, :k] += m
    out[i:, :k] += m
    m = strassen(a11 + a12, b22)
    out[:i, :k] -= m
    out[:i, k:] += m
    out[i:, k:] += strassen(a21 - a11, b11 + b12)
    out[:i, :k] += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _merge(heaps: list[np.ndarray], k: int) -> np.ndarray:
    """Entries ``(owner, score, id)`` of several heaps as one: the ``k`` highest
    scores of every owner, ties to smaller ids."""
    owner, score, ids = entries = np.concatenate(heaps, axis=1)
    entries = entries[:, np.lexsort((ids, -score, owner))]
    rank = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
    return entries[:, rank < k]


def _heap(owner: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The heaps of one tile: for each of its rows the best scores that ``fits``."""
    if scores.shape[1] > k:
        lowest = np.iinfo(np.int64).min
        fits &= scores >= np.partition(np.where(fits, scores, lowest), -k, axis=1)[:, -k, None]
    row, column = np.nonzero(fits)
    return _merge([np.stack([owner[row], scores[row, column], ids[column]])], k)


def _tiles(anchors: pa.Table, candidates: pa.Table, tile: tuple[int, int], heap: Callable, k: int) -> np.ndarray:
    """The merged heaps of all tiles of a group."""
    found = [np.zeros((3, 0), np.int64)]
    for i in range(0, len(anchors), tile[0]):
        own = anchors.slice(i, tile[0]).combine_chunks()
        left = matrix(own["vec"])
        merged = found[0][:, :0]
        for j in range(0, len(candidates), tile[1]):
            other = candidates.slice(j, tile[1]).combine_chunks()
            scores = strassen(left, matrix(other["vec"]).T)
            merged = _merge([merged, *heap(i, own, other, scores)], k)
        found.append(merged)
    return np.concatenate(found, axis=1)


def _best(found: DataFrame, owner: list[str], k: int) -> DataFrame:
    """Merge the heaps of all groups and number their entries."""
    order = Window.partitionBy(*owner).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, dims, vec)`` with every component ``x`` as ``floor(scale * x)``.

    Rows without an id, label or vector are left out, as are those with a NULL or
    non-finite component or one so large that scores could pass 64 bits.  Of rows
    that share an id, the one with the smallest label and vector counts.
    """
    vec = F.col("embedding").cast("array<double>")
    limit = F.sqrt(F.lit(2.0**62) / F.greatest(F.size(vec), F.lit(1))) / scale
    fit = F.forall(vec, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fit)
    whole = F.transform(vec, lambda x: F.floor(x * scale).cast("bigint"))
    one = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vec"))).alias("row"))
    return one.select("vec_id", "row.label", F.size("row.vec").alias("dims"), "row.vec")


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives among ``rows(vec_id, label, embedding)``: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` rows of its label, itself left
    out, that score highest with it.  For each of them come the ``negatives``
    best rows of other labels whose score lies in ``window``, in per cent of the
    positive's.  Equal scores go to the smaller id.  See :func:`whole_vectors` for
    the rows that take part; vectors of different lengths never meet.
    """
    low, high = window
    tile = TILE_ANCHORS, TILE_CANDIDATES
    points = cut(whole_vectors(rows, scale))
    anchors = points.where(is_anchor)
    shards, blocks = (max(1, -(-n // size)) for n, size in ((points.count(), GROUP_CANDIDATES), (anchors.count(), GROUP_ANCHORS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    cell = ["dims", "shard", "block"]
    candidates = points.withColumn("shard", spread(shards)).withColumn("block", every(blocks)).groupBy(*cell)

    def meet(asked: DataFrame, compare: Callable, schema: str) -> DataFrame:
        # New columns of the same names tell anchors from the candidates they came from.
        own = asked.select(*[F.col(c).alias(c) for c in asked.columns])
        placed = own.withColumn("block", spread(blocks)).withColumn("shard", every(shards))
        return placed.groupBy(*cell).cogroup(candidates).applyInArrow(compare, schema)

    def alike(at: int, own: pa.Table, other: pa.Table, scores: np.ndarray) -> list[np.ndarray]:
        ids = other["vec_id"].to_numpy()
        fits = own["label"].to_numpy()[:, None] == other["label"].to_numpy()
        fits &= own["vec_id"].to_numpy()[:, None] != ids
        return [_heap(at + np.arange(len(own)), scores, fits, ids, positives)]

    def unlike(at: int, own: pa.Table, other: pa.Table, scores: np.ndarray) -> list[np.ndarray]:
        ids = other["vec_id"].to_numpy()
        differs = own["label"].to_numpy()[:, None] != other["label"].to_numpy()
        heaps = []
        for nth in range(positives):
            best = own["least"].combine_chunks(), own["most"].combine_chunks()
            least, most = (_nth(column, nth) for column in best)
            fits = differs & (scores >= least[:, None]) & (scores <= most[:, None])
            heaps.append(_heap((at + np.arange(len(own))) * positives + nth, scores, fits, ids, negatives))
        return heaps

    def find_positives(own: pa.Table, other: pa.Table) -> pa.Table:
        owner, score, ids = _tiles(own, other, tile, alike, positives)
        return pa.table({"anchor_id": own["vec_id"].to_numpy()[owner], "vec_id": ids, "score": score})

    def find_negatives(own: pa.Table, other: pa.Table) -> pa.Table:
        owner, score, ids = _tiles(own, other, tile, unlike, negatives)
        anchor = own["vec_id"].to_numpy()[owner // positives]
        return pa.table({"anchor_id": anchor, "nth": owner % positives, "vec_id": ids, "score": score})

    near = _best(meet(anchors, find_positives, "anchor_id bigint, vec_id bigint, score bigint"), ["anchor_id"], positives)
    near = cut(near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("nth"), "vec_id", "score"))
    # 100 * negative lies between low * positive and high * positive.
    bounds = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("nth", "score"))).alias("near"))
    asked = anchors.join(bounds, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns,
        F.transform("near", lambda n: F.ceil(n["score"].cast("decimal(38,0)") * low / 100).cast("bigint")).alias("least"),
        F.transform("near", lambda n: F.floor(n["score"].cast("decimal(38,0)") * high / 100).cast("bigint")).alias("most"),
    )
    far = meet(asked, find_negatives, "anchor_id bigint, nth bigint, vec_id bigint, score bigint")
    far = _best(far, ["anchor_id", "nth"], negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    known = near.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    return far.join(known, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _nth(lists: pa.Array, nth: int) -> np.ndarray:
    """The ``nth`` entry of each list; where there is none, a bound that no score meets."""
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    # ``least`` and ``most`` both get -2**63, which no score reaches.
    at = offsets[:-1] + nth
    return np.where(at < offsets[1:], flat[np.minimum(at, len(flat) - 1)], np.iinfo(np.int64).min)
