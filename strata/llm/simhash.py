"""Groups of near-identical documents by 64-bit fingerprints.

Each bit of a fingerprint is the majority vote of the hashes of the text's
word shingles, so texts that share most shingles differ in few bits.

Fingerprints within a bit distance are found in an embedding: a fingerprint
maps to the number of set bits in each of its 32 two-bit segments.  The
Manhattan distance of two such points never exceeds the number of differing
bits, so a range join on the points loses no pair, and an exact count of
differing bits removes the false ones.  Two points within distance d have a
grid point within d/2 of both: each side lists the grid points around it and
the join is an ordinary equality join.  Equal fingerprints are joined once,
whatever the number of their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Two-bit segments hold their number of set bits: 0, 1 or 2.
_POINT = """
  shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & 6148914691236517205L, 1)
  | ((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & 6148914691236517205L)
"""
# The grid points one step from ``cell``: xor 1 swaps 0 and 1, xor 3 swaps 1 and 2.
_STEPS = """
  concat(array(cell), flatten(transform(sequence(0, 62, 2), i ->
    CASE (shiftrightunsigned(cell, i) & 3L)
      WHEN 0L THEN array(cell ^ shiftleft(1L, i))
      WHEN 1L THEN array(cell ^ shiftleft(1L, i), cell ^ shiftleft(3L, i))
      ELSE array(cell ^ shiftleft(3L, i)) END)))
"""


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit integer; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[s:e], SEED) for s, e in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as ``bigint``; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), shingle_words) for t in texts], pa.int64())

    return hashed.asNondeterministic()(text)


def _cells(points: DataFrame, steps: int, name: str) -> DataFrame:
    """Every grid point within ``steps`` of each fingerprint's own."""
    cells = points.selectExpr(f"fingerprint AS {name}", f"{_POINT} AS cell")
    for _ in range(steps):
        cells = cells.selectExpr(name, f"explode({_STEPS}) AS cell")
    return cells.distinct() if steps > 1 else cells


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` with ``a < b``: distinct values of ``fingerprint`` that
    differ in at most ``max_bits`` bits."""
    near = _cells(fingerprints, max_bits // 2, "a")
    far = _cells(fingerprints, max_bits - max_bits // 2, "b")
    order = "a < b" if max_bits % 2 == 0 else "a <> b"
    pairs = near.join(far, "cell").where(order).where(f"bit_count(a ^ b) <= {int(max_bits)}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of
    ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``max_bits`` bits.  Texts without a word share the
    fingerprint 0.  Repeated rows stay; a row without id gets its group's.
    """
    hashed = cut(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    distinct = cut(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = components(close_pairs(distinct.select("fingerprint"), max_bits))
    members = linked.join(distinct, linked["id"] == distinct["fingerprint"])
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = members.join(smallest, "component").select("fingerprint", "smallest")
    named = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group: that of its smallest ``doc_id``.

    Rows without id name no group and stay as they are.
    """
    kept = groups(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.unionByName(docs.where("doc_id IS NULL"))
