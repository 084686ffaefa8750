"""Which sets of columns identify a record.

Every set of columns is a key or is not; there are 511 for nine columns, too many to test
each over a large table.  But two records that agree in some columns rule out every set
within these columns at once.  So the search keeps such agreements, works out the smallest
sets that none of them rules out, and only tests those.  Each set that fails yields new
agreements.  When none fails, these sets are exactly the minimal keys.

Agreements found in a sample are as good as any others, so the search first runs there.
The sample takes all rows of some values, because rows drawn singly rarely agree.  Over the
whole table a set is tested by 64-bit hashes, which are all that is moved; only rows whose
hashes meet are then compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

SAMPLE_ROWS = 10_000
# Groups of rows compared per pass; one that agrees is enough to go on.
COMPARED_GROUPS = 1_000


def smallest_open_sets(agreements: set[int], columns: int) -> list[int]:
    """The minimal non-empty sets, as bit masks, that lie within no agreement."""
    found: list[int] = []
    for mask in sorted(range(1, 1 << columns), key=int.bit_count):
        if all(mask & ~a for a in agreements) and not any(mask & k == k for k in found):
            found.append(mask)
    return found


def _chosen(mask: int, columns: int) -> list[int]:
    return [i for i in range(columns) if mask >> i & 1]


def _hash(mask: int, columns: int) -> Column:
    """One number for a row's values in a set of columns.  NULLs leave a hash as it is, so
    their places are hashed too."""
    return F.xxhash64(F.lit(mask), F.col("nulls").bitwiseAND(F.lit(mask)), *[F.col(f"c{i}") for i in _chosen(mask, columns)])


def _meeting(records: DataFrame, masks: Sequence[int], columns: int) -> DataFrame:
    """Records that seem to share their values in one of the sets with a different record:
    some of them, if there are many."""
    hashes = F.explode(F.array(*[_hash(m, columns) for m in masks])).alias("h")
    # Nearly all hashes differ, so they are moved before they are grouped.
    pairs = records.select(_hash((1 << columns) - 1, columns).alias("id"), hashes).repartition("h")
    shared = pairs.groupBy("h").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b")
    groups = [r["h"] for r in shared.select("h").limit(COMPARED_GROUPS).collect()]
    spark = records.sparkSession
    return records.select("*", hashes).join(F.broadcast(spark.createDataFrame([(h,) for h in groups], "h bigint")), "h").drop("h")


def _agreements(records: DataFrame, masks: Sequence[int], columns: int) -> set[int]:
    """For sets that are no keys, the columns in which records that share their values agree."""
    # Digests of one length stand for the values; NULL has one that no text has.
    digests = F.array(*[F.coalesce(F.md5(f"c{i}"), F.lit("-" * 32)) for i in range(columns)])
    part = lambda mask: F.sha2(F.concat(*[F.col("d")[i] for i in _chosen(mask, columns)]), 256)
    tests = F.array(*[F.struct(F.lit(m).alias("mask"), part(m).alias("part")) for m in masks])
    shared = (
        records.select(digests.alias("d"))
        .select("d", F.explode(tests).alias("t"))
        .groupBy("t.mask", "t.part")
        .agg(F.min("d").alias("a"), F.max("d").alias("b"))
        .where("a <> b")
    )
    same: Column = F.lit(0)
    for i in range(columns):
        same = same + F.when(F.col("a")[i] == F.col("b")[i], 1 << i).otherwise(0)
    # As many rows as there are sets of columns, at most.
    return {r["same"] for r in shared.select(same.alias("same")).distinct().collect()}


def _sample(records: DataFrame, columns: int) -> DataFrame:
    """All records of some values of each column, about ``SAMPLE_ROWS`` in all."""
    share = max(1, records.count() * columns // SAMPLE_ROWS)
    taken = [F.pmod(F.xxhash64(f"c{i}"), F.lit(share)) == 0 for i in range(columns)]
    # A frequent value may be among them.
    return records.where(reduce(or_, taken)).limit(10 * SAMPLE_ROWS).checkpoint()


def minimal_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(key_fields, field_count, null_records)``: every minimal set of ``columns`` in
    which no two different records of ``rows`` agree.

    Values are compared as exact text and NULLs equal each other; rows equal in all
    columns are one record.  ``null_records`` counts records with a NULL in the set.
    ``rows`` are read several times, so they must come out the same each time.
    """
    columns = sorted(columns)
    n = len(columns)
    ensure_checkpoint_dir(rows.sparkSession)
    nulls = reduce(add, [F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(columns)])
    records = rows.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)], nulls.alias("nulls"))
    found: set[int] = set()
    sample = _sample(records, n)
    while new := _agreements(sample, smallest_open_sets(found, n), n):
        found |= new
    keys = smallest_open_sets(found, n)
    while new := _agreements(_meeting(records, keys, n), keys, n):
        found |= new
        keys = smallest_open_sets(found, n)
    counted = F.array(*[
        F.struct(
            F.lit(",".join(columns[i] for i in _chosen(mask, n))).alias("key_fields"),
            F.lit(mask.bit_count()).alias("field_count"),
            (F.col("nulls").bitwiseAND(F.lit(mask)) != 0).cast("bigint").alias("n"),
        )
        for mask in keys
    ])
    everything = (1 << n) - 1
    # Two hashes, so that no record is taken for another.
    values = [F.col(f"c{i}") for i in range(n)]
    once = records.select("nulls", _hash(everything, n).alias("id"), F.xxhash64(F.lit(-1), *reversed(values)).alias("id2")).distinct()
    return once.select(F.explode(counted).alias("k")).groupBy("k.key_fields", "k.field_count").agg(F.sum("k.n").alias("null_records"))
