"""Reading embedding vectors for search and grouping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_USABLE = """
  size(vec) > 0 AND exists(vec, x -> x <> 0)
  AND forall(vec, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
"""


def usable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vec)`` of the rows that have a direction: vectors that are
    NULL, empty, zero or hold a NULL or non-finite number are left out, as are
    rows without an id.  Of rows that share an id the smallest vector counts."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vec"))
    return rows.where("vec_id IS NOT NULL").where(_USABLE).groupBy("vec_id").agg(F.min("vec").alias("vec"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest entry is divided out first, so
    that very large and very small vectors keep their direction."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", unit(a), unit(b))
