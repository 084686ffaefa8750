import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, anchors):
    """Made from all scores of all pairs, in Python's own whole numbers."""
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    label = {i: y for i, _, y in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fit = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:5])]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 70), (17, 64, 130), (5, 100, 3)])
@pytest.mark.parametrize("size", [300, 2**28])
def test_product(shape, size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def test_same_as_all_pairs(spark, monkeypatch):
    for name, value in {"GROUP_CANDIDATES": 150, "GROUP_ANCHORS": 20, "TILE_CANDIDATES": 40, "TILE_ANCHORS": 7}.items():
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(400, 20)).astype("f4")
    vecs[100:250] = vecs[rng.integers(0, 9, 150)]  # many equal vectors, thus ties
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vecs)]
    # Rows that take no part.
    odd = [(1000, None, 1), (1010, [None] * 20, 1), (1020, [float("nan")] * 20, 1), (1030, [float("inf")] * 20, 2), (1040, [1.0] * 20, None), (None, [1.0] * 20, 1), (1050, [1e30] * 20, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[10]]], SCHEMA)
    found = hn.mine(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, range(0, 400, 10))


def test_few_rows(spark):
    anchor = F.col("vec_id") == 0
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.9, 0.0], 2, ""), (3, [1.0], 2, ""), (4, [], 2, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hn.mine(frame, anchor).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hn.mine(frame.limit(0), anchor).count() == 0
    assert hn.mine(frame.where("label = 1"), anchor).count() == 0
