import numpy as np
import pytest

from strata.llm import neighbours, vector_groups
from tests.llm.test_simhash import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows], SCHEMA)


def odd_rows(width):
    """Made-up rows without a direction."""
    zero = [0.0] * width
    return [(90_000, None), (90_050, zero), (90_100, [float("nan"), *zero[1:]]), (90_150, [None, *zero[1:]]), (90_200, [float("inf"), *zero[1:]]), (90_250, [])]


def sample(count, width=16, seed=0):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, width)).astype("f4")
    for i in range(0, count // 3):
        rows[i] = rows[i % 9] + (rng.normal(size=width) * 0.05 if i % 4 else 0)
    return rows


def all_cosines(rows):
    rows = rows.astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


@pytest.mark.parametrize("relax", [1.0, neighbours.RELAX])
def test_nearest_against_all(spark, relax, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 32)
    rows = sample(1500)
    frame = table(spark, [*enumerate(rows), *odd_rows(16)])
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), relax=relax, shard_rows=600).collect()
    cosine, hits = all_cosines(rows), 0
    by_query = {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append(r)
        assert r["score"] == pytest.approx(cosine[r["query_id"], r["vec_id"]], abs=1e-12)
    assert set(by_query) == set(range(0, 1500, 50))
    for query, got in by_query.items():
        got.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        order = [i for i in np.lexsort((np.arange(1500), -cosine[query].round(12))) if i != query][:5]
        hits += len({r["vec_id"] for r in got} & set(order))
        if relax == 1:
            assert [r["vec_id"] for r in got] == order
    assert hits >= 0.9 * 5 * len(by_query)


def test_many_equal_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(20_000)] + [(20_001, [1.0, 0.0]), (20_002, [2.0, 4.0])]
    frame = table(spark, rows)
    found = neighbours.nearest(frame, frame.where("vec_id IN (0, 3, 20001)"), shard_rows=6000).collect()
    want = {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 20_001: [0, 1, 2, 3, 4]}
    assert {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in want} == want


def test_search_skips_most_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 64))
    rows = centres[rng.integers(0, 40, 12_000)] + rng.normal(size=(12_000, 64)) * 0.5
    ids = np.arange(len(rows))
    tree, asked = neighbours.VantageTree(ids, rows, 5), ids[::50]
    found = tree.search(asked, rows[asked], 5, neighbours.RELAX)
    cosine = all_cosines(rows)[asked]
    cosine[np.arange(len(asked)), asked] = -1
    best = {(q, v) for q, row in zip(asked.tolist(), np.argsort(-cosine)[:, :5].tolist(), strict=True) for v in row}
    hits = best & set(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist(), strict=True))
    assert len(hits) >= 0.9 * len(best)
    assert tree.compared < 0.5 * len(asked) * len(ids)


def test_nearest_of_few_rows(spark):
    frame = table(spark, [(0, [1, 0]), (50, [1, 1]), (50, [1, 1]), (3, [1, 0, 0])])
    found = sorted(tuple(r)[:3] for r in neighbours.nearest(frame, frame).collect())
    assert found == [(0, 1, 50), (50, 1, 0)]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_groups_against_all(spark):
    rows = sample(1200, seed=3)
    frame = table(spark, [*enumerate(rows), *odd_rows(16)])
    found = {r["vec_id"]: r for r in vector_groups.groups(frame).collect()}
    assert len(found) == 1206
    linked = all_cosines(rows) >= 0.95
    np.fill_diagonal(linked, False)
    want = smallest_reachable(range(1200), np.argwhere(linked).tolist())
    for i in range(1200):
        r = found[i]
        assert (r["n_links"], r["component_id"], r["kept"]) == (linked[i].sum(), want[i], want[i] == i)
    for i, _ in odd_rows(16):
        assert tuple(found[i]) == (i, 0, i, True)
    assert vector_groups.groups(frame.limit(0)).count() == 0


def test_large_groups_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "GROUP_BLOCK", 50)
    rng = np.random.default_rng(8)
    rows = rng.normal(size=16) + rng.normal(size=(400, 16)) * 0.01
    found = vector_groups.groups(table(spark, enumerate(rows))).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(399, 0)}


def test_no_link_below_the_threshold(spark):
    # Two close pairs whose vectors are 0.949995 alike at most across pairs.
    angle = np.arccos(0.949995)
    turns = [0.0, 0.1, 0.1 + angle, 0.2 + angle]
    rows = [(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turns)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_groups.groups(frame).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2)}


def test_vectors_of_different_lengths_never_link(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.01]), (4, [1.0, 0.0, 0.01]), (5, [2.0])]
    found = {r["vec_id"]: r["component_id"] for r in vector_groups.groups(table(spark, rows)).collect()}
    assert found == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5}


def test_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "MIN_RECALL", 1.1)
    monkeypatch.setattr(vector_groups, "MAX_ROUNDS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        vector_groups.groups(table(spark, enumerate(sample(60))))
