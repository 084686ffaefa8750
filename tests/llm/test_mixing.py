import random
from collections import Counter

import pytest

from strata.llm import mixing


def cycle(names):
    return [(5, 2, 1)[i % 3] for i in range(len(names))]


def test_targets():
    assert mixing.targets({"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 75, "b": 75, "c": 150}
    assert mixing.targets({"a": 10, "b": 500}, {"a": 5, "b": 1}) == {"a": 30, "b": 480}
    assert mixing.targets({"a": 0, None: 7}, {"a": 5, None: 1}) == {"a": 0, None: 7}
    assert mixing.targets({}, {}) == {}


def test_shards_split_all_blocks_without_overlap():
    quotas = [40, 0, 7, 300]
    taken = [Counter() for _ in quotas]
    for shard in range(11):
        first, count = mixing.shard_quota(quotas, 11, shard, seed=4)
        assert abs(count.sum() - sum(quotas) / 11) <= 4
        for source, (a, n) in enumerate(zip(first, count, strict=True)):
            taken[source].update(range(a, a + n))
    assert taken == [Counter(range(q)) for q in quotas]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    sources = ["a", "a", "a", "a", "b", "b", "B", None, "tiny"]
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(sources[:-1]), i) for i in range(3000)]
    rows += [(3001, "w w", "tiny", 0), (3002, None, "void", 0), (3003, "", "a", 0), (17, "again " * 9, "b", 0), (17, "again " * 9, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int")
    options = {"shard_words": 9000, "block_words": 700}
    drawn = mixing.draw(docs, cycle, **options).collect()
    assert len(drawn) == len(rows)
    taken, goal = Counter(), {}
    for r in drawn:
        assert r["size"] == len((r["doc"]["text"] or "").split()) and len(r["shards"]) <= 3
        taken[r["doc"]["source"]] += r["size"] * len(r["shards"])
        goal[r["doc"]["source"]] = r["target"]
    for source, target in goal.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=2)
    mixed = mixing.mix(docs, cycle, **options)
    assert mixed.columns == docs.columns
    want = Counter({r["doc"]["doc_id"]: 0 for r in drawn})
    for r in drawn:
        want[r["doc"]["doc_id"]] += len(r["shards"])
    assert Counter(r["doc_id"] for r in mixed.collect()) == +want
    again = mixing.draw(docs.repartition(5), cycle, **options).collect()
    assert sorted((r["doc"]["doc_id"], r["shards"]) for r in again) == sorted((r["doc"]["doc_id"], r["shards"]) for r in drawn)


def test_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty, cycle).count() == 0
