import random

import pytest

from strata.llm import passages


def brute(docs, width):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for at in range(len(words) - width + 1):
            key = tuple(words[at : at + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - width + 1):
            if first[tuple(words[at : at + width])] < i:
                gone.update(range(at, at + width))
        out.append((i, len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("batch", [4096, 7])
def test_same_as_comparing_all_windows(spark, monkeypatch, batch):
    monkeypatch.setattr(passages, "DOCS_AT_ONCE", batch)
    rng = random.Random(batch)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 60))) for _ in range(6)]
    docs = [(7, None), (9, ""), (11, "a " * 400), (3, "a " * 20), (12, "x" * 90_000)]
    for i in range(20, 140):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(rng.choices(["ä", "b", "c d", "e"], k=rng.randint(0, 30))) for _ in range(4)]
        docs.append((i, rng.choice([" ", "\n", "\t \r"]).join(parts)))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, begin int").repartition(3)
    assert sorted(tuple(r) for r in passages.remove_repeats(frame).collect()) == brute(docs, 13)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], schema)
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.remove_repeats(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert passages.remove_repeats(spark.createDataFrame([], schema)).count() == 0
