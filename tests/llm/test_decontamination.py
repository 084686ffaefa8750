import random
import re

import numpy as np
import pytest

from strata.llm import decontamination as dc
from strata.llm.word_index import WordIndex

DOCS = "doc_id long, text string, items string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def brute(docs, items, width):
    """By comparing every window with every place."""
    phrases = {}
    for i, text in items:
        w = words(text)
        for at in range(max(1, len(w) - width + 1) if w else 0):
            phrases.setdefault(tuple(w[at : at + width]), set()).add(str(i))
    out = []
    for i, text in docs:
        w, hit, seen = words(text), set(), set()
        for at in range(len(w)):
            for n in {len(p) for p in phrases}:
                if at + n <= len(w) and tuple(w[at : at + n]) in phrases:
                    hit.update(range(at, at + n))
                    seen |= phrases[tuple(w[at : at + n])]
        out.append((i or 0, len(w), sorted(hit), sorted(seen)))
    return sorted(out)


def found(spark, docs, items, width):
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3)
    rows = dc.find_items(frame, spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int"), width)
    return sorted((r["doc_id"] or 0, r["n_words"], [w for s in r["spans"] for w in range(*s)], r["items"]) for r in rows.collect())


@pytest.mark.parametrize("shard, part", [(2_000_000, 4_000_000), (50, 300)])
def test_same_as_comparing_all_windows(spark, monkeypatch, shard, part):
    monkeypatch.setattr(dc, "SHARD_WORDS", shard)
    monkeypatch.setattr(dc, "SHARD_BYTES", 20 * shard)
    monkeypatch.setattr(dc, "PART_BYTES", part)
    rng = random.Random(shard)
    text = lambda n, letters="abç": " ".join(rng.choices(letters, k=n))
    items = [(i, text(rng.randint(3, 14))) for i in range(12)] + [(12, "zed"), (12, "zed"), (13, None), (14, ""), (15, text(9)), (16, "a " * 30)]
    docs = [(i, rng.choice([" ", "-", "\n, "]).join([text(rng.randint(0, 40)), rng.choice(items)[1] or "", text(9, "abxyz")])) for i in range(1, 60)]
    docs += [(None, "A a, a A a-a A a"), (70, None), (71, ""), (72, "a " * 300), (73, "Zed!"), (73, "Zed!"), (74, "é" * 70_000)]
    assert found(spark, docs, items, 5) == brute(docs, items, 5)


def test_no_rows(spark):
    assert found(spark, [(1, "a b")], [(None, "a b")], 10) == [(1, 2, [], [])]
    assert dc.find_items(spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id int, text string")).count() == 0


@pytest.mark.parametrize("size, letters", [(0, 1), (1, 1), (60, 2), (3000, 150)])
def test_index_finds_every_place(size, letters):
    rng = np.random.default_rng(size)
    seq = rng.integers(1, letters + 1, size)
    seq[size // 2 : size // 2 + size // 5] = seq[: size // 5]
    text = np.concatenate([seq[:40], rng.integers(1, letters + 2, 20)])
    begin = rng.integers(0, max(1, len(text) - 8), 50)
    length = rng.integers(1, 8, 50)
    phrase, at = WordIndex(seq, letters + 1).find(text, begin, length)
    want = [
        (i, j)
        for i in range(50)
        for j in range(size - length[i] + 1)
        if (seq[j : j + length[i]] == text[begin[i] : begin[i] + length[i]]).all()
    ]
    assert sorted(zip(phrase.tolist(), at.tolist(), strict=True)) == want
