import random

import pytest
import xxhash

from strata.llm import simhash


def plain(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints():
    for text in ["", "One", "ÀB cd", "a b c", "a  b\tc\nd É", "w " * 70_000 + "end of it"]:
        assert simhash.simhash(text.encode()) % 2**64 == plain(text)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_pairs_same_as_comparing_all(spark, bits):
    rng = random.Random(bits)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(40):
        near = rng.getrandbits(64)
        for _ in range(6):
            prints.add((near ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))) - (1 << 63))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
    assert {tuple(r) for r in simhash.close_pairs(frame, bits).collect()} == want


def test_groups_and_representatives(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(12)]
    rows = [(900 - i, rng.choice(base) + rng.choice(["", "", " x", " y z"])) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (5, base[0]), (5, base[0]), (None, base[1])]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, component_id string")
    prints = {i: plain(t) for i, t in rows if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(prints, links)
    found = simhash.groups(docs).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(rows) - 1
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    kept = simhash.representatives(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i) == sorted(set(want.values())) and ids.count(None) == 1
    assert simhash.groups(docs.limit(0)).count() == 0
