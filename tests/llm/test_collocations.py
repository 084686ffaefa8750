import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import collocations as co

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def brute(docs, least, top):
    """Counts every phrase of every piece."""
    count, total = Counter(), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, 5):
                for at in range(len(w) - n + 1):
                    count[lang, tuple(w[at : at + n])] += 1
    candidates = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, p), a in candidates.items():
        inside = [b for (m, q), b in candidates.items() if m == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(2000000 * a // (count[lang, p[:k]] + count[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        text = " ".join(p)
        rows.setdefault(lang, []).append((-score, -a, text.encode(), text, a, count[lang, p[:k]], count[lang, p[k:]], total[lang], score))
    return sorted((lang, i + 1, *r[3:]) for lang, found in rows.items() for i, r in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("least, share, top", [(5, 0.3, 2000), (3, 0.9, 7), (8, 0.0, 2000)])
def test_same_as_counting_all(spark, monkeypatch, least, share, top):
    monkeypatch.setattr(co, "SAMPLE_SHARE", share)
    monkeypatch.setattr(co, "BITMAP_BITS", 1 << 18)
    monkeypatch.setattr(co, "TEXT_BYTES", 3000)
    rng = random.Random(least)
    fixed = ["new york city", "São  Paulo", "a b c d e", "x\x01y ~ z"]
    docs = []
    for i in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(["the", "Of", "B", "c", "ñ", "d"]) for _ in range(rng.randint(0, 25))]
        text = "".join(p + rng.choice([" ", "\t", " ", ". ", "\n", ","]) for p in parts)
        docs.append((i, text, rng.choice(["en", "en", "pt", None])))
    docs += [(900, None, "en"), (901, "", "xx"), (902, "la " * 5000, "pt"), (903, ".,!\r", None), *docs[:40]]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(4)
    found = sorted(tuple(r) for r in co.collocations(frame, least, top).collect())
    assert found == brute(docs, least, top)


def test_no_rows(spark):
    assert co.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_each_size_is_counted_once_for_the_proposals(spark, monkeypatch):
    monkeypatch.setattr(co, "BITMAP_BITS", 1 << 18)
    docs = spark.createDataFrame([(i, "a b c d", "en", "x", 1) for i in range(40)], DOCS)
    proposed, found = np.zeros(co.BITMAP_BITS // 8, np.uint8), []
    for size in range(1, 5):
        more = co._frequent(docs, 30, proposed, [size])
        assert not (more & proposed).any()
        found.append(int(np.unpackbits(more).sum()))
        proposed |= more
    assert found == [4, 3, 2, 1]
    assert (co._frequent(docs, 30, proposed) == proposed).all()


def test_counts_are_added_up_and_travel_in_few_bytes(monkeypatch):
    monkeypatch.setattr(co, "COUNTS_AT_ONCE", 250_000)
    rng = np.random.default_rng(3)
    keys = np.append(rng.integers(0, 1 << 40, 200_000, np.uint64), np.uint64(5))
    n = np.append(rng.integers(1, 4, 200_000, np.uint64), np.uint64(co._MOST))
    lists = list(co._pack(iter([keys << np.uint64(24) | n] * 3)))
    assert len(lists) == 3 and sum(part.nbytes for part in lists) < 6 * 3 * len(keys)

    once = co._packed([keys << np.uint64(24) | n] * 2)
    found = {(r["head"] << 28) + low: r["n"] for r in once.to_pylist() for low in r["low"]}
    expected = Counter()
    for key, count in zip(keys.tolist(), n.tolist(), strict=True):
        expected[key] += 2 * count
    expected[5] = co._MOST
    assert found == expected
