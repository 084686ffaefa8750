"""Key discovery against testing every set of columns; rows are made up."""

import itertools
import random

import pytest

from strata.operators import record_keys as rk
from strata.plans import common as c
from strata.plans import quality
from strata.schemas import LANDING_FIELDS


def brute(rows, columns):
    records = {tuple(r) for r in rows}
    order = sorted(range(len(columns)), key=lambda i: columns[i])
    keys = []
    for n in range(1, len(columns) + 1):
        for chosen in itertools.combinations(order, n):
            if any(set(k) <= set(chosen) for k in keys):
                continue
            if len({tuple(r[i] for i in chosen) for r in records}) == len(records):
                keys.append(chosen)
    return sorted((",".join(columns[i] for i in k), len(k), sum(any(r[i] is None for i in k) for r in records)) for k in keys if records)


@pytest.mark.parametrize("rows, values", [(0, 1), (1, 1), (30, 2), (60, 3), (200, 6)])
def test_every_minimal_key(spark, monkeypatch, rows, values):
    monkeypatch.setattr(rk, "SAMPLE_ROWS", 20)
    rng = random.Random(rows)
    names = ["e", "b", "d", "a", "c"]
    data = [[rng.choice([None, "", *map(str, range(values))]) for _ in names] for _ in range(rows)]
    frame = spark.createDataFrame(data + data[:5], ", ".join(f"{n} string" for n in names))
    assert sorted(tuple(r) for r in rk.minimal_keys(frame, names).collect()) == brute(data, names)


def test_only_rows_whose_hashes_meet_are_compared(spark, monkeypatch):
    monkeypatch.setattr(rk, "SAMPLE_ROWS", 20)
    compared, agreements = [], rk._agreements

    def counted(records, *rest):
        compared.append(records.count())
        return agreements(records, *rest)

    monkeypatch.setattr(rk, "_agreements", counted)
    # Made up: only one pair of rows shares both "a" and "b".
    data = [(str(i // 2), str(i % 2 if i else 1), str(i)) for i in range(3000)]
    frame = spark.createDataFrame(data, "a string, b string, c string")
    assert [tuple(r) for r in rk.minimal_keys(frame, ["a", "b", "c"]).collect()] == [("c", 1, 0)]
    assert max(compared) <= 200


def test_landing(spark, small_tables):
    landing = c.landing(spark, small_tables).select(*LANDING_FIELDS)
    found = sorted(tuple(r) for r in quality.landing_key_discovery(spark, small_tables).collect())
    assert found == brute([tuple(r) for r in landing.collect()], LANDING_FIELDS)
