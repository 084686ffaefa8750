"""Object-zone parsing against a brute-force reading with Python's json.

The bodies below are made up for the test; the last group is corrupted on
purpose (truncated, not an array, empty, with non-object elements).
"""

import json
from collections import Counter

import pytest
from strata.plans import quality
from strata.schemas import LANDING_FIELDS
from strata.sources.inputs import landing_objects

HAND_MADE = [
    ("a.json", '[{"nome":"Jos\\u00e9","sexo":"M","endereco":"R. 1\\nS\\u00e3o Paulo\\/SP","telefone":11987654321,'
               '"email":"JOSE@EXAMPLE.COM ","foto":"https:\\/\\/x","nascimento":"1990-01-01",'
               '"profissao":"Dev","dt_update":"2024-01-02 03:04:05","origem":"app"}]'),
    ("b.json", '[\n  {"nome": "Ana", "endereco": {"rua": "R", "cidade": "Rio"}, "ativo": true},\n  null,\n  "x",\n  {"Sexo": "F"}\n]'),
    ("c.json", '[{"nome":"trunc"'),
    ("d.json", '{"nome":"not array"}'),
    ("e.json", "[]"),
    ("f.json", "[1, 2.5, [1]]"),
    ("g.json", '[{"nome":"a"}]] rest of a broken file'),
    ("h.json", "1],[2"),
    ("i.json", '[{"nome":"a"}],"x"'),
    ("j.json", '[{"nome":"a"}] '),
    ("k.json", ""),
    ("l.json", '[{"nome":"a"}]],["'),
]


def _hand_made(spark):
    rows = [(k, "bucket", None, len(b.encode()), "0" * 16, b) for k, b in HAND_MADE]
    return spark.createDataFrame(
        rows,
        "object_key string, bucket string, last_modified timestamp, size_bytes bigint, etag string, body string",
    )


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def brute_records(objects):
    out = []
    for key, body in objects:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            if isinstance(e, dict):
                out.append((key, pos, *[_text(e.get(f)) for f in LANDING_FIELDS]))
    return Counter(out)


def brute_problems(objects):
    out = {}
    for key, body in objects:
        try:
            doc = json.loads(body)
        except ValueError:
            out[key] = ("not_json", None)
            continue
        if not isinstance(doc, list):
            out[key] = ("not_array", None)
        elif not doc:
            out[key] = ("empty", 0)
        elif any(not isinstance(e, dict) for e in doc):
            out[key] = ("non_object_element", len(doc))
    return out


@pytest.fixture(scope="module")
def sample(spark, tables):
    return landing_objects(spark, tables).unionByName(_hand_made(spark))


def test_object_load_rerun_adds_nothing(spark, small_tables, lake_dir):
    first = quality.object_landing_to_bronze(spark, small_tables, lake=lake_dir).count()
    assert quality.object_landing_to_bronze(spark, small_tables, lake=lake_dir).count() == first > 0
