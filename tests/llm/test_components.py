import random

from strata.llm.components import components
from tests.llm.test_simhash import smallest_reachable


def test_same_as_union_find(spark):
    rng = random.Random(1)
    chain = [(i + 1, i) for i in range(1000, 1200)]
    star = [(5000, i) for i in range(2000, 2300)]
    links = chain + star + [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(7, 7)]
    ids = {i for a, b in links if a != b for i in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(ids)
    assert {r["id"]: r["component"] for r in found} == smallest_reachable(ids, links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
