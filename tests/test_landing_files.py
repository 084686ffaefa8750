"""Generated records written as landing files and read back."""

import json
import os

from pyspark.sql import functions as F
from strata.sources.synthetic import generate_users


def test_generator_repeats_and_ignores_partitioning(spark):
    a = generate_users(spark, 500, seed=3)
    b = generate_users(spark, 500, seed=3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate_users(spark, 500, seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    counts = {r.sexo: r["count"] for r in a.groupBy("sexo").count().collect()}
    assert set(counts) == {"M", "F"} and min(counts.values()) > 150


def test_generated_values_parse(spark):
    from strata.operators.layers import to_bronze

    bronze = to_bronze(generate_users(spark, 300, seed=1, interval_seconds=0.25))
    assert bronze.where(F.col("dt_update").isNull() | F.col("dt_nascimento").isNull()).count() == 0
