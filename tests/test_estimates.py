"""Approximate jobs against exact answers computed by Spark itself."""

from collections import Counter

from pyspark.sql import functions as F

from strata.plans import common as c
from strata.plans import reports


def test_distinct_emails_within_stated_error(spark, tables):
    approx = {r.dt_base: (r.records, r.approx_emails) for r in reports.approx_distinct_emails_daily(spark, tables).collect()}
    exact = {r.dt_base: (r.records, r.distinct_emails) for r in reports.daily_user_counts(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for day, (records, est) in approx.items():
        rows, n = exact[day]
        assert records == rows
        assert abs(est - n) <= (0.05 * n if n >= 100 else 5), day


def test_quantiles_within_rank_error(spark, tables):
    silver = c.silver(spark, tables, None)
    ages = {}
    for r in silver.select("grupo_idade", "sexo", "idade").where("idade IS NOT NULL").collect():
        ages.setdefault((r.grupo_idade, r.sexo), []).append(r.idade)
    for r in reports.approx_age_quantiles(spark, tables).collect():
        values = sorted(ages.get((r.grupo_idade, r.sexo), []))
        assert r.ages == len(values)
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = q * len(values)
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)


def test_full_sample_is_exact_and_seed_repeats(spark, tables):
    full = reports.sampled_gold_estimate(spark, tables, fraction=1.0, seed=7)
    gold = c.silver(spark, tables, None).groupBy(
        F.to_date("dt_update").alias("dt_base"), "grupo_idade", "sexo"
    ).count()
    got = Counter(tuple(r) for r in full.select("dt_base", "grupo_idade", "sexo", "est_users").collect())
    assert got == Counter((r[0], r[1], r[2], float(r[3])) for r in gold.collect())
    a = reports.sampled_gold_estimate(spark, tables, fraction=0.1, seed=3).collect()
    b = reports.sampled_gold_estimate(spark, tables, fraction=0.1, seed=3).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    kept = sum(r.sample_rows for r in a)
    total = c.landing(spark, tables).count()
    assert abs(kept - 0.1 * total) < 5 * (total * 0.1 * 0.9) ** 0.5


def test_sample_does_not_depend_on_the_split_size(spark, tables):
    whole = reports.sampled_gold_estimate(spark, tables, as_of="2024-07-01").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = reports.sampled_gold_estimate(spark, tables, as_of="2024-07-01").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(str, whole)) == sorted(map(str, split))
