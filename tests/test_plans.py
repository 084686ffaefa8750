"""Physical plans: shuffles only where needed, pruned scans, no Python."""

from strata.operators.layers import to_gold
from strata.plans import common as c
from strata.plans import reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_and_silver_are_narrow(spark, tables):
    for df in (c.bronze(spark, tables), c.silver(spark, tables, "2024-07-01")):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "foto" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_gold_is_one_partial_then_final_aggregate(spark, tables):
    plan = plan_of(to_gold(c.silver(spark, tables, "2024-07-01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "email" not in schema and "endereco" not in schema


def test_hot_key_aggregates_combine_before_shuffle(spark, tables):
    plan = plan_of(reports.daily_user_counts(spark, tables))
    assert plan.index("partial_count") < plan.rindex("Exchange")


def test_dedup_shuffles_the_text_once(spark, tables):
    plan = plan_of(c.bronze(spark, tables).dropDuplicates())
    assert plan.count("Exchange hashpartitioning") == 1
