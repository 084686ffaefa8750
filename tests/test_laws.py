"""Laws of jobs whose exact result SQL does not state."""

from pyspark.sql import functions as F
from strata.plans import common as c
from strata.plans import reports


def test_hot_key_split_covers_every_row(spark, tables):
    only = reports.hot_key_gold(spark, tables, mode="only").agg(F.sum("total_users")).first()[0]
    without = reports.hot_key_gold(spark, tables, mode="without").agg(F.sum("total_users")).first()[0]
    assert only > 0 and only + without == c.landing(spark, tables).count()


def test_validation_summary_laws(spark, tables):
    from strata.plans import quality

    rows = quality.landing_validation_summary(spark, tables).collect()
    distinct = c.landing(spark, tables).select("source_file", "record_pos").distinct().count()
    per_rule = {}
    for r in rows:
        assert 0 <= r.failing <= r.records
        per_rule[r.rule] = per_rule.get(r.rule, 0) + r.records
    assert set(per_rule) == {"bad_time", "bad_birth", "future_birth", "bad_sexo", "bad_email", "missing_name"}
    assert all(total == distinct for total in per_rule.values())
    bad_time_days = {r.dt_base for r in rows if r.rule == "bad_time" and r.failing > 0}
    assert bad_time_days == {None}
