"""Age and banding on random dates against a plain Python statement."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.ages import age_group, age_years

dates = st.dates(min_value=dt.date(1850, 1, 1), max_value=dt.date(2100, 12, 31))


def expected(born, as_of):
    age = math.floor((as_of - born).days / 365.25)
    if age > 65:
        group = "Idoso"
    elif 18 <= age <= 65:
        group = "Adulto"
    elif 13 <= age <= 17:
        group = "Adolescente"
    else:
        group = "Criança"
    return age, group


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=300))
def test_age_and_group_match_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "born date, as_of date")
    idade = age_years(F.col("born"), F.col("as_of"))
    rows = df.select("born", "as_of", idade.alias("idade"), age_group(idade).alias("g")).collect()
    for r in rows:
        assert (r.idade, r.g) == expected(r.born, r.as_of), (r.born, r.as_of)


def test_unknown_age_is_child(spark):
    df = spark.createDataFrame([(None,)], "born date")
    idade = age_years(F.col("born"), dt.date(2024, 2, 1))
    r = df.select(idade.alias("idade"), age_group(idade).alias("g")).first()
    assert r.idade is None and r.g == "Criança"
