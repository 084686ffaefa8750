"""Boundary rows of the layer rules, built by the test.

The names, e-mails and addresses below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.layers import gold_rollup, to_bronze, to_gold, to_silver
from strata.operators.quality import validation_flags
from strata.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, LANDING_FIELDS, LISTED_LANDING, SILVER_COLUMNS

AS_OF = dt.date(2024, 2, 1)
DAY = "2024-01-15 10:00:00.000001"

# (nascimento, sexo, dt_update, expected idade, expected grupo_idade)
ROWS = [
    ("2024-02-01", "F", DAY, 0, "Criança"),
    ("2011-02-01", "F", DAY, 12, "Criança"),
    ("2011-01-31", "F", DAY, 13, "Adolescente"),
    ("2006-02-01", "F", DAY, 17, "Adolescente"),
    ("2006-01-31", "F", DAY, 18, "Adulto"),
    ("1958-02-01", "F", DAY, 65, "Adulto"),
    ("1958-01-31", "F", DAY, 66, "Idoso"),
    ("2024-02-02", "F", DAY, -1, "Criança"),
    (None, "F", DAY, None, "Criança"),
    ("2023-02-30", "M", DAY, None, "Criança"),
    ("2000-02-29", "M", "2024-01-15 23:59:59.999999", 23, "Adulto"),
    ("2000-02-29", "M", "2024-01-16 00:00:00", 23, "Adulto"),
    ("2000-02-29", None, "not a time", 23, "Adulto"),
]


def _landing(spark, rows):
    data = []
    for i, (born, sexo, upd, *_rest) in enumerate(rows):
        rec = {
            "nome": f"Pessoa {i}",
            "sexo": sexo,
            "endereco": f"Rua {i}\nCidade",
            "telefone": f"555-{i}",
            "email": f"p{i}@example.com",
            "foto": None,
            "nascimento": born,
            "profissao": "Teste",
            "dt_update": upd,
        }
        data.append(tuple(rec[f] for f in LANDING_FIELDS))
    return spark.createDataFrame(data, ", ".join(f"{f} string" for f in LANDING_FIELDS))


def test_silver_ages_and_groups(spark):
    silver = to_silver(to_bronze(_landing(spark, ROWS)), AS_OF)
    assert silver.columns == SILVER_COLUMNS
    got = sorted(
        ((r.nome, r.idade, r.grupo_idade) for r in silver.collect()), key=lambda t: int(t[0].split()[1])
    )
    want = [(f"Pessoa {i}", r[3], r[4]) for i, r in enumerate(ROWS)]
    assert got == want


def test_gold_of_boundary_rows(spark):
    gold = to_gold(to_silver(to_bronze(_landing(spark, ROWS)), AS_OF))
    assert gold.columns == GOLD_COLUMNS
    d15, d16 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)
    want = {
        (None, "Adulto", None, 23.0, 1),
        (d15, "Adolescente", "F", 15.0, 2),
        (d15, "Adulto", "F", 41.5, 2),
        (d15, "Adulto", "M", 23.0, 1),
        (d15, "Criança", "F", 3.67, 4),
        (d15, "Criança", "M", None, 1),
        (d15, "Idoso", "F", 66.0, 1),
        (d16, "Adulto", "M", 23.0, 1),
    }
    assert {tuple(r) for r in gold.collect()} == want
    assert sum(r.total_users for r in gold.collect()) == len(ROWS)


def test_bronze_keeps_every_row_and_text(spark):
    landing = _landing(spark, ROWS + ROWS[:2])
    bronze = to_bronze(landing)
    assert bronze.columns == BRONZE_COLUMNS
    assert bronze.count() == len(ROWS) + 2
    assert bronze.where(F.col("endereco").contains("\n")).count() == len(ROWS) + 2


def test_rollup_levels_cover_the_same_rows(spark):
    rolled = gold_rollup(to_silver(to_bronze(_landing(spark, ROWS)), AS_OF))
    totals = {r.rollup_level: 0 for r in rolled.collect()}
    for r in rolled.collect():
        totals[r.rollup_level] += r.total_users
    assert totals == {"group": 13, "day_group": 13, "day": 13, "all": 13}
    overall = rolled.where("rollup_level = 'all'").first()
    # Known ages sum to 259 over 11 rows: 23.5454... rounds to 23.55.
    assert overall.idade_media == 23.55


def test_email_followed_by_a_line_feed_is_bad(spark):
    rows = [{"record_pos": i, "email": e} for i, e in enumerate(["a@b.com", "a@b.com\n"])]
    flags = validation_flags(spark.createDataFrame(rows, LISTED_LANDING))
    assert [r.bad_email for r in flags.orderBy("record_pos").collect()] == [False, True]
