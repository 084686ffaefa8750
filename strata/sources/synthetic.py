"""A repeatable generator of synthetic landing records, run on Spark.

Every value is a function of ``(seed, field, id)`` through an MD5-based
hash, so the rows do not depend on how ``spark.range`` is partitioned and
the same seed always gives the same table.  Record times run from
``start`` in steps of ``interval_seconds``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import LANDING_FIELDS

# Invented vocabularies for the generated records.
GIVEN_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Elisa", "Fábio", "Gisele", "Hugo", "Iara", "João"]
FAMILY_NAMES = ["Almeida", "Barros", "Cardoso", "Dias", "Esteves", "Farias", "Gomes", "Lima"]
STREETS = ["Rua das Flores", "Avenida Central", "Travessa do Sol", "Alameda Norte"]
CITIES = ["Lagoa Serena/MG", "Porto Claro/SC", "Serra Alta/PE", "Vila Nova/RS"]
OCCUPATIONS = ["Contador", "Designer", "Enfermeira", "Engenheiro", "Professor", "Vendedor"]
SEXES = ["M", "F"]
SEX_WEIGHTS = [0.5, 0.5]

_SPAN = 2**32


def _hash(seed: int, field: str) -> Column:
    """A 32-bit unsigned hash of ``<seed>:<field>:<id>``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def _pick(values: Sequence[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def weighted_choice(values: Sequence[str], weights: Sequence[float], h: Column) -> Column:
    """A categorical value drawn with ``weights`` from a uniform hash."""
    u = h / F.lit(float(_SPAN))
    total = float(sum(weights))
    out = F.lit(values[-1])
    acc = 0.0
    branches = []
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        branches.append((acc, v))
    for bound, v in reversed(branches):
        out = F.when(u < F.lit(bound), F.lit(v)).otherwise(out)
    return out


def generate_users(
    spark: SparkSession,
    n: int = 100,
    seed: int = 0,
    start: str = "2024-01-01 00:00:00",
    interval_seconds: float = 0.1,
) -> DataFrame:
    """``n`` landing records of nine strings plus their ``id``."""
    base = spark.range(n)
    h = {f: _hash(seed, f) for f in ("given", "family", "street", "number", "city", "phone",
                                     "mail", "photo", "birth", "job", "sexo")}
    given = _pick(GIVEN_NAMES, h["given"])
    family = _pick(FAMILY_NAMES, h["family"])
    micros = F.unix_micros(F.to_timestamp(F.lit(start))) + (
        F.col("id") * F.lit(int(round(interval_seconds * 1_000_000)))
    )
    values = {
        "nome": F.concat_ws(" ", given, family),
        "sexo": weighted_choice(SEXES, SEX_WEIGHTS, h["sexo"]),
        "endereco": F.format_string(
            "%s, %d\n%s", _pick(STREETS, h["street"]), (h["number"] % 9999 + 1).cast("int"),
            _pick(CITIES, h["city"]),
        ),
        "telefone": F.format_string(
            "(%02d) 9%04d-%04d", (h["phone"] % 89 + 11).cast("int"),
            (h["phone"] / 100 % 10000).cast("int"), (h["phone"] / 1000000 % 10000).cast("int"),
        ),
        "email": F.format_string(
            "%s.%s%d@example.com", F.lower(given), F.lower(family), (h["mail"] % 1000).cast("int")
        ),
        "foto": F.concat(F.lit("https://img.example.com/"), F.substring(F.md5(F.col("id").cast("string")), 1, 12), F.lit(".jpg")),
        "nascimento": F.date_format(
            F.date_sub(F.lit("2021-01-01").cast("date"), (h["birth"] % 40000).cast("int")), "yyyy-MM-dd"
        ),
        "profissao": _pick(OCCUPATIONS, h["job"]),
        "dt_update": F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    }
    return base.select("id", *[values[f].alias(f) for f in LANDING_FIELDS])
