"""Finding a known person behind a record typed by hand, without a common key.

* **Candidates.**  A typed record only meets the people who share one of a few keys with
  it: a birth date and initial, a birth date and the end of a phone number, or half of a
  phone number.  The typed birth date is also tried with day and month swapped and a year
  later, the usual slips.
* **Agreement.**  Each pair is graded on name, birth date and phone: equal, nearly equal,
  different, or unknown.
* **Weights.**  How much a grade says is learned from the pairs themselves by
  expectation-maximisation: the counts of all combinations of grades, under a hundred,
  are split into a matching and a non-matching part that explain them best.  No pair needs
  to be known as right.
* **Choice.**  The best candidate wins, with the probability that it and none of the
  others is right.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import phone_digits
from strata.session import ensure_checkpoint_dir

FIELDS = ["name", "birth", "phone"]
# Highest grade of each field; 0 is different, NULL is unknown.
GRADES = {"name": 3, "birth": 2, "phone": 2}
# Candidates of one key; a key that more people share says too little to go by.
MAX_SHARED = 1000
MIN_PROBABILITY = 0.5
# Keys by birth date and initial, birth date and end of the phone number, start and end of it.
KINDS = ["n", "p", "s", "e"]
ROUNDS = 200

_ACCENTS = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"
_TITLES = r"\b(dr|dra|sr|sra|prof|profa)\b\.?"


def name_key(name: Column) -> Column:
    """A name in plain lower-case letters, without title; NULL when nothing is left."""
    plain = F.regexp_replace(F.translate(F.lower(name), *_ACCENTS), _TITLES, " ")
    key = F.trim(F.regexp_replace(plain, "[^a-z]+", " "))
    return F.when(key != "", key)


def described(people: DataFrame, key: str) -> DataFrame:
    """``key`` with the normalised ``name``, ``birth`` and ``phone`` of
    ``people(nome, dt_nascimento, telefone)``; a phone keeps its last eleven digits."""
    return people.select(
        key, name_key(F.col("nome")).alias("name"), F.col("dt_nascimento").alias("birth"), F.right(phone_digits("telefone"), F.lit(11)).alias("phone")
    )


def _swapped(date: Column) -> Column:
    """The date with day and month exchanged, NULL where that is no date."""
    return F.try_to_date(F.date_format(date, "yyyy-dd-MM"), "yyyy-MM-dd")


def _meeting_keys(births: Column) -> list[Column]:
    """The keys under which a record can meet others, an array for each of ``KINDS``."""
    by_birth = lambda tag, part: F.transform(births, lambda d: F.concat(F.lit(tag), d.cast("string"), part))
    halves = [F.array(F.concat(F.lit("s"), F.left("phone", F.lit(6)))), F.array(F.concat(F.lit("e"), F.right("phone", F.lit(6))))]
    return [by_birth("n", F.left("name", F.lit(1))), by_birth("p", F.right("phone", F.lit(4))), *halves]


def _first_meeting() -> Column:
    """Whether a pair has not met under an earlier kind of key already, so that a pair
    that shares several keys counts once.  ``k_<kind>`` tells which keys the known
    person can be met under."""
    same = lambda part: part("phone") == part("k_phone")
    birth = F.array_contains("births", F.col("k_birth"))
    met = [
        birth & (F.left("name", F.lit(1)) == F.left("k_name", F.lit(1))),
        birth & same(lambda c: F.right(c, F.lit(4))),
        same(lambda c: F.left(c, F.lit(6))),
    ]
    kind, first = F.left("meet", F.lit(1)), F.lit(True)
    for i, tag in enumerate(KINDS[:-1]):
        before = F.coalesce(met[i] & F.col(f"k_{tag}"), F.lit(False))
        first = first & ~(kind.isin(KINDS[i + 1 :]) & before)
    return first


def _graded(pairs: DataFrame) -> DataFrame:
    """Add the grades of each pair; ``k_`` marks the known person's columns."""
    a, b = F.col("name"), F.col("k_name")
    # The last surname is often left out.
    short = lambda n: F.regexp_replace(n, " [a-z]+$", "")
    apart = F.least(F.levenshtein(a, b), F.levenshtein(a, short(b)), F.levenshtein(short(a), b))
    name = F.when(a == b, 3).when(apart <= 2, 2).when(apart * 3 <= F.length(a), 1).otherwise(0)
    d, e = F.col("birth"), F.col("k_birth")
    birth = F.when(d == e, 2).when((_swapped(d) == e) | (F.add_months(d, 12) == e), 1).otherwise(0)
    p, q = F.col("phone"), F.col("k_phone")
    phone = F.when(p == q, 2).when(F.levenshtein(p, q) <= 2, 1).otherwise(0)
    known = lambda x, y, grade: F.when(x.isNotNull() & y.isNotNull(), grade)
    return pairs.withColumns({"g_name": known(a, b, name), "g_birth": known(d, e, birth), "g_phone": known(p, q, phone)})


def match_odds(patterns: list[tuple], counts: list[int]) -> np.ndarray:
    """Odds that pairs with each combination of grades match, by
    expectation-maximisation over how often each combination occurs."""
    n = np.asarray(counts, float)
    # One indicator per field and grade; unknown grades have none.
    seen = [np.array([[p[i] == g for g in range(GRADES[f] + 1)] for p in patterns], float).reshape(len(n), -1) for i, f in enumerate(FIELDS)]
    match = [np.linspace(1, 10, s.shape[1]) ** 2 for s in seen]
    other = [m[::-1] for m in match]
    share = 0.2
    odds = np.zeros(len(n))
    for _ in range(ROUNDS):
        match, other = ([x / x.sum() for x in side] for side in (match, other))
        weight = sum(s @ np.log(m / o) for s, m, o in zip(seen, match, other, strict=True))
        odds = np.exp(np.clip(weight + np.log(share / (1 - share)), -40, 40))
        likely = odds / (1 + odds)
        share = float(np.clip((n @ likely) / max(n.sum(), 1), 1e-6, 1 - 1e-6))
        # Half a pair more of each grade keeps all weights finite.
        match = [(n * likely) @ s + 0.5 for s in seen]
        other = [(n * (1 - likely)) @ s + 0.5 for s in seen]
    return odds


def match_people(typed: DataFrame, known: DataFrame, typed_id: str, known_id: str) -> DataFrame:
    """``(typed_id, known_id, probability)``: one row per row of ``typed``, with the
    person of ``known`` it most likely is; NULLs if none is likely.

    Both have ``nome``, ``dt_nascimento`` and ``telefone``, any of which may be NULL;
    both ids are unique.
    """
    births = F.array_distinct(F.array_compact(F.array("birth", _swapped(F.col("birth")), F.add_months("birth", 12))))
    asked = described(typed, typed_id).withColumn("births", births)
    meet = lambda keys: F.explode(F.array_distinct(F.array_compact(keys))).alias("meet")
    asked = asked.select("*", meet(F.concat(*_meeting_keys(F.col("births")))))
    people = described(known, known_id)
    people = people.select("*", *[k[0].alias(f"k_{tag}") for tag, k in zip(KINDS, _meeting_keys(F.array("birth")), strict=True)])
    keys = F.array(*[f"k_{tag}" for tag in KINDS])
    # Broadcast: at most one key for every ``MAX_SHARED`` keys of the known people.
    common = people.select(meet(keys)).groupBy("meet").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_SHARED)
    common = F.broadcast(common.select("meet", F.lit(True).alias("common")))
    for tag in KINDS:
        people = people.join(common.withColumnRenamed("meet", f"k_{tag}"), f"k_{tag}", "left")
        people = people.withColumn(f"k_{tag}", F.when(F.col("common").isNull(), F.col(f"k_{tag}"))).drop("common")
    may = [F.col(f"k_{tag}").isNotNull().alias(f"k_{tag}") for tag in KINDS[:-1]]
    people = people.select(meet(keys), known_id, *[F.col(f).alias(f"k_{f}") for f in FIELDS], *may)
    pairs = _graded(asked.join(people, "meet").where(_first_meeting()))
    grades = [f"g_{f}" for f in FIELDS]
    # Pairs of equal grades have equal odds: their number and one person stand for them,
    # so what is shuffled and kept does not grow with the pairs.
    ensure_checkpoint_dir(typed.sparkSession)
    alike = pairs.groupBy(typed_id, *grades).agg(F.count(F.lit(1)).alias("n"), F.max(known_id).alias(known_id)).checkpoint()
    counted = alike.groupBy(*grades).agg(F.sum("n").alias("n")).orderBy(*grades).collect()
    patterns = [tuple(r[g] for g in grades) for r in counted]
    odds = match_odds(patterns, [r["n"] for r in counted])
    rows = [(*p, float(o)) for p, o in zip(patterns, odds, strict=True)]
    weights = typed.sparkSession.createDataFrame(rows, ", ".join(f"w_{g} int" for g in grades) + ", odds double")
    same = [F.col(g).eqNullSafe(F.col(f"w_{g}")) for g in grades]
    weighted = alike.join(F.broadcast(weights), same)
    best = weighted.groupBy(typed_id).agg(
        F.max(F.struct("odds", known_id)).alias("best"), F.sum(F.col("odds") * F.col("n")).alias("all")
    )
    chosen = best.select(typed_id, f"best.{known_id}", (F.col("best.odds") / (1 + F.col("all"))).alias("probability"))
    return typed.select(typed_id).join(chosen.where(F.col("probability") >= MIN_PROBABILITY), typed_id, "left")
