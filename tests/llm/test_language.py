import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import language
from strata.llm.common import BATCH_LIMIT

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["strp", "en", "gra", "olf"], "cc": ["éa", "ou", "que", "ment"]}


def text_of(lang, words, rng):
    """Made-up words of a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_parse_same_as_substring_search():
    rng = random.Random(5)
    references = {lang: text_of(lang, 60, rng) for lang in SYLLABLES}
    model = language.model_of(references)
    texts = ["x", "Ka lo, éa 77 gra!", *(text_of(lang, 20, rng) for lang in SYLLABLES)]
    costs = language.phrases(texts, model)
    for text, row in zip(texts, costs, strict=True):
        clean = "".join(c if c.isalpha() else " " for c in text.lower() + "\n")
        while "  " in clean:
            clean = clean.replace("  ", " ")
        for lang, cost in zip(model.tables, row, strict=True):
            count = 0
            for at in range(0, len(clean), language.BLOCK):
                left = clean[at : at + language.BLOCK]
                while left:
                    n = next((n for n in range(len(left), 0, -1) if left[:n] in references[lang]), 1)
                    left, count = left[n:], count + 1
            assert cost == pytest.approx(count * np.log(len(references[lang])))


def test_predicts_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(i, text_of(lang, rng.randint(3, 400), rng), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 150"))
    found = docs.where("doc_id >= 150").withColumn("p", language.predict("text", model)).collect()
    assert np.mean([r["p"]["lang"] == r["lang"] for r in found]) > 0.97
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 !", None), (4, "kalo", "aa"), (5, "日本", None)], "doc_id long, text string, lang string")
    predict = lambda model: [r[0]["lang"] for r in docs.orderBy("doc_id").select(language.predict("text", model)).collect()]
    assert predict(language.learn(docs)) == ["und", "und", "und", "aa", "aa"]
    assert predict(language.learn(docs.limit(0))) == ["und"] * 5


def test_long_texts_are_read_some_megabytes_at_a_time(spark):
    spark.conf.unset(BATCH_LIMIT)
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat('one two ', 100000) AS text", "'en' AS lang").coalesce(1)
    language.learn(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    assert docs.select("text").mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0] < 12_000_000
    spark.conf.unset(BATCH_LIMIT)
