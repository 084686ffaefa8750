import random

from pyspark.sql import functions as F

from strata.llm import toxicity


def corpus(n, seed):
    """Made-up texts; every third holds one sentence with a made-up slur."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        sentences = [" ".join(rng.choices(["sun", "tree", "walks", "the", "blue"], k=6)) for _ in range(rng.randint(1, 12))]
        if i % 3 == 0:
            sentences[rng.randrange(len(sentences))] = f"you {rng.choice(['zork', 'blarg'])} the tree"
        rows.append((seed * 10_000 + i, ". ".join(sentences), int(i % 3 == 0)))
    return rows


def test_learns_from_document_labels_and_finds_the_sentence(spark):
    schema = "doc_id long, text string, toxic int"
    train, fresh = spark.createDataFrame(corpus(600, 1), schema), spark.createDataFrame(corpus(300, 2), schema)
    model = toxicity.learn(train.drop("toxic"), train.drop("text"))
    assert {b"zork", b"blarg"} <= set(model.words)
    for row in fresh.withColumn("out", toxicity.scores("text", model)).collect():
        assert (row["out"]["score"] >= 0.7) == bool(row["toxic"])
        for s in row["out"]["sentences"]:
            assert "zork" in s["text"] or "blarg" in s["text"]
            assert row["text"][s["start"] :].strip().startswith(s["text"])
        assert len(row["out"]["sentences"]) == row["toxic"]


def test_text_without_spaces(spark):
    # Made-up texts of random letters; every other one holds a made-up slur.
    rng, rows = random.Random(5), []
    for i in range(400):
        sentences = ["".join(rng.choices("天地玄黄宇宙洪荒日月", k=9)) for _ in range(4)]
        if i % 2:
            sentences[rng.randrange(4)] = "天地" + "龘靐" + "日月"
        rows.append((i, "。".join(sentences), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic").where("doc_id < 300"), docs.drop("text"))
    for row in docs.where("doc_id >= 300").withColumn("out", toxicity.scores("text", model)).collect():
        assert (row["out"]["score"] >= 0.7) == bool(row["toxic"])
        assert [s["text"] for s in row["out"]["sentences"]] == ["天地龘靐日月"] * row["toxic"]


def test_every_telling_word_counts(spark):
    # 600 made-up slurs, each in its own 20 documents of the 12,000 toxic ones.
    slurs = [f"{i:03d}x".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(600)]
    rows = [(i, f"{slurs[i % 600]} tree" if i < 12_000 else "the tree", int(i < 12_000)) for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.drop("text"), sample_per_class=12_000)
    assert sum(w.endswith(b"x") for w in model.words) == 600


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "zork"), (4, "zork. " * 30_000), (5, "É zork!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    nothing = toxicity.learn(docs, labels)
    scored = docs.select(toxicity.scores("text", nothing)["score"].alias("s"))
    assert all(r["s"] < 1e-6 for r in scored.collect())
    known = toxicity.ToxicityModel({b"zork": 4.0}, 0.0, -5.0)
    rows = docs.withColumn("o", toxicity.scores("text", known)).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [r["o"]["score"] > 0.7 for r in rows] == [True, False, False, True, True]
    assert len(rows[3]["o"]["sentences"]) == 30_000
    assert docs.limit(0).select(toxicity.scores("text", known)).count() == 0
