import pyarrow as pa

import corpus_pipeline
from strata.llm import jobs, packing, toxicity
from strata.llm.common import BATCH_LIMIT
from strata.sources.inputs import read_input


def test_stages_keep_columns_and_take_effect(spark, tables):
    docs = read_input(spark, tables, "documents")
    toxic = {r["doc_id"] for r in read_input(spark, tables, "labels").where("toxic = 1").collect()}
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left <= ids
        if name == "toxicity":
            # Few labelled examples: words of the rarer languages are seen once or never.
            assert len(toxic - left) > 0.7 * len(toxic) and len(ids - left) < 0.1 * len(ids)
        ids = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == ids


def test_run(spark, small_tables):
    assert corpus_pipeline.run(spark, small_tables).where("length > 0").count() > 0


def test_long_texts_reach_python_some_megabytes_at_a_time(spark, tables):
    spark.conf.unset(BATCH_LIMIT)
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat('one two ', 100000) AS text").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    for step in (lambda: toxicity.learn(docs, read_input(spark, tables, "labels")), lambda: packing.pack(docs, jobs.tokenizer_path())):
        step()
        assert docs.mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0] < 12_000_000
        spark.conf.unset(BATCH_LIMIT)

    # A limit of the session's own stays.
    spark.conf.set(BATCH_LIMIT, "3m")
    packing.pack(docs, jobs.tokenizer_path())
    assert spark.conf.get(BATCH_LIMIT) == "3m"
    spark.conf.unset(BATCH_LIMIT)
