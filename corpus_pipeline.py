"""From raw documents to training sequences, one stage after another.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that its
predecessor kept; :func:`run` writes each stage's result as Parquet in the
shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import jobs, mixing, packing, pseudonyms, simhash, toxicity
from strata.session import work_dir
from strata.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by sentences learned from the labels."""
    model = toxicity.learn(docs, read_input(spark, tables_dir, "labels"))
    toxic = toxicity.scores("text", model)["score"] >= jobs.TOXIC_SCORE
    return docs.where(~toxic)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-identical ones."""
    return simhash.representatives(docs)


def replace_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymise(docs, jobs.DEMO_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.mix(docs, jobs.cycled_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", replace_personal),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's rows."""
    docs, folder = read_input(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
