"""Runs each operation over a folder of tables: ``documents``, ``labels``,
``embeddings``, ``conversations`` and ``benchmark``.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
learn hold out a part of the documents, told by a checksum of their id, so that
the result shows how well they do on texts they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    chat,
    collocations,
    decontamination,
    hard_negatives,
    language,
    mixing,
    neighbours,
    packing,
    passages,
    pseudonyms,
    simhash,
    toxicity,
)
from strata.llm import vector_groups as vectors
from strata.llm.common import bucket_of
from strata.sources.inputs import read_input

TOXIC_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
# Stands in for the secret of a real run, which belongs in a secret store.
DEMO_KEY = "demonstration key"


def cycled_weights(names: list[str | None]) -> list[float]:
    """Weights 5, 2, 1 in turn over a list of sources."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(names))]


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return chat.perspectives(read_input(spark, tables_dir, "conversations"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its offending sentences; documents whose
    id's checksum leaves 1 when divided by 3 are not learned from."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.where(bucket_of("doc_id", 3) != 1))
    scored = docs.select("doc_id", toxicity.scores("text", model).alias("toxicity"))
    return scored.select(
        "doc_id",
        (bucket_of("doc_id", 3) == 1).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxicity.sentences",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token sequences of all documents, each piece with a checksum of its ids."""
    pieces = packing.pack(read_input(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of
    the words that are left."""
    left = passages.remove_repeats(read_input(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-identical ones."""
    grouped = simhash.groups(read_input(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; documents whose id's checksum
    leaves 2 when divided by 4 are not learned from."""
    docs = read_input(spark, tables_dir, "documents")
    model = language.learn(docs.where(bucket_of("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", language.predict("text", model).alias("found"))
    return found.select(
        "doc_id",
        (bucket_of("doc_id", 4) == 2).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    drawn = mixing.draw(read_input(spark, tables_dir, "documents"), cycled_weights, carry=["doc_id"])
    return drawn.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id."""
    rows = read_input(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and its group of near-identical ones."""
    return vectors.groups(read_input(spark, tables_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymise(read_input(spark, tables_dir, "documents"), DEMO_KEY)


def hard_negative_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, by id.

    Every seventh vector gets the next label, so that close vectors of another
    label exist for the search to find.
    """
    rows = read_input(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and in which items."""
    found = decontamination.find_items(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_input(spark, tables_dir, "documents"))
