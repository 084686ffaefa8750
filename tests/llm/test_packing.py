import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello there, world's end!", "", None, " \t\n", "İstanbul Σίσυφος é x y\x1cz", "a <|endoftext|>b", "word " * 9000, "same", "same"]


def test_pieces_are_binary_and_rebuild_every_document(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    pieces = packing.pack(docs, PATH, max_tokens=1024).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    plain = Tokenizer.from_file(PATH)
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        lengths = [p["length"] for p in own]
        assert all(n & (n - 1) == 0 and n <= 1024 for n in lengths)
        assert len({n for n in lengths if n < 1024}) == sum(n < 1024 for n in lengths)
        assert {p["doc_tokens"] for p in own} == {len(ids)}


def test_folders_hold_one_length_each(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a b c " * i) for i in range(40)], "doc_id long, text string")
    packing.write_by_length(packing.pack(docs, PATH), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.where("length <> length(ids) / 4").count() == 0
    assert back.agg({"length": "sum"}).first()[0] == sum(3 * i + 1 for i in range(40))


def test_limits(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, PATH).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(empty, PATH, max_tokens=1000)


def test_few_texts_are_encoded_at_a_time(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)

    class Counted(packing.WordEncoder):
        def __call__(self, texts):
            sizes.add(len(texts) > 512)
            return super().__call__(texts)

    monkeypatch.setattr(packing, "encoder", Counted)
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('word ', id) AS text").coalesce(1)
    assert packing.pack(docs, PATH).select("doc_id").distinct().count() == 3000
    assert sizes.value == 0
