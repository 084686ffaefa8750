"""The jobs' columns against plain Python, over small tables of made-up texts."""

import hashlib
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from strata.llm import jobs


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["sun", "tree", "walks", "the", "blue", "É", "zork!", "1984."]
    texts = {i: " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 60]))) for i in range(120)}
    passage = " ".join(f"{w}{i}" for i, w in enumerate(words * 2))
    for i in (7, 40, 41, 90):
        texts[i] += f"\n{passage}  end"
    return texts | {120: None, 121: "", 122: "tree " * 9000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, [None, "a", "b"][i % 3], ["en", "de"][i % 2]) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("zork" in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def bucket(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_held_out_documents_and_predictions(spark, folder, texts):
    rows = jobs.toxic_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (bucket(r["doc_id"], 3) == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)
    rows = jobs.document_languages(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: bucket(i, 4) == 2 for i in texts}
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (120, 121)} == {"und"}


def test_pieces_hold_every_token_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    pieces, sequences = {}, {}
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            part = ids[at : at + r["length"]]
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_repeated_passages(spark, folder, texts):
    found = {r["doc_id"]: r for r in jobs.repeated_passages(spark, folder).collect()}
    first = {}
    words = {i: (t or "").split() for i, t in texts.items()}
    for i, w in words.items():
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), i)
    for i, w in words.items():
        gone = {p for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < i for p in range(at, at + 13)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert found[40]["n_removed"] >= 16


def test_mix_takes_whole_documents_at_most_three_times(spark, folder, texts):
    rows = jobs.mixed_sources(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    total = sum(r["size"] for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(total)
