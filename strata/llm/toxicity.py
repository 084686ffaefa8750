"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where.  A document is a bag of
sentences; each sentence gets a probability from its words, and a document
is toxic if at least one sentence is (noisy-or)::

    P(document) = 1 - (1 - leak) * product over sentences (1 - P(sentence))

Sentences without any word the model knows say nothing; ``leak`` stands for
them once, so a long clean text does not add up to a toxic one.  Training
fits sentence scores so that the documents' probabilities match their
labels.  The same scores then point at the offending sentences.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, limit_batches

# Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
# Standard errors by which a word must be more frequent in toxic documents.
SIGNIFICANT = 4
# Leading bytes of longer words that also count as a word, up to the end of a
# letter, so that a model knows inflected forms it has not seen.
STEM = 5
# Sentence ends besides ".", "!" and "?": of Chinese and Japanese, Hindi, Arabic.
SENTENCE_ENDS = [mark.encode() for mark in "。！？।؟"]
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]{2,}")

SCORES = "struct<score:double,sentences:array<struct<start:int,text:string,score:double>>>"


def _byte_table() -> bytes:
    """Lower-cases ASCII letters, turns sentence ends into line feeds and every
    other ASCII character into a space.  Bytes keep their positions."""
    table = bytearray(range(256))
    for code in range(128):
        char = chr(code)
        table[code] = ord(char.lower() if char.isalpha() else "\n" if char in ".!?\n" else " ")
    return bytes(table)


_TABLE = _byte_table()


def _flat(text: str | None) -> bytes:
    """The text as words and line feeds, every byte in its place."""
    flat = (text or "").encode().translate(_TABLE)
    if not flat.isascii():
        for mark in SENTENCE_ENDS:
            flat = flat.replace(mark, b"\n" * len(mark))
    return flat


def _stem(word: bytes) -> bytes:
    end = STEM
    while end < len(word) and word[end] & 0xC0 == 0x80:
        end += 1
    return word[:end] + b"*"


def _words(sentence: bytes) -> set[bytes]:
    """Distinct words of a flat sentence, and stems, marked by ``*``.  In scripts
    written without spaces each pair of neighbouring letters counts as a word too."""
    words = {*sentence.split()}
    words |= {_stem(word) for word in words if len(word) > STEM}
    if not sentence.isascii():
        for run in _UNSPACED.findall(sentence.decode()):
            words.update(pair.encode() for pair in {run[i : i + 2] for i in range(len(run) - 1)})
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the bias of a sentence with known words, and the
    log-odds that a document is toxic without any such sentence."""

    words: dict[bytes, float] = field(default_factory=dict)
    bias: float = 0.0
    leak: float = -20.0


def _softplus(x):
    return np.logaddexp(0.0, x)


def _fit(bags: list[tuple[int, list[list[int]]]], words: int, rounds: int = 300):
    """Weights, bias and leak that maximise the labels' likelihood, by Adam."""
    labels = np.array([label for label, _ in bags], float)
    owner = np.array([i for i, (_, bag) in enumerate(bags) for _ in bag], int)
    sentences = [s for _, bag in bags for s in bag]
    at = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    word = np.array([w for s in sentences for w in s], int)
    theta = np.zeros(words + 2)
    theta[-2:] = -2.0, -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = theta[-2] + np.bincount(at, theta[word], len(sentences))
        log_clean = -_softplus(theta[-1]) - np.bincount(owner, _softplus(z), len(bags))
        clean = np.exp(log_clean)
        push = labels * clean / np.maximum(1 - clean, 1e-9) - (1 - labels)
        by_sentence = push[owner] / (1 + np.exp(-z))
        slope = np.zeros_like(theta)
        slope[:words] = np.bincount(word, by_sentence[at], words)
        slope[-2:] = by_sentence.sum(), push.sum() / (1 + math.exp(-theta[-1]))
        slope = slope / len(bags) - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:words], float(theta[-2]), float(theta[-1])


def learn(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on documents ``(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``sample_per_class`` documents of each class are used, chosen by a
    hash of their id.  Rows without id or label are skipped; of several labels
    for one document the highest counts.  The model holds every word that is
    significantly more frequent in the toxic ones.  Without a toxic example it
    calls nothing toxic.
    """
    limit_batches(docs.sparkSession)
    one_each = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw"))
    )
    chosen = [
        one_each.where(F.col("toxic") == value).orderBy("draw", "doc_id").limit(sample_per_class)
        for value in (0, 1)
    ]
    # Broadcast: the sample bounds its rows.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select("doc_id", "toxic"))
    sample = cut(docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not toxic:
        return ToxicityModel()

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        found = (_words(_flat(text)) for text in texts.to_pylist())
        return pa.array([[w.decode() for w in words] for words in found], pa.list_(pa.string()))

    seen = (
        sample.select("toxic", F.explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    )
    share = (F.col("n") + 1) / (clean + toxic + 2)
    gap = F.col("bad") / toxic - (F.col("n") - F.col("bad")) / max(clean, 1)
    score = gap / F.sqrt(share * (1 - share) * (1 / toxic + 1 / max(clean, 1)))
    # The sample bounds their number.
    telling = seen.where(score > SIGNIFICANT).select("word").orderBy("word")
    words = [r["word"].encode() for r in telling.collect()]
    index = {w: i for i, w in enumerate(words)}

    @F.arrow_udf("array<array<int>>")
    def known_words(texts: pa.Array) -> pa.Array:
        bags = []
        for text in texts.to_pylist():
            lines = _flat(text).split(b"\n")
            bags.append([[index[w] for w in hits] for s in lines if (hits := index.keys() & _words(s))])
        return pa.array(bags, pa.list_(pa.list_(pa.int32())))

    bags = [(r["toxic"], r["bag"]) for r in sample.select("toxic", known_words("text").alias("bag")).collect()]
    weights, bias, leak = _fit(bags, len(words))
    return ToxicityModel(dict(zip(words, weights.tolist(), strict=True)), bias, leak)


def scores(text: str | Column, model: ToxicityModel, offending: float = 0.5) -> Column:
    """``struct<score, sentences>`` of a text column.

    ``score`` is the document's probability; ``sentences`` are those with a
    probability of at least ``offending``: byte position, text and score.
    NULL and empty texts get the leak's probability and no sentences.
    """

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        known, rows = model.words.keys(), []
        for text in texts.to_pylist():
            raw = (text or "").encode()
            flat = _flat(text)
            clean, found, start = -_softplus(model.leak), [], 0
            if not known.isdisjoint(_words(flat)):
                for sentence in flat.split(b"\n"):
                    if hits := known & _words(sentence):
                        z = model.bias + sum(model.words[w] for w in hits)
                        clean -= _softplus(z)
                        if (p := 1 / (1 + math.exp(-z))) >= offending:
                            quote = raw[start : start + len(sentence)].decode()
                            found.append({"start": start, "text": quote.strip(), "score": p})
                    start += len(sentence) + 1
            rows.append({"score": float(-np.expm1(clean)), "sentences": found})
        item = pa.struct([("start", pa.int32()), ("text", pa.string()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("sentences", pa.list_(item))]))

    # Not deterministic: a filter on the score must not run the model twice.
    return score.asNondeterministic()(text)
