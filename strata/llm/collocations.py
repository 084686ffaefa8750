"""Phrases whose words belong together, counted exactly by Toivonen's method.

A phrase can only be frequent if its parts are.  A sample of the documents proposes
which phrases are frequent.  A pass over all documents then counts these and their
border: the phrases made of proposed ones without being proposed themselves.  Where a
phrase of the border turns out to be frequent, longer ones can be too.  Another pass
counts what follows from such failures, taking each phrase not counted before for
frequent, so that nothing can be missing after it.  The result is exact whatever the
sample holds.

The first pass keeps its counts by hash and ends in a bitmap of fixed size, one bit for
each frequent phrase.  Phrases that share a hash or a bit only mean that some more are
looked at: the second pass also counts the phrases of the bitmap by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import cut, limit_batches
from strata.llm.words import by_size, byte_table, mix, number_words, text_hashes, translate

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# Share of the documents that the first proposals come from, and how far the count
# that a phrase needs there is lowered, so that few frequent ones are missed.
SAMPLE_SHARE = 0.1
SAMPLE_SLACK = 0.7
BITMAP_BITS = 1 << 26
# Text that is counted together, in bytes.
TEXT_BYTES = 2_000_000

UNKNOWN = "und"
_BREAK, _BLANK = b"\n", b" "
# Phrases never reach across these marks.
_WORDS = byte_table({b".,;:!?\n\v\f\r": _BREAK, b"\t": _BLANK})
_COUNTS = "lang string, phrase string, size int, n bigint"
_COLUMNS = ["lang", "phrase", "size", "n"]
# Different hashes that counts are kept by; a key has one more bit, forty in all.
_KEYS = 1 << 39
# Keys travel in lists by their first bits, so that only the other bits are written.
_KEY_BITS, _LOW_BITS = 40, 28
_MOST = (1 << 64 - _KEY_BITS) - 1
# Counts that a task adds up before it passes them on.
COUNTS_AT_ONCE = 3_000_000


def _pieces(texts: pa.Array) -> np.ndarray:
    """The number of the piece, between two breaks, that each word stands in."""
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    breaks = data == _BREAK[0]
    inside = ~breaks & (data != _BLANK[0])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begin = np.frombuffer(offsets, np.int64)[: len(texts)]
    first = begin[begin < len(data)]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    return np.cumsum(breaks, dtype=np.int32)[at] + np.searchsorted(begin, at, side="right")


def _slots(bitmap: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit of each phrase; the longest phrases have the second half to themselves."""
    half = 4 * len(bitmap)
    return (hashes % np.uint64(half)).astype(np.int64) + half * (size == LONGEST)


def _has(bitmap: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    slots = _slots(bitmap, hashes, size)
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)


@dataclass
class Phrases:
    """The distinct phrases of one size: where each first stands, how often it occurs
    and whether the first pass has counted it."""

    size: int
    hashes: np.ndarray
    first: np.ndarray
    n: np.ndarray
    counted: np.ndarray


class Words:
    """The words of some texts, as numbers into ``distinct`` and ``langs``."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        texts = translate(texts, _WORDS)
        self.numbers, distinct, sizes = number_words(texts)
        self.distinct, self.piece = distinct.cast(pa.string()), _pieces(texts)
        spoken = pc.fill_null(langs, UNKNOWN).dictionary_encode()
        self.langs, self.lang = spoken.dictionary, np.repeat(spoken.indices.to_numpy().astype(np.int64), sizes)

    def phrases(self, frequent: np.ndarray, first_pass: np.ndarray | None = None) -> Iterator[Phrases]:
        """All phrases whose shorter parts are in the bitmap ``frequent``.

        With the bitmap of the first pass, phrases that it did not count are told from
        the others, and taken for frequent where longer ones are made of them.
        """
        ids, pairs = pd.factorize(self.lang * len(self.distinct) + self.numbers)
        lang, word = text_hashes(self.langs), text_hashes(self.distinct)
        hashes = mix(lang[pairs // len(word)], word[pairs % len(word)]) if len(pairs) else word
        word_ids, word_hashes, place = ids, hashes, np.arange(len(ids))
        counted = np.ones(len(hashes), bool)
        for size in range(1, LONGEST + 1):
            if not len(ids):
                return
            first = np.empty(len(hashes), np.int64)
            first[ids[::-1]] = place[::-1]
            yield Phrases(size, hashes, first, np.bincount(ids), counted)
            if size == LONGEST:
                return
            # A longer phrase is two of these that overlap in all but their ends.
            fit = (_has(frequent, hashes, size) | ~counted)[ids]
            both = fit[:-1] & fit[1:] & (np.diff(place) == 1)
            both &= self.piece[place[:-1]] == self.piece[place[1:] + size - 1]
            at = np.flatnonzero(both)
            known = counted if first_pass is None else counted & _has(first_pass, hashes, size)
            known, place = known[ids[at]] & known[ids[at + 1]], place[at]
            ids, pairs = pd.factorize(ids[at] * len(word_hashes) + word_ids[place + size])
            hashes = mix(hashes[pairs // len(word_hashes)], word_hashes[pairs % len(word_hashes)])
            counted = np.zeros(len(hashes), bool)
            counted[ids] = known

    def text(self, found: Phrases, which: np.ndarray) -> pa.RecordBatch:
        """Language, text, size and count of some phrases."""
        first = found.first[which]
        words = [self.distinct.take(pa.array(self.numbers[first + i])) for i in range(found.size)]
        phrase = pc.binary_join_element_wise(*words, " ") if found.size > 1 else words[0]
        size = np.full(len(first), found.size, np.int32)
        return pa.record_batch([self.langs.take(pa.array(self.lang[first])), phrase, size, found.n[which]], _COLUMNS)

    def totals(self) -> pa.RecordBatch:
        """The number of words of each language, as the count of the empty phrase."""
        n = np.bincount(self.lang, minlength=len(self.langs))
        return pa.record_batch([self.langs, pa.array([""] * len(n), pa.string()), np.zeros(len(n), np.int32), n], _COLUMNS)


def _packed(counts: list[np.ndarray]) -> pa.RecordBatch:
    """Added up counts, each given as ``key << 24 | n``, as lists of the keys that share
    their first bits and their count.  Counts end at ``_MOST``."""
    both = np.concatenate(counts)
    counts.clear()
    both.sort()
    keys = both >> np.uint64(64 - _KEY_BITS)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n = np.minimum(np.add.reduceat(both & np.uint64(_MOST), first), np.uint64(_MOST))
    keys, low = keys[first], np.uint64(_LOW_BITS)
    both = (keys >> low) << np.uint64(64 - _KEY_BITS + _LOW_BITS) | n << low | keys & np.uint64((1 << _LOW_BITS) - 1)
    both.sort()
    lists = both >> low
    first = np.flatnonzero(np.diff(lists, prepend=~lists[:1]))
    lists, ends = lists[first], np.append(first, len(both)).astype(np.int32)
    low_keys = pa.ListArray.from_arrays(ends, (both & np.uint64((1 << _LOW_BITS) - 1)).astype(np.int32))
    head, n = (lists >> np.uint64(64 - _KEY_BITS)).astype(np.int32), (lists & np.uint64(_MOST)).astype(np.int64)
    return pa.record_batch([head, n, low_keys], ["head", "n", "low"])


def _pack(counts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """:func:`_packed` of many counts at a time."""
    open_, size = [], 0
    for some in counts:
        if size and size + len(some) > COUNTS_AT_ONCE:
            yield _packed(open_)
            size = 0
        open_.append(some)
        size += len(some)
    if size:
        yield _packed(open_)


def _each(docs: DataFrame, bitmaps: list[np.ndarray], make: Callable, schema: str, finish: Callable = iter) -> DataFrame:
    """``make(words, *bitmaps)`` of the documents' words, some texts at a time.  What it
    yields in a task goes through ``finish``."""
    limit_batches(docs.sparkSession)
    # Mostly zeros, so the bitmaps travel compressed.
    sent = docs.sparkSession.sparkContext.broadcast([zstandard.compress(b, 1) for b in bitmaps])
    text_bytes = TEXT_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator:
        opened = [np.frombuffer(zstandard.decompress(b), np.uint8) for b in sent.value]
        for batch in by_size(batches, "text", text_bytes):
            yield from make(Words(batch["text"], batch["lang"]), *opened)

    return docs.select("text", "lang").mapInArrow(lambda batches: finish(run(batches)), schema)


def _frequent(docs: DataFrame, least: int, proposed: np.ndarray, sizes: Collection[int] = range(1, LONGEST + 1)) -> np.ndarray:
    """A bitmap of the phrases of the given ``sizes`` found at least ``least`` times,
    among those that are ``proposed`` and their border.

    Counts are kept by a hash of the phrase and shuffled in lists, which makes them small;
    phrases that share a hash can only add to the bitmap.
    """

    def count(words: Words, proposed: np.ndarray) -> Iterator[np.ndarray]:
        for found in words.phrases(proposed):
            if found.size not in sizes:
                continue
            key = found.hashes % np.uint64(_KEYS) * np.uint64(2) + np.uint64(found.size == LONGEST)
            yield key << np.uint64(64 - _KEY_BITS) | np.minimum(found.n, _MOST).astype(np.uint64)

    half = 4 * len(proposed)
    slot = F.expr(f"1 + ((head * {1 << _LOW_BITS}L + low) div 2) % {half} + {half} * (low % 2)")
    lists = _each(docs, [proposed], count, "head int, n bigint, low array<int>", _pack).repartition("head")
    counts = lists.select("head", "n", F.explode("low").alias("low")).groupBy("head", "low").agg(F.sum("n").alias("n"))
    # The tasks build the bitmap; the driver puts its parts together.
    parts = (
        counts.where(F.col("n") >= min(least, _MOST))
        .select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    bitmap = np.zeros(len(proposed), np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        place = (row["part"] - 1) * len(bits)
        bitmap[place : place + len(bits)] = bits[: len(bitmap) - place]
    return bitmap


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of every phrase of up to four words found at least
    ``least`` times in ``docs(text, lang)``, and the number of words of each language as
    the count of the empty phrase."""
    sample = cut(docs.sample(SAMPLE_SHARE, seed=13))
    proposed = np.zeros(BITMAP_BITS // 8, np.uint8)
    for size in range(1, LONGEST + 1):
        proposed = proposed | _frequent(sample, max(1, int(least * SAMPLE_SHARE * SAMPLE_SLACK)), proposed, [size])
    frequent = _frequent(docs, least, proposed)

    def write(words: Words, frequent: np.ndarray, proposed: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield words.totals()
        for found in words.phrases(frequent, proposed):
            yield words.text(found, np.flatnonzero(_has(frequent, found.hashes, found.size) | ~found.counted))

    exact = _each(docs, [frequent, proposed], write, _COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return cut(exact.where((F.col("n") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of 2 to 4 words of each language that hold together best:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, at least ``min_count``, and ``n`` all words of the
    language.  Cutting a phrase in two gives ``l`` and ``r``, the counts of both parts,
    and the score 2,000,000 a / (l + r), rounded down; the cut with the lowest score
    counts, then the earliest.  A phrase is left out if a longer one that holds it has
    at least 80 % of its count.  Ties go to the larger ``a``, then to the phrase that
    sorts first.

    ``docs`` has ``text`` and ``lang``; a NULL language counts as ``und``, a NULL text
    as empty.  Repeated rows count as often as they occur.
    """
    found = frequent_phrases(docs.select("text", "lang"), min_count)
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")

    k = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("*", k).select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = lambda name, n: found.where(f"size BETWEEN 1 AND {LONGEST - 1}").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
    scored = scored.withColumns({"a2": exact("a") * 2_000_000, "lr": exact("l") + exact("r")}).withColumn("score", F.expr("a2 div lr"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The highest count of any longer phrase around each phrase.
    begin, length = F.explode(F.sequence(F.lit(1), F.col("size") - 1)), F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    inner = phrases.where("size > 2").select("*", begin.alias("begin")).select("*", length.alias("length")).where("begin + length <= size + 1")
    around = inner.groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80)

    kept = lowest.join(around, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row per language.
    total = found.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
