"""Passages of a benchmark found in training texts.

A model that has read its test questions scores too well on them.  Every run of
``width`` words of a benchmark item is searched for in all documents:

* The documents of a task are numbered word by word and indexed in shards (see
  :mod:`strata.llm.word_index`).  Runs of words that cannot hold a phrase, because
  one of them occurs in no item, are left out of the index.
* All phrases are searched in a shard's index at once, and every occurrence is
  located.  Overlapping ones merge into spans to remove.

Documents never move; only the benchmark is sent to the tasks, in parts of bounded
size that are searched one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut
from strata.llm.passages import window_numbers
from strata.llm.word_index import WordIndex
from strata.llm.words import by_size, byte_table, number_words, translate

WINDOW_WORDS = 10
# Text of the benchmark that is sent to the tasks at once, in bytes.
PART_BYTES = 4_000_000
# Text whose words are numbered together, and words that are indexed together.
SHARD_BYTES = 12_000_000
SHARD_WORDS = 2_000_000

# Words are runs of digits, letters and anything outside ASCII, in lower case.
_NO_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = byte_table({_NO_WORD: b" "})
_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


@dataclass
class Phrases:
    """What is searched: words ``text[begin : begin + length]``, as numbers into
    ``known`` plus one, and the items that hold each phrase."""

    known: pa.Array
    text: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    items: pa.Array
    first_item: np.ndarray
    item: np.ndarray


def phrases_of(ids: pa.Array, texts: pa.Array, width: int) -> Phrases:
    """All distinct windows of the items; an item of fewer words is one phrase."""
    text, known, sizes = number_words(translate(texts, _WORDS))
    start = np.cumsum(sizes) - sizes
    windows = np.where(sizes > 0, np.maximum(1, sizes - width + 1), 0)
    item = np.repeat(np.arange(len(sizes)), windows)
    begin = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + start[item]
    length = np.minimum(sizes[item], width)
    # Equal full windows have equal numbers; each short item keeps its own.
    number = -1 - begin
    full = length == width
    number[full] = window_numbers(text, width)[begin[full]] if full.any() else 0
    _, first, phrase = np.unique(number, return_index=True, return_inverse=True)
    order = np.argsort(phrase, kind="stable")
    edges = np.searchsorted(phrase[order], np.arange(len(first) + 1))
    return Phrases(known, text + 1, begin[first], length[first], ids, edges, item[order])


def _expand(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``at`` all places from ``first[at]`` to ``first[at + 1]``."""
    count = first[at + 1] - first[at]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(at)), count), np.repeat(first[at], count) + nth


def _occurrences(words: np.ndarray, doc: np.ndarray, phrases: Phrases, shard_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and the places where they start in ``words``; 0 is a word of no item."""
    if not len(phrases.begin):
        return
    # Stretches of known words of one document, if long enough for a phrase.
    known = words > 0
    new = known & np.append(True, ~known[:-1] | (np.diff(doc) != 0)) if len(words) else known
    stretch = np.cumsum(new) - 1
    long = np.bincount(stretch[known], minlength=1) >= phrases.length.min()
    place = np.flatnonzero(known & long[np.maximum(stretch, 0)])
    most = int(phrases.length.max())
    gap = len(phrases.known) + 1
    for at in range(0, len(place), shard_words):
        # A shard reaches into the next one, so that no phrase is cut.
        part = place[at : at + shard_words + most - 1]
        to = np.arange(len(part)) + np.cumsum(new[part])
        shard, origin = np.full(to[-1] + 1, gap), np.zeros(to[-1] + 1, np.int64)
        shard[to], origin[to] = words[part], part
        phrase, found = WordIndex(shard, gap).find(phrases.text, phrases.begin, phrases.length)
        yield phrase, origin[found]


def _search(texts: pa.Array, spans: pa.Array, items: pa.Array, phrases: Phrases, shard_words: int) -> list[pa.Array]:
    """``n_words, spans, items`` of each text, with those found before."""
    numbers, distinct, sizes = number_words(translate(texts, _WORDS))
    known = pc.fill_null(pc.index_in(distinct, value_set=phrases.known), -1).to_numpy().astype(np.int64) + 1
    doc, start = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    edge = np.zeros(len(numbers) + 1, np.int64)

    def cover(begin: np.ndarray, end: np.ndarray) -> None:
        edge[:] += np.bincount(begin, minlength=len(edge)) - np.bincount(end, minlength=len(edge))

    earlier = start[pc.list_parent_indices(spans).to_numpy()]
    flat = spans.flatten()
    cover(flat.field("begin").to_numpy() + earlier, flat.field("end").to_numpy() + earlier)
    pairs = [np.zeros((2, 0), np.int64)]
    for phrase, place in _occurrences(known[numbers], doc, phrases, shard_words):
        cover(place, place + phrases.length[phrase])
        hit = np.unique(doc[place] * len(phrases.begin) + phrase)
        which, entry = _expand(phrases.first_item, hit % len(phrases.begin))
        pairs.append(np.stack([hit[which] // len(phrases.begin), phrases.item[entry]]))
    inside = np.cumsum(edge[:-1]) > 0
    new_doc = np.diff(doc, prepend=-1) != 0
    begin = np.flatnonzero(inside & (new_doc | ~np.append(False, inside[:-1])[: len(inside)]))
    end = np.flatnonzero(inside & np.append((new_doc | ~inside)[1:], True)[: len(inside)]) + 1
    owner = doc[begin]
    merged = pa.StructArray.from_arrays([pa.array(begin - start[owner]), pa.array(end - start[owner])], ["begin", "end"])
    offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
    named = items.to_pylist()
    for at, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
        named[at].append(phrases.items[item].as_py())
    return [
        pa.array(sizes, pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets), merged).cast(_SPANS),
        pa.array([sorted(set(n)) for n in named], pa.list_(pa.string())),
    ]


def find_items(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in every row of ``docs(doc_id, text)``: ``doc_id, text,
    n_words, spans, items``.

    ``spans`` are the word ranges (begin, end) covered by any occurrence of ``width``
    consecutive words of an item of ``benchmark(item_id, text)``, or of a whole item
    of fewer words.  ``items`` are the ids, as sorted text, of the items they come
    from.  Case does not count, nor does what stands between words.  NULL has no
    words; items without an id or without words are never found; repeated items and
    documents each count.
    """
    tests = cut(benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("id"), "text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    shard_bytes, shard_words = SHARD_BYTES, SHARD_WORDS
    none = F.array()
    found = docs.select("doc_id", "text", none.cast("array<struct<begin:bigint,end:bigint>>").alias("spans"), none.cast("array<string>").alias("items"))
    for part in range(parts):
        rows = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays(rows[c].chunks) if len(rows) else pa.array([], pa.string()) for c in ("id", "text"))
        sent = docs.sparkSession.sparkContext.broadcast(phrases_of(ids, texts, width))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, "text", shard_bytes):
                columns = _search(batch["text"], batch["spans"], batch["items"], sent.value, shard_words)
                yield pa.record_batch([batch["doc_id"], batch["text"], *columns], ["doc_id", "text", "n_words", "spans", "items"])

        kept = found.select("doc_id", "text", "spans", "items")
        kind = docs.schema["doc_id"].dataType.simpleString()
        found = kept.mapInArrow(search, f"doc_id {kind}, text string, n_words bigint, spans array<struct<begin:bigint,end:bigint>>, items array<string>")
        # One part's phrases are in memory at a time.
        found = cut(found) if part < parts - 1 else found
    return found
