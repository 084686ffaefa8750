"""Removal of passages that repeat across documents.

A window of ``width`` words is a repeat if the same words also start in a
document with a smaller id.  To compare all windows of all documents without
shipping each of them, consecutive windows are sent together:

* Every run of three words has a hash; a window's minimiser is the smallest
  one in it.  Neighbouring windows mostly share it.
* Consecutive windows with one minimiser travel as one packed string to the
  bucket of that minimiser.  Equal windows have equal minimisers, so they meet
  there, and sorting the bucket's windows tells exactly which repeat.
* Windows that already repeat within a batch of documents are settled there.
  A passage that a third of all documents share thus reaches its bucket once
  a batch.  Runs of words that a sample shows to be common come last in the
  order of hashes, so windows at the edge of such a passage spread out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# Words of the runs that minimisers are chosen from.
RUN_WORDS = 3
# Documents that are compared before anything is sent.
DOCS_AT_ONCE = 4096
# Buckets for each shuffle partition; a task works on one bucket at a time.
BUCKETS_PER_PARTITION = 4
# Documents sampled for common runs, and the share of them that makes a run common.
SAMPLE_DOCS = 4000
COMMON_SHARE = 0.005

_COVER = pa.schema([("doc_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])
_SENT = "bucket int, packed binary, doc_id array<bigint>, begin array<bigint>, end array<bigint>"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of the texts end to end, as numbers into the distinct words,
    and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] > 0
    ends = np.concatenate(([0], np.cumsum(real)))
    offsets = split.offsets.to_numpy()
    return codes[real], coded.dictionary, np.diff(ends[offsets - offsets[0]])


def _spans(width: int) -> list[int]:
    """Steps that widen a span of one to ``width`` by joining two overlapping ones."""
    steps, size = [], 1
    while size < width:
        steps.append(min(size, width - size))
        size += steps[-1]
    return steps


def window_numbers(codes: np.ndarray, width: int) -> np.ndarray:
    """A number for the ``width`` words from each position; equal numbers mean
    equal words.  Pairs of numbered spans are numbered anew until wide enough."""
    for step in _spans(width):
        pairs = codes[:-step] * (codes.max(initial=0) + 1) + codes[step:]
        codes = pd.factorize(pairs)[0].astype(np.int64)
    return codes


def _run_hashes(codes: np.ndarray, distinct: pa.Array) -> np.ndarray:
    """A hash of the words' text for each run of ``RUN_WORDS`` words."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    word = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)[codes]
    total = np.zeros(max(0, len(codes) - RUN_WORDS + 1), np.uint64)
    for i in range(RUN_WORDS):
        total = (total ^ word[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _minimisers(hashes: np.ndarray, common: np.ndarray, width: int) -> np.ndarray:
    """The smallest run hash in each window; common runs only where all are."""
    order = hashes >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        order |= (common[at] == hashes).astype(np.uint64) << np.uint64(63)
    for step in _spans(width - RUN_WORDS + 1):
        order = np.minimum(order[:-step], order[step:])
    return order


def _repeats(numbers: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    least = np.full(numbers.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, numbers, doc_ids)
    return doc_ids > least[numbers]


def _covers(doc_ids: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Word ranges covered by windows; consecutive windows make one range."""
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(starts) != 1) | (np.diff(doc_ids) != 0)
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(starts)) - 1 if len(at) else at
    return pa.record_batch([doc_ids[at], starts[at], starts[last] + width], schema=_COVER)


def _pack(doc_ids: pa.Array, texts: pa.Array, common, buckets: int, width: int) -> pa.RecordBatch:
    """Settle repeats within these documents and pack all other windows."""
    codes, distinct, sizes = _words(texts)
    ids = np.repeat(doc_ids.to_numpy(), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(np.repeat(sizes, sizes) - place >= width)
    repeat = _repeats(window_numbers(codes, width)[starts], ids[starts]) if len(starts) else starts > 0
    here = _covers(ids[starts[repeat]], place[starts[repeat]], width)
    rows = [{"bucket": 0, **{k: v.to_numpy() for k, v in zip(_COVER.names, here.columns, strict=True)}}]
    starts = starts[~repeat]
    if len(starts):
        low = _minimisers(_run_hashes(codes, distinct), common, width)[starts]
        first = np.ones(len(starts), bool)
        first[1:] = (np.diff(starts) != 1) | (low[1:] != low[:-1]) | (np.diff(ids[starts]) != 0)
        at = np.flatnonzero(first)
        count = np.diff(np.append(at, len(starts)))
        bucket = (low[at] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            runs = order[lo:hi]
            begin, n = starts[at[runs]], count[runs] + width - 1
            word = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
            taken = distinct.take(pa.array(codes[word]))
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(taken)], taken), " ")[0].as_py()
            head = np.stack([np.diff(ids[begin], prepend=0), place[begin], count[runs]])
            packed = len(runs).to_bytes(8, "little") + head.astype("<i8").tobytes() + text.encode()
            rows.append({"bucket": int(bucket[runs[0]]), "packed": zstandard.compress(packed, 3)})
    lists = [(k, pa.list_(pa.int64())) for k in _COVER.names]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), *lists]))


def _compare(packs: list[bytes], width: int) -> pa.RecordBatch:
    """Repeats among the windows of one bucket."""
    heads, texts = [], []
    for pack in packs:
        raw = zstandard.decompress(pack)
        n = int.from_bytes(raw[:8], "little")
        head = np.frombuffer(raw, "<i8", 3 * n, 8).reshape(3, n).copy()
        head[0] = np.cumsum(head[0])
        heads.append(head)
        texts.append(raw[8 + 24 * n :].decode())
    doc_ids, starts, count = np.concatenate(heads, axis=1)
    codes, _, _ = _words(pa.array(texts))
    size = count + width - 1
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    numbers = window_numbers(codes, width)[np.repeat(np.cumsum(size) - size, count) + nth]
    ids = np.repeat(doc_ids, count)
    repeat = _repeats(numbers, ids)
    return _covers(ids[repeat], (np.repeat(starts, count) + nth)[repeat], width)


def common_runs(docs: DataFrame) -> np.ndarray:
    """Hashes of word runs that many sampled documents hold.

    They only steer how evenly windows spread, never which ones repeat.
    """
    total = docs.count()
    if not total:
        return np.zeros(0, np.uint64)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                codes, distinct, _ = _words(pa.array([text.as_py()], pa.string()))
                yield pa.record_batch([np.unique(_run_hashes(codes, distinct)).view(np.int64)], ["run"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_DOCS / total), seed=7)
    least = max(20, COMMON_SHARE * min(total, SAMPLE_DOCS))
    seen = sample.mapInArrow(hashes, "run bigint").groupBy("run").count().where(F.col("count") >= least)
    return np.sort(np.array([r["run"] for r in seen.collect()], np.int64).view(np.uint64))


def repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, begin, end)``: word ranges of ``docs(doc_id, text)`` covered
    by windows that also start in a document with a smaller id."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    common = common_runs(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                yield _pack(part["doc_id"], part["text"], common, buckets, width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                if row["packed"] is None:
                    yield pa.record_batch([row[k] for k in _COVER.names], schema=_COVER)
                else:
                    packs[row["bucket"]].append(row["packed"])
        while packs:
            yield _compare(packs.popitem()[1], width)

    sent = rows.mapInArrow(pack, _SENT).repartition(partitions, "bucket")
    return sent.mapInArrow(compare, "doc_id bigint, begin bigint, end bigint")


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of
    ``docs(doc_id, text)``; ``kept`` are the other words, joined by a space.

    Words are runs of anything but ASCII white space.  Texts that are NULL,
    empty or shorter than a window lose nothing, nor do rows without an id.
    Rows that share an id count as one document, so exact repeats of a row
    don't empty each other.
    """
    ranges = repeated_passages(docs, width).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges")
    )

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def strip(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, covered in zip(texts, ranges, strict=True):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in covered.as_py() or ():
                keep[span["begin"] : span["end"]] = False
            left = [words[i] for i in np.flatnonzero(keep).tolist()] if not keep.all() else words
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        names = ["n_words", "n_removed", "kept"]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    joined = docs.select("doc_id", "text").join(ranges, "doc_id", "left")
    stripped = joined.select("doc_id", strip.asNondeterministic()("text", "ranges").alias("out"))
    return stripped.select("doc_id", "out.*")
