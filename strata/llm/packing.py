"""Token sequences without padding and without mixed documents.

Every document's token ids are split into pieces whose lengths are powers of
two: as many of the longest length as fit, then the binary digits of what is
left, longest first.  A piece is a training sequence of its own, so no
sequence crosses documents and none is padded.  Batches are built from one
length at a time; :func:`write_by_length` lays the pieces out for that.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import limit_batches

MAX_TOKENS = 4096
# Words whose ids a Python worker remembers, at most.
CACHED_WORDS = 600_000
# Texts that are encoded together; all their ids and positions are in memory at a time.
TEXTS_AT_ONCE = 512

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of whole texts.

    The tokenizer drops white space and never joins across it, so each
    distinct word is encoded once and its ids are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Each read of these properties makes a copy.
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        ids, text = b"", self.normalize(word)
        # Plain letters are never cut.
        pieces = [text] if text.isascii() and text.isalpha() else [piece for piece, _ in self.cut(text)]
        for piece in pieces:
            if piece not in self.pieces:
                tokens = self.tokenize(piece)
                self.pieces[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            ids += self.pieces[piece]
        return ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's begin and end in them."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.pieces.clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        # Through numpy, which makes strings several times faster than to_pylist.
        distinct, known = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.words
        for word in distinct:
            if word not in known:
                known[word] = self._word(word)
        ids = [known[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        count = sizes[at]
        ends = np.concatenate(([0], np.cumsum(count)))
        shift = np.repeat(starts[at] - ends[:-1], count)
        flat = np.frombuffer(b"".join(ids), "<u4")[shift + np.arange(len(shift))]
        offsets = split.offsets.to_numpy()
        return flat, ends[offsets - offsets[0]]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def binary_pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the power-of-two pieces of a document."""
    pieces, start, length = [], 0, longest
    while start < tokens:
        while length > tokens - start:
            length //= 2
        pieces.append((start, length))
        start += length
    return pieces


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 2, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)``: ``doc_id``, ``start``,
    ``length``, ``ids`` (binary, 4 bytes an id), ``doc_tokens`` and
    ``sequence_id``.

    ``tokenizer`` is a tokenizer file that drops white space.  ``end_id`` ends
    every document, so a NULL or empty text is one piece of one token.
    Repeated rows are packed each on its own.  ``sequence_id`` is unique within
    one result.  ``max_tokens`` must be a power of two.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")
    limit_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that ran other steps before still holds the memory they have freed.
        pa.default_memory_pool().release_unused()
        encode = encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.slice(first, TEXTS_AT_ONCE)
                flat, bounds = encode(texts["text"])
                owners, starts, lengths, ids, totals = [], [], [], [], []
                for i, (begin, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    whole, tokens = flat[begin:stop].tobytes() + end, stop - begin + 1
                    for start, length in binary_pieces(tokens, max_tokens):
                        owners.append(i)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(whole[4 * start : 4 * (start + length)])
                        totals.append(tokens)
                columns = [texts["doc_id"].take(pa.array(owners, pa.int64())), starts, lengths, pa.array(ids, pa.binary()), totals]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

    kinds = "start bigint, length bigint, ids binary, doc_tokens bigint"
    rows = docs.select("doc_id", "text")
    pieces = rows.mapInArrow(split, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write packed pieces into one folder per length, each shuffled by a hash
    of its ids, so that a batch reader takes equal lengths from one folder."""
    pieces.sortWithinPartitions("length", F.xxhash64("ids")).write.partitionBy("length").parquet(path)
