"""Words of many texts at once, as whole numbers in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(changes: dict[bytes, bytes]) -> bytes:
    """A table for ``bytes.translate``: lower-cases A-Z, then turns every byte of a
    key into its one-byte value."""
    table = bytearray(bytes(range(256)).lower())
    for old, new in changes.items():
        for byte in old:
            table[byte] = new[0]
    return bytes(table)


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced; NULL becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = bytes(data)[offsets[0] : offsets[-1]] if data is not None else b""
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data.translate(table))]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def number_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words between ASCII white space, end to end, as numbers into the distinct
    words, and the number of words of each text."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64)
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[numbers] > 0
    ends = np.concatenate(([0], np.cumsum(real)))
    offsets = split.offsets.to_numpy()
    return numbers[real], coded.dictionary, np.diff(ends[offsets - offsets[0]])


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs, in order, from those of both parts."""
    mixed = (a ^ (b + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, eight bytes at a time."""
    _, offsets, data = texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    padded = np.frombuffer(bytes(data or b"") + bytes(8), np.uint8)
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at, left = offsets[:-1].copy(), np.diff(offsets)
    hashes, open_ = left.astype(np.uint64), np.arange(len(texts))
    while len(open_ := open_[left[open_] > 0]):
        unused = np.uint64(8) * (8 - np.minimum(left[open_], 8)).astype(np.uint64)
        hashes[open_] = mix(hashes[open_], eight[at[open_]] << unused)
        at[open_] += 8
        left[open_] -= 8
    return hashes


def by_size(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts whose texts hold about ``size`` bytes; a longer
    text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
