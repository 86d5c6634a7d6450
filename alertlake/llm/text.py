"""Words of Arrow text columns and their hashes, as numpy arrays.

The functions work on many texts at once: a text column is one array of UTF-8
bytes with an offset for each row. Words are runs of bytes other than ASCII
white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can be compared or cut."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd factor, modulo 2**64."""
    out = np.full(max(n, 1), ODD, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, so that
    memory follows the slice and not the batch; a longer text stands alone.
    Yields the rows, their bytes, and the offsets of their texts. A null text
    is empty."""
    texts = batch.column(column).fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; no word spans two rows."""
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside & (first[:-1] | ~np.concatenate(([False], inside[:-1])))
    ends = inside & (first[1:] | ~np.concatenate((inside[1:], [False])))
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    factor = powers(int(length.max()))
    sums = np.add.reduceat(BYTE_HASH[data[np.repeat(start, length) + place]] * factor[place], first)
    return mix(sums + length.astype(np.uint64))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring hashes, in order."""
    n = max(len(hashes) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(width + 1)[1:]):
        total += hashes[i : i + n] * factor
    return mix(total)
