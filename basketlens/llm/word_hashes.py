"""Hashes of words and word shingles for whole Arrow batches, without a Python string per document.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z read as
a-z. Word hashes come from running sums over the bytes, so cost grows with the bytes of a batch
and not with its words. All hashes have 64 bits; texts are processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Documents are taken together up to this many bytes, to keep the arrays within the CPU's caches.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20_240_607))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; a null text counts as an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start byte, end byte) of each word, and each document's first word (one more at the end)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, n), out=total[1:])
    value = (total[end] - total[start]) * _power(_BASE_INVERSE, n)[start]
    return mix(value), start, end, np.searchsorted(start, offsets)


def shingles(value: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words in text order, and where each document's begin.

    A document with fewer words has one shingle, its whole sequence; one without words has none.
    """
    count = np.diff(first)
    kept = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(kept)])
    place = np.arange(at[-1]) - np.repeat(at[:-1], kept) + np.repeat(first[:-1], kept)
    padded = np.concatenate([value, np.zeros(size, np.uint64)])
    out = np.repeat(np.minimum(count, size).astype(np.uint64), kept)
    room = np.repeat(first[1:], kept) - place
    for k in range(size):
        out = out + np.where(room > k, padded[place + k], np.uint64(0)) * _PLACE[k]
    return mix(out), at
