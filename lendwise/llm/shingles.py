"""Hashed word shingles of whole texts, many documents at a time.

Words are maximal runs of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return), with A-Z
lower-cased.  All of these are single bytes in UTF-8, so the work is done on
the bytes of an Arrow column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Documents are worked on in slices of about this many bytes; a longer
#: document forms a slice of its own.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (two rounds of xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += 32
    values = mix((lowered + np.uint64(1)) * _MULTIPLIER)
    values[_WHITE] = 0
    return values


_VALUES = _byte_values()
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, 0..n."""
    have = _powers.get(0)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        up, down = (np.full(size, x, np.uint64) for x in (_BASE, _BASE_INVERSE))
        up[0] = down[0] = 1
        have = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 8 * SLICE_BYTES:
            _powers[0] = have
    return have


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; nulls count as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and how many words each document has."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    solid = ~_WHITE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[firsts] = solid[firsts]
    starts = np.flatnonzero(start)
    counts = np.diff(np.searchsorted(starts, offsets))
    if len(starts) == 0:
        return np.zeros(0, np.uint64), counts
    up, down = _power_tables(n)
    sums = np.add.reduceat(_VALUES[data] * up[:n], starts)
    return mix(sums * down[starts]), counts


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, sizes) for runs of rows.

    ``hashes`` holds each document's distinct shingles in ascending order, one
    document after the other; ``sizes`` says how many each has.  A document of
    fewer than ``width`` words has its whole word sequence as one shingle; one
    without words has none.
    """
    multiplier = np.uint64(_BASE)
    for first, data, offsets in text_slices(column):
        words, counts = word_hashes(data, offsets)
        rolled = words
        for _ in range(width - 1):
            rolled = mix(rolled[:-1] * multiplier + words[len(words) - len(rolled) + 1 :]) if len(rolled) else rolled
        ends = np.cumsum(counts)
        sets = []
        for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
            if count >= width:
                own = np.sort(rolled[end - count : end - width + 1])
                if count > width:
                    fresh = np.empty(len(own), bool)
                    fresh[0] = True
                    np.not_equal(own[1:], own[:-1], out=fresh[1:])
                    own = own[fresh]
            elif count:
                whole = np.uint64(count)
                for word in words[end - count : end]:
                    whole = mix(np.array([whole], np.uint64) * multiplier + word)[0]
                own = np.array([whole], np.uint64)
            else:
                own = np.zeros(0, np.uint64)
            sets.append(own)
        yield first, np.concatenate(sets), np.array([len(s) for s in sets], np.int64)
