"""Words of Arrow text columns as NumPy arrays, cut and hashed a whole block at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# Byte classes for `words`: 0 separates, any other class forms runs of its own.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
KINDS = SPACED * 3  # letters 1, digits 2, other signs 3
KINDS[ALPHANUMERIC == 1] = 1
KINDS[0x30:0x3A] = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words ``data[start[i]:end[i]]``; those of row r are ``first[r]:first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words at which a window of ``size`` words of one row starts."""
        ok = np.ones(len(self.start), bool)
        last = np.repeat(self.first[1:], np.diff(self.first))
        ok &= np.arange(len(ok)) + size <= last
        return np.flatnonzero(ok)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes (one row at least), to bound a task's memory."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def words(text: pa.Array, kinds: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Runs of bytes of one class; a null text has none.  ``lower`` folds A-Z only."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(text) + 1, text.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    start, end = edges[:-1][inside], edges[1:][inside]
    return Words(data, start, end, np.searchsorted(start, bounds))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        size = max(1024, 1 << (n - 1).bit_length())
        out = np.full(size, base, np.uint64)
        out[0] = 1
        if size > 1 << 22:  # of one very long text; not worth keeping
            return np.cumprod(out)[:n]
        _powers[base] = np.cumprod(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every range, from one running sum.

    Equal sequences hash alike wherever they stand.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(len(values) + 1, _INVERSE)[start])
