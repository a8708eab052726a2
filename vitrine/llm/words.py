"""Words of many texts at once, hashed with numpy over Arrow's UTF-8 buffers.

A word is a run of characters other than blank and U+0009 to U+000D. All of
these are single bytes in UTF-8, so words are found and hashed on the raw bytes
of a whole column slice, without a Python string per word. Hashes have 64 bits:
equal words always get equal hashes, and unequal ones differ except with a
probability of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 17

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15            # odd, so that powers of it have inverses modulo 2^64
_INVERSE = pow(_STEP, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers = [np.ones(1, _U), np.ones(1, _U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse, kept for the next call."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_STEP, _INVERSE)):
            _powers[k] = np.concatenate([np.ones(1, _U), np.full(size - 1, base, _U)]).cumprod(dtype=_U)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class TextSlice:
    """Consecutive texts as bytes. ``bounds[i]:bounds[i + 1]`` are the bytes of text ``i``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hasher(self, fold_case: bool = False):
        """A function from arrays of byte starts and ends to hashes of those ranges."""
        power, inverse = _power_tables(len(self.data) + 1)
        data = self.data + np.uint8(1)                     # no byte of UTF-8 text is 255
        if fold_case:
            data += ((self.data - np.uint8(ord("A"))) < 26).view(np.uint8) << np.uint8(5)
        sums = np.zeros(len(data) + 1, _U)
        np.multiply(data, power[:-1], out=sums[1:])
        np.cumsum(sums, out=sums)
        return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])

    def ranges(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within one text.

        Returns their starts and ends, and an array ``first`` for which runs
        ``first[i]:first[i + 1]`` belong to text ``i``.
        """
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.bounds[self.bounds < len(inside)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word."""
        return self.ranges(~_SPACE[self.data])

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes are marked in each text."""
        sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.bounds])


def small_batches(batches: Iterator[pa.Array], rows: int = 512) -> Iterator[pa.Array]:
    """Cut Arrow's batches into smaller ones, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """Cut a string column into slices of bounded size, in order; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words that lie in one text.

    Returns the window hashes in order and the index of each text's first
    window. Texts with fewer words have none.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    if not bounds[-1]:
        return np.zeros(0, _U), bounds
    total = np.zeros(len(hashes) - width + 1, _U)
    for k in range(width):
        total += hashes[k:len(total) + k] * _U(pow(_STEP, k + 1, 1 << 64))
    keep = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mix(total[keep]), bounds
