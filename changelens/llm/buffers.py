"""Byte-level helpers for Arrow text columns: slices of bounded size, span hashes and words.

Texts are read straight from the Arrow buffers, so a task handles a few
megabytes of text at a time whatever the row count or the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes; a longer text stands alone.

    A null text counts as empty. Offsets start at 0 and have one entry more than rows.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, every[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHashes:
    """64-bit hashes of any byte span in constant time, from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        codes = np.arange(256, dtype=np.uint64)
        if lower:
            codes[65:91] += np.uint64(32)
        size = 1 << max(20, int(len(data) + 1).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(codes + np.uint64(1))[data] * self._up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def fixed(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return (self._sums[width:] - self._sums[:n]) * self._down[:n] if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of maximal runs of bytes for which ``inside`` (256 flags) holds; runs end with their text."""
    flags = inside[data]
    begins, finishes = flags.copy(), flags.copy()
    begins[1:] &= ~flags[:-1]
    finishes[:-1] &= ~flags[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = flags[edges]
    inner = edges[edges > 0]
    finishes[inner - 1] = flags[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(offsets, starts, "right") - 1


#: Bytes that are not white space, and bytes of letters (ASCII, or part of a longer UTF-8 character).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
