"""Words of whole texts as 64-bit hashes, computed for an Arrow column at a time.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower case unless asked otherwise.
Text stays in Arrow's UTF-8 buffer; no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once. A longer text is one piece of its own.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER += np.uint64(1)
_AS_IS = _LOWER.copy()
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of some consecutive rows. Row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    row: int  # position of the first row in its batch
    data: np.ndarray  # the rows' bytes
    offsets: np.ndarray  # where each row starts in data, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    spans: Callable[[np.ndarray, np.ndarray], np.ndarray]  # hashes of any byte ranges of data

    def __len__(self) -> int:
        return len(self.offsets) - 1


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(to, rows)
        row = to


class WordReader:
    """Cuts columns into words; keeps the power tables between calls.

    With ``lower`` false, words that differ in case are different.
    """

    def __init__(self, lower: bool = True) -> None:
        self._codes = _LOWER if lower else _AS_IS
        self._up = self._down = np.zeros(0, np.uint64)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up = powers(_BASE, n)
            self._down = powers(pow(_BASE, -1, 1 << 64), n)
        return self._up, self._down

    def read(self, column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Words]:
        data, offsets = utf8(column)
        for a, b in pieces(offsets, size):
            yield self._words(a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])

    def _words(self, row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_WHITE[data]
        start = inside[1:] & ~inside[:-1]
        end = ~inside[1:] & inside[:-1]
        cut = offsets[(offsets > 0) & (offsets < n)]  # a row's end also ends a word
        cut = cut[inside[cut] & inside[cut + 1]]
        start[cut] = end[cut] = True
        start, end = np.flatnonzero(start[:n]), np.flatnonzero(end)
        up, down = self._tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self._codes[data] * up[:n], out=total[1:])

        def spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))

        return Words(row, data, offsets, start, end, spans(start, end), np.searchsorted(start, offsets), spans)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row, and where each row's runs start.

    A row with fewer words, but at least one, has its whole word sequence as its only run.
    """
    h, first = words.hash, words.first
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    starts = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(first[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    short = np.repeat(counts < width, runs)
    left = np.repeat(first[1:], runs)
    out = np.zeros(len(begin), np.uint64)
    for k, by in enumerate(powers(0xD6E8FEB86659FD93, width + 1)[1:]):
        at = begin + k
        have = ~short | (at < left)
        out[have] += mix(h[at[have]] + np.uint64(k)) * by if not have.all() else mix(h[at] + np.uint64(k)) * by
    return mix(out), starts
