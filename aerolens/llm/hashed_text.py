"""Linear models over hashed pieces of text, applied to whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .words import Words, WordReader

BITS = 15
_BY = np.uint64(0x9E3779B97F4A7C15)


def bucket(x: np.ndarray, salt: int) -> np.ndarray:
    """A feature number of BITS bits for each value; ``salt`` keeps kinds of features apart."""
    return (((x + np.uint64(salt)) * _BY) >> np.uint64(64 - BITS)).astype(np.int32)


def _within_rows(features: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out runs of ``size`` units that go on into the next row; ``first`` has each row's first unit."""
    own = np.ones(len(features), bool)
    for k in range(1, size):
        before = first[1:-1] - k
        own[before[(before >= 0) & (before < len(own))]] = False
    starts = np.concatenate([[0], np.cumsum(own)])
    return features[own], starts[np.minimum(first, len(features))]


def byte_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Features for every run of ``size`` (up to 8) lower-cased bytes, and where each row's start."""
    data = np.where((words.data >= 65) & (words.data <= 90), words.data | 32, words.data).astype(np.uint64)
    if len(data) < size:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    grams = data[: len(data) - size + 1].copy()
    for k in range(1, size):
        grams |= data[k : len(data) - size + 1 + k] << np.uint64(8 * k)
    return _within_rows(bucket(grams, size), words.offsets, size)


def word_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Features for every run of one or two words, and where each row's start."""
    h = words.hash if size == 1 else words.hash[:-1] + words.hash[1:] * np.uint64(3)
    return _within_rows(bucket(h, 100 + size), words.first, size)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` rows between consecutive ``starts``; 0 for empty ranges."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values[: starts[-1]], starts[full], axis=0)
    return out


class Features:
    """Each text's distinct features and their shares, which add up to 1 for each kind; for training.

    All texts' numbers stand in two buffers, which leave no gaps in memory behind.
    """

    def __init__(self, column: pa.Array, grams: list, lower: bool = True) -> None:
        features, shares, self.ends = bytearray(), bytearray(), [0]
        for words in WordReader(lower).read(column):
            found = [kind(words, size) for kind, size in grams]
            for i in range(len(words)):
                parts = [f[s[i] : s[i + 1]] for f, s in found]
                weights = np.concatenate([np.full(len(x), 1 / max(len(x), 1)) for x in parts])
                distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
                features += distinct.astype(np.uint16).tobytes()
                shares += np.bincount(at, weights, len(distinct)).astype(np.float32).tobytes()
                self.ends.append(self.ends[-1] + len(distinct))
        self.features, self.shares = np.frombuffer(features, np.uint16), np.frombuffer(shares, np.float32)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.ends[i], self.ends[i + 1]
        return self.features[a:b], self.shares[a:b]


def means(words: Words, grams: list, table: np.ndarray) -> np.ndarray:
    """Mean row of ``table`` over each text's features, summed over the kinds of features."""
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    for kind, size in grams:
        found, starts = kind(words, size)
        n = np.maximum(np.diff(starts), 1).astype(np.float32)
        out += sums(table[found], starts) / n.reshape(-1, *[1] * (table.ndim - 1))
    return out
