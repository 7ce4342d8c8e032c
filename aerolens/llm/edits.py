"""Longest common subsequences of token sequences."""

from __future__ import annotations

from collections.abc import Sequence


def common_length(a: Sequence[int], b: Sequence[int]) -> int:
    """Length of the longest common subsequence.

    One row of the table is one integer of ``len(a)`` bits, so a step over
    ``b`` is a few operations on whole rows.
    """
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def edit_similarity(a: Sequence[int], b: Sequence[int]) -> float:
    """Share of both sequences that stays when one is edited into the other by insertions and deletions."""
    return 2 * common_length(a, b) / (len(a) + len(b)) if len(a) + len(b) else 1.0
