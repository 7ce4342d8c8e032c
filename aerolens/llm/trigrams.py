"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from itertools import product
from re import _constants as C
from re import _parser

# Stands where a pattern allows more than a few texts.
_GAP = "\0"
# A character class or a choice with more ways than this counts as a gap.
_MOST_CLASS = 6
_MOST_WAYS = 256

Clause = frozenset[str]


def _joined(parts: list[set[str]]) -> set[str]:
    ways = {""}
    for part in parts:
        if len(ways) * len(part) > _MOST_WAYS:
            part = {_GAP}
        ways = {a + b for a, b in product(ways, part)}
    return ways


def _characters(members) -> set[str]:
    out: set[str] = set()
    for op, value in members:
        if op is C.LITERAL:
            out.add(chr(value))
        elif op is C.RANGE and value[1] - value[0] < _MOST_CLASS:
            out |= {chr(c) for c in range(value[0], value[1] + 1)}
        else:
            return {_GAP}
    return out if len(out) <= _MOST_CLASS else {_GAP}


def _ways(pattern) -> set[str]:
    """The texts that ``pattern`` matches, with gaps for parts that match many."""
    parts = []
    for op, value in pattern:
        if op is C.LITERAL:
            parts.append({chr(value)})
        elif op is C.IN:
            parts.append(_characters(value))
        elif op is C.BRANCH:
            parts.append(set().union(*(_ways(choice) for choice in value[1])))
        elif op is C.SUBPATTERN:
            parts.append(_ways(value[-1]))
        elif op is C.MAX_REPEAT and value[:2] == (0, 1):
            parts.append(_ways(value[2]) | {""})
        elif op is C.MAX_REPEAT and value[0] > 0:
            parts += [_ways(value[2]), {_GAP}]
        elif op is not C.AT:
            parts.append({_GAP})
    return _joined(parts)


def trigram_query(pattern: str) -> list[Clause]:
    """Sets of trigrams, in lower case: a text that ``pattern`` matches holds all of at least one set.

    An empty list says that the pattern has no trigrams which it must match, so
    every text has to be searched.
    """
    clauses: set[Clause] = set()
    for way in _ways(_parser.parse(pattern)):
        runs = way.lower().split(_GAP)
        clauses.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)
