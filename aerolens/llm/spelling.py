"""Grouping spelling variants by a walk through a trie that is stored as a table.

Two words are near if one inserted, deleted or replaced letter makes them
equal. The trie's edges are rows (node, letter, child). A walker is a word with
one edit made, a node, and the letters that it still has to read; all walkers
take their next step in one join with the edges, and those that find no edge
are gone. Where a walker's letters end at the end of a word, the two are near.

An edit in a word's second half leaves its first half as it is, so the walk
starts below the trie's crowded top, at the node of that half. Edits in the
first half are found likewise in a trie of the words read backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .words import mix, powers

# Steps of one letter after the edit. What is left of a longer word is one last edge.
STEPS = 6
# A letter takes 21 bits, so a number holds three.
_LETTER_BITS, _PACKED = 21, 3

_BASE = 0x9E3779B97F4A7C15 | 1
_BACKWARDS = np.uint64(0x5851F42D4C957F2D)
_EDGES = "node long, letter int, child long, next long"
_ENDS = "node long, rest long, other long, other_n long"
_WALKERS = "word_id long, n long, node long, child long, soon long, later long, rest long, shorter boolean"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def words_of(documents: DataFrame, letters: str = r"A-Za-zÀ-ÿ", least: int = 1) -> DataFrame:
    """A row (doc_id, word) for each whole run of at least ``least`` ``letters``, with A-Z in lower case. Null has none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", ascii_lower(F.col("word")).alias("word"))


@dataclass
class _Paths:
    """The trie paths of some words: a place for each letter, and one for each word's end (letter 0)."""

    word: np.ndarray  # the word that a place belongs to
    letter: np.ndarray
    end: np.ndarray  # place of the word's end
    node: np.ndarray  # the letters before the place
    rest: np.ndarray  # the letters from the place on
    late: np.ndarray  # not before the half at which the walk starts
    single: np.ndarray  # of equal letters in a row, the one whose loss counts

    def child(self, places: np.ndarray) -> np.ndarray:
        return self.node[np.minimum(places + 1, self.end[places])]


def _paths(words: pa.Array, backwards: bool) -> _Paths:
    texts = words.to_pylist()
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(size + 1) - size - 1
    word = np.repeat(np.arange(len(texts)), size + 1)
    place, end = np.arange(len(codes)), (first + size)[word]
    at_end = place == end
    if backwards:
        codes = np.where(at_end, 0, codes[np.where(at_end, place, first[word] + end - 1 - place)]).astype(np.uint64)
    up, down = powers(_BASE, len(codes) + 1), powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[:-1])])

    def hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))

    node = hashes(first[word], place)
    half = size // 2
    start = first + (size - half if backwards else half)
    # Losing either of two equal letters gives the same word. The last one counts, in reading order.
    beside = np.roll(codes, 1 if backwards else -1)
    edge = place == (first[word] if backwards else end - 1)
    return _Paths(word, np.where(at_end, 0, codes).astype(np.uint64), end, node ^ _BACKWARDS if backwards else node,
                  hashes(place, end), place >= start[word], (codes != beside) | edge)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Paths]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, _paths(batch.column("word"), False)
            yield batch, _paths(batch.column("word"), True)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each word's second half. A word's end has an edge (letter 0) to itself, for walkers that wait there.

    ``next`` has a bit for the letter after the child.
    """
    for _, paths in _both_ways(batches):
        at = np.flatnonzero(paths.late)
        after = np.uint64(1) << (paths.letter[np.minimum(at + 1, paths.end[at])] & np.uint64(63))
        columns = _signed(paths.node[at]), paths.letter[at].astype(np.int32), _signed(paths.child(at)), _signed(after)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "letter", "child", "next"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where a walk can end: at a word's last node, or, in a long word, wherever STEPS letters have been read."""
    for batch, paths in _both_ways(batches):
        places = np.arange(len(paths.node))
        deep = paths.late[np.maximum(places - STEPS, 0)] & (paths.word[np.maximum(places - STEPS, 0)] == paths.word)
        at = np.flatnonzero((places == paths.end) | deep)
        rows = pa.array(paths.word[at])
        yield pa.RecordBatch.from_arrays(
            [pa.array(_signed(paths.node[at])), pa.array(_signed(paths.rest[at])), batch.column("word_id").take(rows), batch.column("n").take(rows)],
            ["node", "rest", "other", "other_n"])


def _walkers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A walker for each letter that can change: it has still to read the letters after that one."""
    for batch, paths in _both_ways(batches):
        at = np.flatnonzero(paths.late & (paths.letter > 0))
        ahead = np.zeros((2, len(at)), np.uint64)
        for step in range(STEPS):
            letter = paths.letter[np.minimum(at + 1 + step, paths.end[at])]
            ahead[step // _PACKED] |= letter << np.uint64(step % _PACKED * _LETTER_BITS)
        rest = paths.rest[np.minimum(at + 1 + STEPS, paths.end[at])]
        rows = pa.array(paths.word[at])
        yield pa.RecordBatch.from_arrays(
            [batch.column("word_id").take(rows), batch.column("n").take(rows), pa.array(_signed(paths.node[at])),
             pa.array(_signed(paths.child(at))), pa.array(_signed(ahead[0])), pa.array(_signed(ahead[1])), pa.array(_signed(rest)), pa.array(paths.single[at])],
            ["word_id", "n", "node", "child", "soon", "later", "rest", "shorter"])


def _letter(step: int) -> Column:
    """The letter that a walker reads in its ``step``-th step, from 0."""
    packed = F.shiftright("later" if step // _PACKED else "soon", step % _PACKED * _LETTER_BITS)
    return packed.bitwiseAND(F.lit((1 << _LETTER_BITS) - 1)).cast("int")


def _may_go_on(step: int) -> Column:
    """False if no edge after the one just taken can have the walker's next letter. Such walkers needn't move."""
    return F.call_function("shiftright", "next", _letter(step).bitwiseAND(F.lit(63))).bitwiseAND(F.lit(1)) == 1


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: (word_id, n, other, other_n). ``words`` has distinct ``word``, ``word_id`` and ``n``."""
    edges = words.mapInArrow(_edges, _EDGES).groupBy("node", "letter", "child").agg(F.bit_or("next").alias("next"))
    edges = stored(edges, "trie")
    walkers = words.mapInArrow(_walkers, _WALKERS)
    state = ["word_id", "n", "node", "soon", "later", "rest"]
    # A letter is lost: the walk goes on from the same node. The longer word of a pair finds the shorter one.
    lost = walkers.where("shorter").select(state)
    # A letter is replaced: the walk goes on from the node's other children. One word of a pair finds the other.
    other = edges.where("letter > 0").select("node", F.col("child").alias("to"), "next")
    replaced = walkers.select(*state, "child").join(other, "node").where(F.col("to") > F.col("child")).where(_may_go_on(0))
    frontier = lost.unionByName(replaced.withColumn("node", F.col("to")).select(state))
    for step in range(STEPS):
        frontier = frontier.withColumn("letter", _letter(step)).join(edges, ["node", "letter"])
        if step + 1 < STEPS:
            frontier = frontier.where(_may_go_on(step + 1))
        frontier = frontier.withColumn("node", F.col("child")).select(state)
    return frontier.join(words.mapInArrow(_ends, _ENDS), ["node", "rest"]).select("word_id", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word_id, form_id) to the last form of each word.

    Each round doubles the distance followed. A form is several times as
    frequent as its word, so chains are short.
    """
    roots = forms.select("word_id", F.col("form_id").alias("root_id"))
    while True:
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next"))
        if roots.join(further, "root_id", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root_id", "left").select("word_id", F.coalesce("next", "root_id").alias("root_id")), "roots")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Find the usual form of rare spellings: a row for each distinct word, from a row for each occurrence.

    Words with fewer than ``least_letters`` letters or ``least_count``
    occurrences, and null, are left out. Columns: ``word``; ``form``, its most frequent near
    word (the first in code-point order of several), if that occurs at least
    ``times`` (2 or more) times as often, else null; ``root``, the last word reached from form
    to form, or the word itself; ``n``, its occurrences; ``n_near``, its number
    of near words; ``form_n``, the form's occurrences. An empty table gives no
    rows, other columns are ignored, and words may be of any length.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count).select(F.xxhash64("word").alias("word_id"), "word", "n"), "words")
    near = stored(near_words(counted), "near-words")
    sides = near.select(F.inline(F.array(
        F.struct("word_id", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word_id"), F.col("other_n").alias("n"), F.col("word_id").alias("other"), F.col("n").alias("other_n")),
    )))
    counts = sides.groupBy("word_id").agg(F.count("*").alias("n_near"))
    names = counted.select(F.col("word_id").alias("other"), F.col("word").alias("form"))
    usual = sides.where(F.col("other_n") >= times * F.col("n")).join(names, "other")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "form", "other")).alias("best")
    forms = usual.groupBy("word_id").agg(best).select("word_id", "best.form", F.col("best.other").alias("form_id"), (-F.col("best.rank")).alias("form_n"))
    forms = stored(forms, "forms")
    roots = _roots(forms).join(names.select(F.col("other").alias("root_id"), F.col("form").alias("root")), "root_id").select("word_id", "root")
    out = counted.join(counts, "word_id", "left").join(forms.join(roots, "word_id"), "word_id", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
