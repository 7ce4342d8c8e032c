"""Which documents are good enough to keep?

Base rules count words and repetition. Documents that pass are judged by a
logistic regression over hashed word and character n-grams, trained on labelled
documents, whose output is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashed_text import BITS, Features, byte_grams, means, sums, word_grams
from .words import Words, WordReader, windows

GRAMS = [(word_grams, 1), (word_grams, 2), (byte_grams, 3), (byte_grams, 4)]
# Training takes at most this many labelled documents, those whose hash is least.
LABELLED_TEXTS = 6_000
PASSES = 5
RATE = 4.0
SHRINK = 1e-5
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
LEAST_QUALITY = 0.5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """``weights`` by feature; ``slope`` and ``shift`` turn a score into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def counts(words: Words) -> dict[str, np.ndarray]:
    """The base rules' counts for each row."""
    n = np.diff(words.first)
    # Code points: every byte but UTF-8 continuation bytes.
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    out = {
        "n_words": n,
        "word_chars": sums(points[words.end] - points[words.start], words.first),
        "n_symbols": sums(_SYMBOL[words.data].astype(np.int64), words.offsets),
    }
    # Lines: cut at every newline and at row ends; compared by a hash of their bytes.
    newline = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([newline + 1, words.offsets[:-1]]))
    ends = np.sort(np.concatenate([newline, words.offsets[1:]]))
    # An empty line or row has no word, so only lines with one need the right start.
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[full], ends[full]
    keys = words.spans(starts, ends)
    row = np.searchsorted(words.offsets, starts, "right") - 1
    runs, first = windows(words, 3)
    twice, repeated = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    at = np.searchsorted(row, np.arange(len(words) + 1))
    for i in range(len(words)):
        if at[i + 1] - at[i] > 1:
            twice[i] = at[i + 1] - at[i] - len(np.unique(keys[at[i] : at[i + 1]]))
        if n[i] > 3:
            own = runs[first[i] : first[i + 1]]
            order = np.argsort(own, kind="stable")
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                again = np.zeros(len(own) + 2, bool)
                found = np.concatenate([order[1:][same], order[:-1][same]])
                for k in range(3):
                    again[found + k] = True
                repeated[i] = again.sum()
    return out | {"n_dup_lines": twice, "n_repeat_words": repeated}


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``LABELLED_TEXTS`` are used; a fifth of them only to calibrate.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(LABELLED_TEXTS).toArrow().sort_by("doc_id")
    good = table["quality"].to_numpy().astype(np.float32)
    weights = np.zeros(1 << BITS, np.float32)
    if not len(good) or good.min() == good.max():
        # Nothing to tell apart: all documents get the one label's verdict.
        return QualityModel(weights, 0.0, 5.0 if not len(good) or good[0] else -5.0)
    texts = Features(table["text"], GRAMS, lower=False)
    held = np.arange(len(good)) % 5 == 4
    random, use = np.random.default_rng(7), np.flatnonzero(~held)
    # Both labels weigh the same, however rare one is.
    weigh = np.where(good > 0, 0.5 / max(good[~held].mean(), 1e-3), 0.5 / max(1 - good[~held].mean(), 1e-3))
    bias = 0.0
    for turn in range(PASSES):
        for i in random.permutation(use):
            parts, share = texts[i]
            score = bias + float(weights[parts] @ share)
            step = RATE / (1 + turn) * weigh[i] * (good[i] - 1 / (1 + np.exp(-np.clip(score, -30, 30))))
            weights[parts] += np.float32(30 * step) * share
            bias += 0.05 * step
        weights *= 1 - SHRINK
    score = np.concatenate([means(words, GRAMS, weights) for words in WordReader(lower=False).read(table["text"])])[held]
    slope, shift = 1.0, bias
    for _ in range(2000):  # logistic regression on the one score, by gradient descent
        gap = good[held] - 1 / (1 + np.exp(-np.clip(slope * score + shift, -30, 30)))
        slope, shift = slope + 0.05 * float((gap * score).mean()), shift + 0.05 * float(gap.mean())
    return QualityModel(weights, slope, shift)


def _judge(model: QualityModel, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=False)
        for batch in batches:
            for words in reader.read(batch["text"]):
                found = counts(words)
                quality = model.probability(means(words, GRAMS, model.weights)).astype(float)
                failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
                found |= {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= least)}
                rows = batch.slice(words.row, len(words))
                kept = [n for n in rows.schema.names if n != "text"]
                yield pa.record_batch([*(rows[n] for n in kept), *map(pa.array, found.values())], [*kept, *found])

    return run


def judge(docs: DataFrame, model: QualityModel, least: float = LEAST_QUALITY) -> DataFrame:
    """Judge each document by its whole text.

    Returns a row per row of ``docs``: ``doc_id``; the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in three-word runs that
    occur twice or more); ``base_failed``; ``quality``, the probability of
    a good label; and ``kept``. Null and empty texts have no words and fail.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(_judge(model, least), schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = LEAST_QUALITY) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``judge`` doesn't keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            only_text = pa.record_batch([batch["text"]], ["text"])
            kept = [judged["kept"] for judged in _judge(model, least)(iter([only_text]))]
            if kept:
                yield batch.filter(pa.chunked_array(kept).combine_chunks())

    return docs.mapInArrow(run, docs.schema)
