"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashed_text import BITS, Features, byte_grams, means
from .words import WordReader

UNKNOWN = "und"
GRAMS = [(byte_grams, 2), (byte_grams, 3), (byte_grams, 4)]
# Training takes about this many texts of each language, chosen by their hash.
TEXTS_PER_LANGUAGE = 600
WIDTH = 8
PASSES = 4
RATE = 2.0


@dataclass
class LanguageModel:
    """``table`` holds each subword's part in each language's score: its embedding times the output weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    heat: float  # divides scores so that probabilities match accuracy on texts not trained on
    least: float  # below this probability the language is rejected as unsure

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        z = (scores + self.bias) / self.heat
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _fit(texts: Features, use: np.ndarray, labels: np.ndarray, n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    embedding = random.uniform(-1, 1, (1 << BITS, WIDTH)).astype(np.float32) / WIDTH
    output, bias = np.zeros((WIDTH, n), np.float32), np.zeros(n, np.float32)
    steps, done = PASSES * len(use), 0
    for _ in range(PASSES):
        for i in random.permutation(use):
            rate = RATE * (1 - done / steps)
            done += 1
            parts, share = texts[i]
            mean = share @ embedding[parts]
            z = mean @ output + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = output @ p
            output -= rate * np.outer(mean, p)
            bias -= 0.01 * rate * p
            embedding[parts] -= rate * np.outer(share, back)
    return embedding @ output, bias


def train(labelled: DataFrame, rejected: float = 0.02) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either, or have an empty text, are left out.

    About ``TEXTS_PER_LANGUAGE`` texts a language are used, never over twice that. A fifth of them
    is kept back to calibrate: the scores' temperature is the one that makes
    those texts likeliest, and ``least`` is the probability that all but the
    share ``rejected`` of those correctly recognised reach. A model of no texts
    knows no language, and calls every text ``und``.
    """
    texts = labelled.where("lang is not null and length(text) > 0").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    languages = sorted(sizes)
    # A text's hash decides whether it is in the share taken of its language.
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / sizes[lang]))))
    place = F.xxhash64("text")
    taken = texts.where(F.pmod(place, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang", place.alias("place"))
    rows = taken.limit(2 * TEXTS_PER_LANGUAGE * len(languages))
    table = rows.toArrow().sort_by("place")
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    held = np.arange(len(labels)) % 5 == 4
    weights, bias = _fit(Features(table["text"], GRAMS), np.flatnonzero(~held), labels, len(languages))
    model = LanguageModel(languages, weights.astype(np.float32), bias, 1.0, 0.0)
    if held.any():
        scores = np.concatenate([means(words, GRAMS, model.table) for words in WordReader().read(table["text"])])[held]
        right = np.arange(held.sum()), labels[held]

        def surprise(heat: float) -> float:
            model.heat = heat
            return -np.log(model.probabilities(scores)[right] + 1e-12).mean()

        model.heat = min(np.geomspace(0.01, 10, 40), key=surprise)
        found = model.probabilities(scores)
        sure = found.max(axis=1)[found.argmax(axis=1) == labels[held]]
        model.least = float(np.quantile(sure, rejected)) if len(sure) else 0.0
    return model


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array(model.languages, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            found = [means(words, GRAMS, model.table) for words in reader.read(batch["text"])]
            p = model.probabilities(np.concatenate(found)) if found else np.zeros((0, len(names)))
            letters = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(letters, names[p.argmax(axis=1)], UNKNOWN)
            letters &= best != UNKNOWN
            score = np.where(letters, p.max(axis=1), 0.0) if len(p) else np.zeros(0)
            rows = [batch["doc_id"], pa.array(best, pa.string()), pa.array(score.astype(float)), pa.array(letters & (score >= model.least))]
            yield pa.record_batch(rows, ["doc_id", "lang_pred", "score", "sure"])

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text, from the text alone.

    Returns a row per row of ``docs``: ``doc_id``, ``lang_pred`` (a language
    the model knows, or ``und`` for null and for texts without a letter),
    ``score`` (its probability, 0 for ``und``) and ``sure`` (false where the
    probability is below the model's rejection threshold).
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return texts.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, sure boolean")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of documents kept from training: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
