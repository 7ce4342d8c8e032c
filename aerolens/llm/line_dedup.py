"""Removing lines that occur elsewhere in the corpus, word for word or nearly so.

A line's normal form is its words in lower case. Equal normal forms are one
line. Others meet in a join on MinHashes: each band of a few is equal with a
chance that grows with the share of words two lines have in common. SimHashes
then tell off unrelated lines, and an edit similarity over the words decides. Of
each connected group one occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .edits import edit_similarity
from .linking import link_groups
from .stored import result_of, stored
from .words import Words, WordReader, mix, powers

# Lines without a word are left alone: they part paragraphs.
LEAST_WORDS = 1
# In a shorter line one word more or less is too large a change to count as the same line.
LEAST_FUZZY_WORDS = 5
SIMILARITY = 0.9
# Lines of similarity 0.9 share at least 9 of 11 different words, so one of 16 bands of 6 is equal in 99.6% of cases.
BANDS, BAND_ROWS = 16, 6
# Unrelated lines differ in about 32 of 64 SimHash bits, lines of similarity 0.9 in about 10.
BITS_APART = 24
BAND_NAMES = [f"band_{n}" for n in range(BANDS)]
FILTER_BITS = 20
PLACES = 0xC2B2AE3D27D4EB4F  # its powers weigh a line's words by place
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
# Each byte's bits, dealt to the eight bytes of a number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).reshape(-1)


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's row, and its first and last word plus one. Lines end at newlines and row ends."""
    newline = np.flatnonzero(words.data == 10)
    ends = np.sort(np.concatenate([newline, words.offsets[1:]]))
    lines = np.diff(np.searchsorted(newline, words.offsets)) + 1
    row = np.repeat(np.arange(len(words)), lines)
    to = np.searchsorted(words.start, ends)
    # An empty row's end is also where its neighbours end, which has no words either way.
    return row, np.concatenate([[0], to[:-1]]), to


def simhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each non-empty run of hashes, the bits that most of them have set."""
    size = np.diff(np.append(first, len(hashes)))
    # Eight counters share a number, one in each byte, so no more than 255 hashes are added at once.
    parts = -(-size // 255)
    start = np.cumsum(parts) - parts
    part = np.repeat(first - 255 * start, parts) + 255 * np.arange(parts.sum())
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.add.reduceat(_SPREAD[octets[:, i]], part) for i in range(8)], axis=1).view(np.uint8)
    if len(part) > len(first):
        counts = np.add.reduceat(counts, start, axis=0, dtype=np.int64)
    return np.packbits(counts > size[:, None] // 2, axis=1).view(np.uint64).reshape(-1)


def minhash_bands(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each band, a 32-bit number for each non-empty run of hashes; equal where all its least hashes are."""
    out = np.zeros((BANDS, len(first)), np.uint64)
    for band, factors in zip(out, _FACTORS):
        for factor in factors:
            band[:] = mix(band + np.minimum.reduceat(hashes * factor, first))
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def occurrences(words: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Hashes of each line's words together with how often they came before in the line.

    Without the count, a word that fills half a line would decide its SimHash alone.
    """
    in_line = mix(words + line.astype(np.uint64) * np.uint64(PLACES))
    order = np.argsort(in_line)
    ranked = in_line[order]
    new = np.ones(len(words), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(words))
    before = np.empty(len(words), np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(words + before)


def _describe(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each line: key (null for lines left alone), SimHash, number of words and MinHash bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, up = WordReader(), powers(PLACES, 1 << 16)
        for batch in batches:
            for words in reader.read(batch["text"]):
                row, start, end = lines_of(words)
                size, full = end - start, end > start
                key, sim = line_keys(words, start, end, up), np.zeros(len(row), np.uint64)
                bands = np.zeros((BANDS, len(row)), np.int32)
                if full.any():
                    counted = occurrences(words.hash, np.repeat(np.arange(len(row)), size))
                    sim[full], bands[:, full] = simhash(counted, start[full]), minhash_bands(counted, start[full])
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(pa.array(row + words.row)),
                        batch["row_key"].take(pa.array(row + words.row)),
                        pa.array(number.astype(np.int32)),
                        pa.array(key.view(np.int64), mask=size < least),
                        pa.array(sim.view(np.int64)),
                        pa.array(size.astype(np.int32)),
                        *map(pa.array, bands),
                    ],
                    ["doc_id", "row_key", "line", "key", "simhash", "words", *BAND_NAMES],
                )

    return run


def line_keys(words: Words, start: np.ndarray, end: np.ndarray, up: np.ndarray) -> np.ndarray:
    """A 64-bit number for each line's word sequence; 0 for lines without a word."""
    size, full = end - start, end > start
    key = np.zeros(len(start), np.uint64)
    if full.any():
        place = np.arange(len(words.hash)) - np.repeat(start[full], size[full])
        key[full] = mix(np.add.reduceat(words.hash * up[place % len(up)] + mix(place.astype(np.uint64)), start[full]))
    return key


def _words(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The word hashes of lines whose key is in a filter of fixed size; some others pass it too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, up, table = WordReader(), powers(PLACES, 1 << 16), np.unpackbits(wanted).view(bool)
        for batch in batches:
            for words in reader.read(batch["text"]):
                _, start, end = lines_of(words)
                keys = line_keys(words, start, end, up)
                at = np.flatnonzero(table[(keys & np.uint64(len(table) - 1)).astype(np.int64)] & (end > start))
                yield pa.record_batch([pa.array(keys[at].view(np.int64)), pa.array([words.hash[start[i] : end[i]].tobytes() for i in at], pa.binary())], ["key", "words"])

    return run


def _verify(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pair by pair: the words of a whole batch would fill the memory as Python numbers.
            keep = [edit_similarity(*(np.frombuffer(x.as_py(), np.uint64).tolist() for x in pair)) >= similarity for pair in zip(batch["words_a"], batch["words_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_lines(texts: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the keys of nearly equal lines; ``lines`` has one row a key."""
    fuzzy = lines.where(F.col("words") >= LEAST_FUZZY_WORDS)
    groups = [F.col(name).cast("long") * BANDS + n for n, name in enumerate(BAND_NAMES)]
    members = fuzzy.select(F.explode(F.array(*groups)).alias("group"), F.col("key").alias("rank"), F.struct("key", "simhash", "words").alias("own"))

    def may_link(a: str, b: str) -> F.Column:
        size = [F.col(f"{x}.words") for x in (a, b)]
        near = F.bit_count(F.col(f"{a}.simhash").bitwiseXOR(F.col(f"{b}.simhash"))) <= BITS_APART
        return near & (2 * F.least(*size) >= similarity * (size[0] + size[1]))

    def linked(pairs: DataFrame) -> DataFrame:
        keys = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "line-keys")
        # At most 2 ** FILTER_BITS numbers, however many keys there are.
        places = keys.select(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("place")).distinct().toArrow()
        wanted = np.zeros(1 << FILTER_BITS, bool)
        wanted[places["place"].to_numpy()] = True
        some = texts.select("text").mapInArrow(_words(np.packbits(wanted)), "key long, words binary")
        found = stored(some.join(keys, "key", "left_semi").groupBy("key").agg(F.first("words").alias("words")), "line-words")
        sides = pairs.join(found.withColumnsRenamed({"key": "a", "words": "words_a"}), "a").join(found.withColumnsRenamed({"key": "b", "words": "words_b"}), "b")
        return sides.select("a", "b", "words_a", "words_b").mapInArrow(_verify(similarity), "a long, b long")

    return link_groups(members, may_link, linked)


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one occurrence of each group of equal or nearly equal lines, the one with the least doc_id and line.

    ``docs`` has ``doc_id``, ``text`` and any other columns. Lines with fewer
    than ``least_words`` words always stay. Lines of at least five words are
    nearly equal when the edit similarity of their words is ``similarity`` or more.

    Returns ``docs`` with shortened texts, and ``lines_dropped``, which
    replaces a column of that name. A text that loses all lines becomes empty;
    null stays null. Rows that are equal in doc_id and text count as one.
    """
    row_key = F.xxhash64("doc_id", "text")
    texts = docs.select(row_key.alias("row_key"), "doc_id", "text").where("text is not null")
    lines = stored(texts.mapInArrow(_describe(least_words), "doc_id long, row_key long, line int, key long, simhash long, words int" + "".join(f", {name} int" for name in BAND_NAMES)), "lines")
    place, described = F.struct("doc_id", "row_key", "line"), ["simhash", "words", *BAND_NAMES]
    firsts = lines.where("key is not null").groupBy("key").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), *(F.first(name).alias(name) for name in described)
    )
    firsts = stored(firsts.select("key", *described, "first", (F.col("first") < F.col("last")).alias("repeats")), "first-lines")
    links = result_of(lambda: similar_lines(texts, firsts.select("key", *described), similarity), "links")
    joined = result_of(lambda: components(links), "roots")
    # Only keys with a near copy may keep a line with another key.
    grouped = firsts.select("key", "first").join(joined.withColumnRenamed("node", "key"), "key")
    grouped = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("kept")), "root").select("key", "kept")
    kept = firsts.select("key", "first", "repeats").join(grouped, "key", "left").where("repeats or kept <> first")
    kept = stored(kept.select("key", F.coalesce("kept", "first").alias("kept")), "kept-lines")
    dropped = lines.join(kept, "key").where(~place.eqNullSafe(F.col("kept")))
    dropped = stored(dropped.groupBy("row_key").agg(F.collect_set("line").alias("dropped")), "dropped-lines")
    whole = docs.select(row_key.alias("row_key"), F.struct("*").alias("doc")).join(dropped, "row_key", "left")

    def without(parts: F.Column) -> F.Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "dropped")
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")

    # The lambda holds the split text, so that it is split once and not once a line.
    shorter = F.transform(F.array(F.split("doc.text", "\n")), without)[0]
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(shorter)
    others = [F.col("doc")[name].alias(name) if name != "text" else text.alias("text") for name in docs.columns if name != "lines_dropped"]
    return whole.select(*others, F.coalesce(F.array_size("dropped"), F.lit(0)).alias("lines_dropped"))
