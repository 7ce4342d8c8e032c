"""Which documents share most of their word n-grams?

Documents and word n-grams form a sparse 0/1 incidence matrix. Its product with
its own transpose holds, for each pair of documents, how many n-grams they
share. Only entries that can reach the wanted Jaccard similarity are computed:

1. Each document's n-grams are put in one global order, rare ones first. Two
   similar documents must then share an n-gram near the start of both rows, and
   where they first meet bounds how many they can share at all.
2. Documents that meet under an n-gram are compared with that n-gram's hub, not
   with each other. Only where that leaves several components are the members
   of different ones compared too, so no link between components is missed and
   a group of near copies costs its size, not its square.
3. A pair's overlap is added up over blocks of the two rows and given up as soon
   as the rest can't reach the bound.

Equal n-gram sets are one row of the matrix, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .linking import link_groups
from .stored import result_of, stored
from .words import WordReader, mix, windows

# The global order knows the counts of at most this many n-grams, the most
# frequent; all others count as rare. Any order gives the same links.
COUNTED_GRAMS = 500_000
# N-grams counted together by one task before it passes the repeated ones on.
COUNT_AT_ONCE = 2_000_000
# Columns of the incidence matrix multiplied at once for a pair.
BLOCK = 512


def gram_sets(reader: WordReader, column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row position and sorted distinct n-gram hashes of each text."""
    for words in reader.read(column):
        grams, starts = windows(words, width)
        for i in range(len(words)):
            yield words.row + i, np.unique(grams[starts[i] : starts[i + 1]])


def set_key(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set of n-grams."""
    total = np.array([np.sum(mix(grams)) + np.uint64(len(grams))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row (doc_id, text_key, size, key) per text, and (null, null, count, gram) for repeated n-grams."""
    names = ["doc_id", "text_key", "size", "key"]

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        grams, counts = grams[counts > 1], counts[counts > 1]
        none = pa.nulls(len(grams), pa.int64())
        return pa.record_batch([none, none, pa.array(counts.astype(np.int64)), pa.array(grams.view(np.int64))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, n = WordReader(), [], 0
        for batch in batches:
            sizes, keys = [], []
            for _, grams in gram_sets(reader, batch["text"], width):
                sizes.append(len(grams))
                keys.append(set_key(grams) if len(grams) else None)
                held.append(grams)
                n += len(grams)
                if n >= COUNT_AT_ONCE:
                    yield repeated(held)
                    held, n = [], 0
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], names)
        if held:
            yield repeated(held)

    return run


def _prefixes(width: int, percent: int, counted: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first n-grams of each text, rare ones first, as many as a similar text can miss and one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            out, keys, sizes, lengths = [], [], [], []
            for _, grams in gram_sets(reader, batch["text"], width):
                n = len(grams)
                if not n:
                    continue
                keep = n + percent * n // -100 + 1
                if len(counted):
                    at = np.minimum(np.searchsorted(counted, grams), len(counted) - 1)
                    count = np.where(counted[at] == grams, counts[at], np.uint16(0))
                    first = grams[np.argsort(count, kind="stable")[:keep]]
                else:
                    first = grams[:keep]
                out.append(first)
                keys.append(set_key(grams))
                sizes.append(n)
                lengths.append(keep)
            if out:
                lengths = np.array(lengths)
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate(out).view(np.int64)),
                        pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                        pa.array(place.astype(np.int32)),
                    ],
                    ["gram", "key", "size", "place"],
                )

    return run


def shared(a: np.ndarray, b: np.ndarray, need: int) -> int:
    """Size of the overlap of two sorted sets, or -1 once it can't reach ``need``."""
    total = at = 0
    for start in range(0, len(a), BLOCK):
        left = len(a) - start
        if total + min(left, len(b) - at) < need:
            return -1
        block = a[start : start + BLOCK]
        to = int(np.searchsorted(b, block[-1], "right"))
        total += len(np.intersect1d(block, b[at:to], assume_unique=True))
        at = to
    return total if total >= need else -1


def _product(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose texts have n-gram sets that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            keep = []
            for (_, a), (_, b) in zip(*(gram_sets(reader, batch[x], width) for x in ("text_a", "text_b"))):
                keep.append(shared(a, b, -(-percent * (len(a) + len(b)) // (100 + percent))) >= 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _counted(grams: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent repeated n-grams, ``most`` at most, in hash order with their counts."""
    grams = stored(grams.groupBy("key").agg(F.sum("size").alias("size")), "gram-counts")
    # Counts above this are told apart no further, so the histogram is short.
    level = F.least("size", F.lit(65_535)).cast("int")
    total, least = 0, None
    for row in grams.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint16)
    table = grams.where(level >= least).select("key", level.alias("level")).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["level"].to_numpy().astype(np.uint16)[order]


def similar_sets(texts: DataFrame, sets: DataFrame, counts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys: enough of them to join all that are connected."""
    counted, levels = _counted(counts, COUNTED_GRAMS)
    prefixes = texts.select("text").mapInArrow(_prefixes(width, percent, counted, levels), "gram long, key long, size int, place int")
    # Copies have the same prefix; they fold into one row before and after the shuffle.
    met = prefixes.groupBy("gram", "key").agg(F.first("size").alias("size"), F.first("place").alias("place"))

    def may_link(a: str, b: str) -> F.Column:
        left = [F.col(f"{x}.size") - F.col(f"{x}.place") for x in (a, b)]
        return F.least(*left) * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent

    def linked(pairs: DataFrame) -> DataFrame:
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        # One document stands for all that have the same n-grams.
        wanted = sets.join(keys, "key").groupBy("key").agg(F.min(F.struct("text_key", "doc_id")).alias("of")).select("key", "of.*")
        one = (texts["text_key"] == wanted["text_key"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
        # Texts take less room than their n-grams. The rows of a repeated document are one.
        rows = stored(texts.join(wanted, one).select("key", "text").dropDuplicates(["key"]), "rows")
        sides = pairs.join(rows.withColumnsRenamed({"key": "a", "text": "text_a"}), "a").join(rows.withColumnsRenamed({"key": "b", "text": "text_b"}), "b")
        return sides.select("a", "b", "text_a", "text_b").mapInArrow(_product(width, percent), "a long, b long")

    # A group's hub is the document with the fewest rarer n-grams.
    rank = F.shiftleft(F.col("place").cast("long"), 40) + F.col("key").bitwiseAND((1 << 40) - 1)
    met = stored(met.select(F.col("gram").alias("group"), rank.alias("rank"), F.struct("place", "key", "size").alias("own")), "prefixes")
    return link_groups(met, may_link, linked)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by word n-gram similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without white space, A-Z in lower case. Two documents link when their
    sets of ``width``-word runs have a Jaccard similarity of ``percent`` per
    cent or more. A text with fewer words has its whole word sequence as its only run; a
    null, empty or blank text has none and links with nothing.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set) and ``component_id``, the least doc_id that links lead to, itself
    included. Rows without a doc_id link others but don't name a component.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stored(texts.mapInArrow(_describe(width), "doc_id long, text_key long, size long, key long"), "sets")
    sets = found.where("text_key is not null")
    known, counts = sets.where("size > 0").select("key", "text_key", "doc_id"), found.where("text_key is null").select("key", "size")
    links = result_of(lambda: similar_sets(texts, known, counts, width, percent), "links")
    joined = result_of(lambda: components(links), "roots")
    ids = sets.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    roots = ids.where("key is not null").join(joined.withColumnRenamed("node", "key"), "key", "left")
    roots = roots.select("key", "first_id", F.coalesce("root", "key").alias("root"))
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(least, "root").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
