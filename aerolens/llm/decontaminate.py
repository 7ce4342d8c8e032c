"""Finding benchmark passages in documents, also reworded ones.

Passages are vectors of TF-IDF weights over hashed words. A randomised singular
value decomposition of the benchmark's passages gives the few directions that
tell them apart, and every run of words in the corpus is placed in that space.
Runs near a benchmark item by cosine are candidates; the longest common
subsequence of words, and whether the item's answer is there, decide.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .edits import common_length
from .words import WordReader, Words

FEATURE_BITS = 15
DIRECTIONS = 96
SPARE = 16  # more random directions than are kept
ROUNDS = 2
WINDOW = 32
# Other words would hide a short item in a whole window, so items with fewer words than this also have narrower ones.
NARROW = {16: 32, 8: 16, 4: 8}
STEPS = 4  # windows that start within a window's length
WINDOWS_AT_ONCE = 1 << 12
WORDS_AT_ONCE = 1 << 18
LEAST_COSINE = 0.5
COPIED = 0.8  # share of an item's words that a document has in order
REWORDED = 0.5  # enough if the answer is there too
ANSWER_WORDS = 4  # without an answer column, an item's last words
ITEMS_AT_ONCE = 2_000


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each feature occurs."""
    reader, total, texts = WordReader(), np.zeros(1 << FEATURE_BITS, np.int64), 0
    for batch in batches:
        for words in reader.read(batch["text"]):
            row = np.repeat(np.arange(len(words)), np.diff(words.first))
            seen = np.unique(row << FEATURE_BITS | _feature(words.hash))
            total += np.bincount(seen & (1 << FEATURE_BITS) - 1, minlength=len(total))
            texts += len(words)
    yield pa.record_batch([pa.array([*range(len(total)), -1]), pa.array([*total.tolist(), texts])], ["feature", "n"])


def idf(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature over all documents; always ``2 ** FEATURE_BITS`` numbers."""
    rows = docs.select("text").mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(rows["feature"].to_pylist(), rows["n"].to_pylist()))
    texts = counts.pop(-1, 0)
    out = np.full(1 << FEATURE_BITS, texts, np.float64)
    for feature, n in counts.items():
        out[feature] = (texts + 1) / (n + 1)
    return np.log1p(out).astype(np.float32)


def _gram_times(weights: np.ndarray, basis: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's part of A'A times ``basis``, where A's rows are its passages; a row per feature that occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = WordReader(), np.zeros_like(basis)
        for batch in batches:
            for words in reader.read(batch["text"]):
                feature = _feature(words.hash)
                full = np.flatnonzero(np.diff(words.first))
                if not len(full):
                    continue
                row = np.repeat(np.arange(len(full)), np.diff(words.first)[full])
                value = weights[feature]
                value = value / np.sqrt(np.add.reduceat(value**2, words.first[full]))[row]
                product = np.add.reduceat(basis[feature] * value[:, None], words.first[full])
                np.add.at(total, feature, product[row] * value[:, None])
        some = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(some), pa.array(list(total[some]), pa.list_(pa.float32()))], ["feature", "part"])

    return run


def latent_space(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The main right singular vectors of the passages' TF-IDF matrix, a column each, by randomised range finding.

    Tasks multiply their own passages; sums for each feature come back, a
    matrix of fixed size however many passages there are.
    """
    size = DIRECTIONS + SPARE
    basis = np.random.default_rng(7).standard_normal((1 << FEATURE_BITS, size)).astype(np.float32)
    for _ in range(ROUNDS + 1):
        parts = passages.select("text").mapInArrow(_gram_times(weights, basis), "feature long, part array<float>")
        sums = parts.groupBy("feature").agg(F.array(*(F.sum(F.col("part")[i]).cast("float") for i in range(size))).alias("total")).toArrow()
        last, basis = basis, np.zeros_like(basis)
        if len(sums):
            basis[sums["feature"].to_numpy()] = sums["total"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        product, (basis, _) = basis, np.linalg.qr(basis)
    # The last product was with an orthonormal basis; its small matrix orders the directions.
    strength, turn = np.linalg.eigh(last.T @ product)
    keep = np.argsort(-strength)[:DIRECTIONS]
    return (last @ turn[:, keep[strength[keep] > 1e-4 * max(strength.max(), 1e-30)]]).astype(np.float32)


def _search(table: np.ndarray, items: list[tuple[int, np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leaks of the given items (id, word hashes, answer's word hashes) in each text."""
    wanted = np.stack([table[_feature(words)].sum(axis=0) for _, words, _ in items])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)
    sizes = np.array([len(words) for _, words, _ in items])
    widths = [(WINDOW, np.arange(len(items)))] + [(width, np.flatnonzero(sizes < below)) for width, below in NARROW.items()]
    # Only features that items have get a number and a row of the table; all others share row 0, which is empty.
    used = np.unique(np.concatenate([_feature(words) for _, words, _ in items]))
    number = np.zeros(1 << FEATURE_BITS, np.int32)
    number[used] = np.arange(1, len(used) + 1)
    vectors = np.concatenate([np.zeros((1, table.shape[1]), np.float32), table[used]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        has = np.zeros((len(used) + 1, len(items)), bool)
        for i, (_, words, _) in enumerate(items):
            has[number[_feature(words)], i] = True
        for batch in batches:
            out = []
            for words in reader.read(batch["text"]):
                if not len(words.hash):
                    continue
                features = number[_feature(words.hash)]
                near = [_near(vectors, features, words.first, width, wanted[some], some, has) for width, some in widths if len(some)]
                found = _runs(*(np.concatenate(parts) for parts in zip(*near)), sizes, words.first)
                for i in _dense(features, has, sizes, *found[1:4]):
                    out += _verify(words, items, *(x[i].item() for x in found), batch["doc_id"])
            columns = list(zip(*out)) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "first_word", "cosine", "shared", "has_answer"])

    return run


def _near(vectors: np.ndarray, features: np.ndarray, first: np.ndarray, width: int, wanted: np.ndarray, items: np.ndarray, has: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, item, first word and cosine of each window of ``width`` words that is near an item."""
    step = width // STEPS
    # Sums over step words, which never cross into the next text.
    steps = -(-np.diff(first) // step)
    row = np.repeat(np.arange(len(steps)), steps)
    number = np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps)
    start, left = first[row] + number * step, steps[row] - number
    # Steps without any word of these items add nothing, and most steps have none where the items are few.
    known = np.concatenate([[0], np.cumsum(has[:, items].any(axis=1)[features])])
    full = np.flatnonzero(known[np.minimum(start + step, first[row + 1])] > known[start])
    slot = np.zeros(len(row) + STEPS, np.int64)
    slot[full] = np.arange(1, len(full) + 1)
    total = np.zeros((len(full) + 1, vectors.shape[1]), np.float32)
    for k in range(step):
        at = start[full] + k
        total[1:] += vectors[np.where(at < first[row[full] + 1], features[np.minimum(at, len(features) - 1)], 0)]
    slots = np.stack([np.where(left > k, slot[k : len(row) + k], 0) for k in range(STEPS)])
    windows = np.flatnonzero(slots.any(axis=0))
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.float32),)]
    for a in range(0, len(windows), WINDOWS_AT_ONCE):
        some = windows[a : a + WINDOWS_AT_ONCE]
        sums = total[slots[0, some]]
        for k in range(1, STEPS):
            sums += total[slots[k, some]]
        size = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        near = sums @ wanted.T
        at, item = np.divmod(np.flatnonzero(near >= np.maximum(LEAST_COSINE * size, 1e-9)[:, None]), len(items))
        found.append((row[some[at]], items[item], start[some[at]], near[at, item] / size[at]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _runs(row: np.ndarray, item: np.ndarray, start: np.ndarray, cosine: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join windows near the same item: row, item, first word, end and best cosine of each run, with the item's length on both sides."""
    order = np.lexsort((start, item, row))
    row, item, start, cosine = (x[order] for x in (row, item, start, cosine))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(start) > 2 * WINDOW + sizes[item[1:]])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(row))[: len(begin)] - 1
    best = np.maximum.reduceat(cosine, begin) if len(begin) else cosine
    row, item = row[begin], item[begin]
    return row, item, np.maximum(first[row], start[begin] - sizes[item]), np.minimum(first[row + 1], start[last] + WINDOW + sizes[item]), best


def _dense(features: np.ndarray, has: np.ndarray, sizes: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[int]:
    """Runs with a stretch, half as long again as their item, that has enough of its words in any order."""
    ends, done = np.cumsum(end - start), 0
    while done < len(item):
        to = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + WORDS_AT_ONCE, "right")))
        length = (end - start)[done:to]
        before = np.cumsum(length) - length
        of = np.repeat(np.arange(done, to), length)
        at = np.arange(len(of)) + np.repeat(start[done:to] - before, length)
        count = np.concatenate([[0], np.cumsum(has[features[at], item[of]])])
        size = sizes[item[of]]
        stop = np.minimum(np.arange(len(of)) + size + size // 2, np.repeat(before + length, length))
        yield from np.unique(of[count[stop] - count[:-1] >= REWORDED * size]).tolist()
        done = to


def _verify(words: Words, items: list, row: int, which: int, a: int, b: int, cosine: float, doc_ids: pa.Array) -> list[tuple]:
    """The leak in words ``a`` to ``b``, if there is one."""
    item_id, wanted, answer = items[which]
    run = words.hash[a:b]
    size = len(wanted)
    # Words that the item lacks can't be in a common subsequence.
    known, sides = run.tolist(), []
    for own in (wanted.tolist(), answer.tolist()):
        some = set(own)
        sides.append((own, [i for i, x in enumerate(known) if x in some]))

    def common(side: int, start: int, end: int) -> int:
        own, places = sides[side]
        return common_length(own, [known[i] for i in places[bisect_left(places, start) : bisect_left(places, end)]])

    def judged(start: int, end: int) -> tuple[bool, float, bool]:
        """Whether a stretch is a leak, its share of the item's words, and whether it has the answer."""
        places = sides[0][1]
        if bisect_left(places, end) - bisect_left(places, start) < REWORDED * size:
            return False, 0.0, False
        shared = common(0, start, end) / size
        has_answer = shared >= REWORDED and bool(len(answer)) and common(1, start, end) == len(answer)
        return shared >= COPIED or has_answer, shared, has_answer

    # In a long run an item's words turn up in order by chance, so they have to stand within one and a half times its length.
    if judged(0, len(run))[0]:
        places = range(0, max(len(run) - size, 1), max(size // 4, 1))
        (leak, shared, has_answer), at = max((judged(s, s + size + size // 2), -s) for s in places)
        if leak:
            return [(doc_ids[words.row + row].as_py(), item_id, a - at - int(words.first[row]), cosine, shared, has_answer)]
    return []


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, copied or reworded.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; without one,
    an item's last words count as its answer. An item leaks where a stretch of a
    document, half as long again as the item, has 80 per cent of its words in
    order, or 50 per cent and the answer.

    Returns a row per leak: ``doc_id``, ``item_id``, ``first_word`` (where the
    stretch starts), ``cosine``, ``shared`` (the share of words) and
    ``has_answer``. Documents without a leak, null and empty texts, and items
    without a word have none. All documents are searched for all items, which
    are shipped in blocks.
    """
    weights = idf(docs)
    passages = benchmark.select("item_id", "text", F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string").alias("answer"))
    table = latent_space(passages, weights)
    table = table * weights[:, None]
    leaks, reader, block = None, WordReader(), []

    def search() -> DataFrame:
        found = docs.select("doc_id", "text").mapInArrow(_search(table, list(block)), "doc_id long, item_id long, first_word long, cosine double, shared double, has_answer boolean")
        return found if leaks is None else leaks.unionByName(found)

    for row in passages.toLocalIterator():
        text, answer = (next(reader.read(pa.array([row[c]], pa.string()))).hash for c in ("text", "answer"))
        if len(text):
            block.append((row["item_id"], text, answer if len(answer) else text[-ANSWER_WORDS:]))
        if len(block) == ITEMS_AT_ONCE:
            leaks, block = search(), []
    if block or leaks is None:
        leaks = search() if block else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word long, cosine double, shared double, has_answer boolean")
    return leaks
