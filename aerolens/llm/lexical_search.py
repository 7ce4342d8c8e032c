"""Ranking documents for text queries over a grid of terms and documents.

Documents are split into blocks. In each block, the grid of terms (rows) and
documents (columns) is a quadtree whose cells keep the largest impact inside
them. A query follows the rows of its terms down the tree together, always into
the range of documents that can still score highest, and stops when no range
can reach its best documents so far. Only those leave the block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored import stored

BLOCK_DOCUMENTS = 16_384
BLOCK_ITEMS = 4_096

# Digits, letters, and every character beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_ROWS_AT_ONCE = 1 << 19
# Ranges of documents that a search splits at once.
_BEST = 256
# Place of child 0-3 among the children that a cell has, -1 without that child.
_PLACE = np.array([[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, terms, times, total = [], [], [], []

        def rows() -> pa.RecordBatch:
            each = np.array([len(t) for t in times], np.int64)
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.array(owner, np.int64), each))),
                 pa.array([t for ts in terms for t in ts], pa.binary()).cast(pa.string()),
                 pa.array([n for ns in times for n in ns], pa.int64()), pa.array(np.repeat(np.array(total, np.int64), each))],
                ["id", "term", "tf", "n"])

        size = 0
        for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            found = Counter(_TERM.findall(text.lower())) if text else None  # bytes have only A-Z in lower case
            if not found:
                continue
            n = found.total()
            found[b""] = n
            owner.append(i), terms.append(found.keys()), times.append(found.values()), total.append(n)
            size += len(found)
            if size > _ROWS_AT_ONCE:
                yield rows()
                owner, terms, times, total, size = [], [], [], [], 0
        if size:
            yield rows()


def count_terms(texts: DataFrame, key: str) -> DataFrame:
    """Rows (id, term, tf, n): each text's terms, how often each occurs, and the text's length in terms.

    A further row with the empty term stands for the text as a whole. Texts without terms have no rows.
    """
    kind = texts.schema[key].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()), T.StructField("n", T.LongType())])
    return texts.select(key, "text").mapInArrow(_count_terms, schema)


@dataclass
class Treap:
    """A quadtree over a sparse grid, with the largest value of each cell.

    Only cells that hold something are stored, level by level: which of their
    four children exist, where these begin, and the largest value. Cell 0 is
    empty, and cell 1 is the whole grid.
    """

    levels: int
    children: np.ndarray
    first: np.ndarray
    peak: np.ndarray

    @classmethod
    def build(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Treap:
        levels = max(1, int(max(row.max(), column.max())).bit_length())
        code = np.zeros(len(row), np.int64)
        for bit in range(levels):
            code |= (column >> bit & 1) << 2 * bit | (row >> bit & 1) << 2 * bit + 1
        order = np.argsort(code, kind="stable")
        code, value = code[order], value[order]
        cells = []
        below = np.zeros(len(code), np.int64)  # no children
        for level in range(levels + 1):
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            children = np.bitwise_or.reduceat(below, start)
            value = np.maximum.reduceat(value, start)
            cells.append((children, value, start if level else np.zeros(len(start), np.int64)))
            code = code[start]
            below = 1 << (code & 3)
            code = code >> 2
        sizes = [len(children) for children, _, _ in reversed(cells)]
        begins = np.cumsum([1, *sizes])
        first = [start + begins[i + 1] for i, (_, _, start) in enumerate(reversed(cells))]
        nothing = np.zeros(1, np.int64)
        return cls(levels, np.concatenate([nothing, *(c for c, _, _ in reversed(cells))]), np.concatenate([nothing, *first]),
                   np.concatenate([nothing, *(v for _, v, _ in reversed(cells))]))

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` largest weighted sums over ``rows`` above 0, and the sums; the first columns of equal ones."""
        cell = np.ones((1, len(rows)), np.int64)
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.peak[cell] @ weights
        found, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            if len(bound) > _BEST:
                order = np.argpartition(-bound, _BEST)
                now, later = order[:_BEST], order[_BEST:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            down = rows[None, :] >> (self.levels - 1 - level[now])[:, None] & 1
            parts = [(cell[later], level[later], column[later], bound[later])]
            for right in (0, 1):
                place = _PLACE[self.children[cell[now]], 2 * down + right]
                child = np.where(place < 0, 0, self.first[cell[now]] + place)
                most = self.peak[child] @ weights
                some = most > 0
                parts.append((child[some], level[now][some] + 1, column[now][some] * 2 + right, most[some]))
            cell, level, column, bound = (np.concatenate(x) for x in zip(*parts))
            single = level == self.levels
            if single.any():
                found, score = np.r_[found, column[single]], np.r_[score, bound[single]]
                order = np.lexsort((found, -score))[:k]
                found, score = found[order], score[order]
            stay = ~single
            if len(found) == k:
                stay &= (bound > score[-1]) | (bound == score[-1]) & (column << self.levels - level < found[-1])
            cell, level, column, bound = cell[stay], level[stay], column[stay], bound[stay]
        return found, score


def _search_block(k: int, schema: pa.Schema):
    def search(postings: pa.Table, requests: pa.Table) -> pa.Table:
        out = []
        if len(postings) and len(requests):
            terms = pc.unique(postings["term"])
            documents = pc.unique(postings["doc_id"])
            documents = documents.take(pc.sort_indices(documents))
            treap = Treap.build(pc.index_in(postings["term"], terms).to_numpy().astype(np.int64),
                                pc.index_in(postings["doc_id"], documents).to_numpy().astype(np.int64), postings["impact"].to_numpy())
            items = pc.unique(requests["item_id"])
            item = pc.index_in(requests["item_id"], items).to_numpy()
            order = np.argsort(item, kind="stable")
            rows = pc.index_in(requests["term"], terms).to_numpy().astype(np.int64)[order]
            weights = requests["weight"].to_numpy()[order]
            ends = np.searchsorted(item[order], np.arange(len(items) + 1))
            for i in range(len(items)):
                found, score = treap.best(rows[ends[i] : ends[i + 1]], weights[ends[i] : ends[i + 1]], k)
                owner = items.take(pa.array(np.full(len(found), i)))
                out.append(pa.Table.from_arrays([owner, documents.take(pa.array(found)), pa.array(score)], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    return search


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for the terms of each item: (item_id, rank, doc_id, score).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case, in whole texts. A rare term weighs more, a further occurrence
    adds less, and long documents need more occurrences. All is counted in
    integers, so results don't depend on how the work is split. Only scores above 0 count;
    equal ones are in the order of doc_id.

    Null and empty texts have no terms: such documents are never found, and such
    items find nothing, as does an empty table. Rows with the same item_id are
    one item with the terms of all. Of rows with the same doc_id, each term's best
    one counts; a document without doc_id counts in the statistics only. Other
    columns are ignored.
    """
    asked = stored(count_terms(items, "item_id").select(F.col("id").alias("item_id"), "term").distinct(), "item-terms")
    # The empty term stands for whole documents, whether an item has terms or not.
    wanted = asked.select("term").unionByName(asked.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    postings = stored(count_terms(documents, "doc_id").join(wanted, "term", "left_semi"), "postings")
    total, length = postings.where("term = ''").agg(F.count("*"), F.sum("n")).first()
    postings = postings.where("term <> ''")
    frequency = postings.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln((2 * F.lit(total) + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = asked.join(frequency, "term").select("item_id", "term", weight.alias("weight"))

    # The damping grows from half to the whole with a document's length, measured by the mean.
    impact = F.expr(f"(1000000000 * tf) div (1000 * tf + 20 * (50 + (50 * n * {total}L) div {length or 1}L))")
    blocks = -(-total // BLOCK_DOCUMENTS) or 1
    postings = postings.where("id is not null").select(_part("id", blocks).alias("block"), "term", F.col("id").alias("doc_id"), impact.alias("impact"))
    # Each block gets the items that ask for its terms, in parts if there are many.
    parts = -(-asked.select("item_id").distinct().count() // BLOCK_ITEMS) or 1
    requests = postings.select("block", "term").distinct().join(asked, "term").select(
        F.col("block").alias("at"), _part("item_id", parts).alias("of"), "item_id", F.col("term").alias("term"), "weight")
    postings = postings.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    result = T.StructType([T.StructField("item_id", asked.schema["item_id"].dataType), T.StructField("doc_id", postings.schema["doc_id"].dataType), T.StructField("score", T.LongType())])
    found = postings.groupBy("block", "part").cogroup(requests.groupBy("at", "of")).applyInArrow(_search_block(k, _arrow(result)), result)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string()}
    return pa.schema([(f.name, kinds[f.dataType.typeName()]) for f in schema.fields])
