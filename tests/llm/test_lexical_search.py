"""Lexical search against scores of all documents."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from aerolens.llm import lexical_search, queries
from aerolens.llm.lexical_search import Treap, rank_documents

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))


def by_all_scores(docs, items, k=50):
    found = [(i, c) for i, c in ((i, terms(t)) for i, t in docs) if c]
    total, length = len(found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in found:
            m = 50 + 50 * counts.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def ranked(spark, docs, items, k=50):
    rows = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_random_texts_with_ties(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "日本", "THE", "the"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(45)], k=rng.randrange(1, 60))) for _ in range(120)]
    docs = [(1000 - i, rng.choice(texts)) for i in range(600)] + [(2000, None), (2001, ""), (2002, " .,-"), (2003, "W1 " * 20000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(30)] + [(50, None), (51, ""), (52, "unheard")]
    want = by_all_scores(docs, items, 20)
    assert ranked(spark, docs, items, 20) == want
    # Many small blocks, and items in several parts.
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    assert ranked(spark, docs, items, 20) == want


def test_treap_equals_plain_sums():
    rng = np.random.default_rng(1)
    for columns in (1, 2, 700):
        grid = rng.integers(0, 50, (9, columns)) * (rng.random((9, columns)) < 0.4)
        row, column = np.nonzero(grid)
        if not len(row):
            continue
        treap = Treap.build(row, column, grid[row, column])
        rows, weights = np.array([1, 4, 8]), np.array([3, 0, 7])
        sums = weights @ grid[rows]
        found, score = treap.best(rows, weights, 10)
        want = sorted((-s, c) for c, s in enumerate(sums) if s > 0)[:10]
        assert list(zip(-score, found)) == want


def test_odd_tables(spark):
    docs, items = [(1, "one two"), (2, "two")], [(1, "two")]
    assert ranked(spark, [], items) == ranked(spark, docs, []) == ranked(spark, [], []) == set()
    # Repeated rows are ranked once, items with one id search for the words of all, and no row is found without doc_id.
    got = ranked(spark, [*docs, docs[0], (None, "one two"), (3, "three"), (4, "four")], [(1, "one"), (1, "three"), (1, "one"), (None, "four")])
    assert {(i, doc) for i, _, doc, _ in got} == {(1, 1), (1, 3), (None, 4)}
    clash = spark.createDataFrame([(1, "one two", 5, "x", 2.0), (2, "", 5, "x", 2.0), (3, "", 5, "x", 2.0), (4, "six", 5, "x", 2.0)], DOCS + ", item_id int, term string, score double")
    assert [r["doc_id"] for r in rank_documents(clash, clash.select("item_id", "text", "term")).where("doc_id = 1").collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    if len({i for i, _ in items}) == len(items):
        assert {tuple(r) for r in queries.benchmark_rankings(spark, folder).collect()} == by_all_scores(docs, items)
