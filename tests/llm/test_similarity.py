"""Near copies and repeated lines against plain comparisons of all pairs."""

import random
import re
from itertools import combinations

import pytest

from aerolens.llm import ngram_join
from aerolens.llm.components import components
from aerolens.llm.edits import common_length, edit_similarity
from aerolens.llm.line_dedup import drop_repeated_lines
from aerolens.llm.ngram_join import shared, similar_documents

SCHEMA = "doc_id long, text string, key string, gram long"


def made_up_texts():
    """Invented texts: copies, edited copies, a passage that many share, odd rows."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", " ".join(base), " ".join(base).upper(), "word " * 500]
    for edits in (1, 2, 3, 4, 6, 9, 12) * 4:
        words = base.copy()
        for at in chance.sample(range(len(words)), edits):
            words[at] = word()
        texts.append(" ".join(words))
    texts += [f"{passage} {' '.join(word() for _ in range(n))}" for n in (1, 2, 3, 5, 8, 40, 60, 60)]
    return texts


def by_brute_force(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert found == by_brute_force(texts, width, percent)


def test_odd_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", "x", 1), (7, "a b c d e f", "x", 1), (7, "a b c d e f", "x", 1), (9, None, None, None)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 2, 7), (7, 2, 7), (7, 2, 7), (9, 0, 9)]


def test_texts_are_compared_without_storing_their_ngrams(spark, monkeypatch):
    """Invented near copies: what is stored to compare them is smaller than 64-bit numbers for their n-grams."""
    stored, sizes = ngram_join.stored, []

    def measured(df, name):
        table = stored(df, name)
        if name == "rows":
            sizes.append(sum(len(row[1]) for row in table.collect()))
        return table

    monkeypatch.setattr(ngram_join, "stored", measured)
    chance, rows = random.Random(7), []
    for i in range(0, 60, 2):
        words = ["".join(chance.choice("abcdefgh") for _ in range(4)) for _ in range(1_000)]
        rows += [(i, " ".join(words), "x", 1), (i + 1, " ".join([*words, "end"]), "x", 1)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)
    assert 0 < sum(sizes) < 8 * 60 * 996 * 0.8


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_overlap_gives_up_below_the_bound():
    import numpy as np

    a, b = np.arange(0, 4_000, 2, dtype=np.uint64), np.arange(0, 4_000, 3, dtype=np.uint64)
    assert shared(a, b, 600) == len(set(a.tolist()) & set(b.tolist()))
    assert shared(a, b, 1_000) == -1


def test_common_subsequence():
    assert common_length("abcbdab", "bdcaba") == 4
    assert common_length("", "abc") == 0
    assert edit_similarity([], []) == 1.0


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten " * 12
    near = line.replace("five", "fife", 1)
    rows = [
        (1, f"{line}\nshort line\nonly here are these five words", "k", 1),
        (2, f"{line.upper()}\nshort line\nand these are somewhere else entirely", "k", 2),
        (3, near, None, 3),
        (4, None, None, None),
        (5, "", "k", 5),
        (6, "again and again and again\nagain and again and again\n", "k", 6),
    ]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == "and these are somewhere else entirely"
    assert found[3].text == "" and found[3].lines_dropped == 1
    assert found[4].text is None and found[5].text == "" and found[5].key == "k" and found[5].gram == 5
    assert found[6].text == "again and again and again\n"
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nearly_equal_lines_of_each_length_are_found(spark):
    """Invented pairs of lines, as far apart as counts as nearly equal."""
    chance, sizes, pairs, rows = random.Random(5), [5, 7, 9, 10, 15, 20, 40, 80, 160], 200, []

    def word():
        return "".join(chance.choice("abcdefgh") for _ in range(5))

    for size in sizes:
        for _ in range(pairs):
            one = [word() for _ in range(size)]
            two = one.copy()
            for at in chance.sample(range(size), size // 10):
                two[at] = word()
            if size < 10:
                two.insert(chance.randrange(size + 1), word())
            assert edit_similarity(one, two) >= 0.9
            rows += [(len(rows) + i, " ".join(line), "k", size) for i, line in enumerate((one, two))]
    dropped = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).where("lines_dropped = 1").collect()
    assert all(r.doc_id % 2 for r in dropped)
    found = {size: sum(r.gram == size for r in dropped) for size in sizes}
    assert min(found.values()) >= 0.97 * pairs, found
