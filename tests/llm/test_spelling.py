"""Spelling variants against a comparison of all pairs of words."""

import os
import re
from collections import Counter
from itertools import combinations

import pytest

from aerolens.llm.spelling import spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def by_all_pairs(words, least=7, times=10):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= least and c >= 2}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best is not None and n[best] >= times * n[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def variants(spark, words, **options):
    rows = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), **options).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_edits_at_every_place_of_short_and_long_words(spark):
    words = []
    for word in ("aabbccdd", "letters", "x" * 12, "abcdefghijklmnopqrstuvwxyzàéîõü" * 2):
        words += [word] * 40
        for i in range(len(word)):
            words += [word[:i] + word[i + 1 :], word[:i] + "q" + word[i + 1 :], word[:i] + "š" + word[i:]] * 2
    words += [None, None, "", "seldom-seen"]
    assert variants(spark, words) == by_all_pairs(words)


def test_letters_of_all_planes_are_told_apart(spark):
    # The added letters equal 'a' in their last eight or sixteen bits.
    words = [w for x in "a\u0161\U00010061" for y in "a\u0161\U00010061" for w in [f"bcd{x}ef{y}"] * 2]
    assert variants(spark, words) == by_all_pairs(words)


def test_chains_of_forms_and_ties(spark):
    words = ["receive"] * 2 + ["recieve"] * 2 + ["receiver"] * 20 + ["receivers"] * 400
    words += ["colour-b"] * 30 + ["colour-a"] * 30 + ["colour-c"] * 3
    got = variants(spark, words)
    assert got == by_all_pairs(words)
    assert ("receive", "receiver", "receivers", 2, 1, 20) in got
    assert ("colour-c", "colour-a", "colour-a", 3, 2, 30) in got


def test_very_long_words(spark):
    long = "ab" * 60_000
    words = [long, long, long + "x", long + "x", "y" + long[1:], "y" + long[1:]]
    assert {(len(r[0]), r[4]) for r in variants(spark, words)} == {(120_000, 2), (120_000, 1), (120_001, 1)}


def test_empty_table_and_other_columns(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n int")).collect() == []
    one = spark.createDataFrame([("letters", 5, "x")] * 2, "word string, n int, node string")
    assert [tuple(r) for r in spelling_variants(one).collect()] == [("letters", None, "letters", 2, 0, None)]


def test_words_are_whole_runs_with_only_ascii_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "Éclair-DÉJÀ x2Yz"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "Éclair"), (1, "dÉjÀ"), (1, "x"), (1, "yz")]


@pytest.mark.parametrize("folder", ["odd"])
def test_words_of_a_corpus(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [w.translate(lower) for r in docs.select("text").collect() for w in re.findall("[A-Za-zÀ-ÿ]{7,}", r["text"] or "")]
    got = spelling_variants(words_of(docs, least=7)).collect()
    assert {tuple(r) for r in got} == by_all_pairs(words)
