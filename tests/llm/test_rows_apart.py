"""Results for a text don't depend on the texts beside it. All texts are made up."""

import random

from aerolens.llm import language, quality
from aerolens.llm.decontaminate import find_leaks


def test_scores_stay_the_same_after_repartitioning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "substring(text, 1, 40) as text", "lang")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    speaks, judges = language.train(docs), quality.train(docs, labels)
    for job in (lambda d: language.identify(d, speaks), lambda d: quality.judge(d, judges)):
        assert sorted(map(tuple, job(docs).collect())) == sorted(map(tuple, job(docs.repartition(7)).collect()))


def test_languages_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(none)
    assert language.identify(none, model).collect() == []
    assert [tuple(r) for r in language.identify(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).collect()] == [(1, "und", 0.0, False)]


def test_words_scattered_over_a_long_text_are_no_leak(spark):
    rng = random.Random(3)
    # All the item's words, but never most of them in a row.
    phrases = ["the people of france like the city", "what people like most of all there", "is the city like the people in it", "they like the capital a lot more"]
    long = " ".join(rng.choice(phrases) for _ in range(200))
    item = "what is the capital city of france"
    docs = spark.createDataFrame([(1, long), (2, f"{long} {item} {long}"), (3, item)], "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in leaks} == {2, 3}
