"""From raw documents to token ids of a clean training corpus.

Run on a cluster, with the text tables in a folder all executors can read:

    from corpus_pipeline import run
    run(spark, "s3a://corpus/tables").write.parquet("s3a://corpus/tokens")

Each stage takes what the one before kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import quality
from aerolens.llm.byte_bpe import encode_documents
from aerolens.llm.decontaminate import find_leaks
from aerolens.llm.line_dedup import drop_repeated_lines
from aerolens.llm.ngram_join import similar_documents
from aerolens.llm.queries import vocabulary
from aerolens.llm.stored import stored
from aerolens.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the quality classifier."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one occurrence of repeated lines, and documents of which nothing is left."""
    shorter = drop_repeated_lines(docs).where("lines_dropped = 0 or trim(text) <> ''").drop("lines_dropped")
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its five-word runs."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or reworded."""
    leaks = stored(find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_lines),
    ("n-gram near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
