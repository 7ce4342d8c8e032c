"""Jobs over the text tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table
from . import language, quality
from .byte_bpe import encode_documents
from .decontaminate import find_leaks
from .lexical_search import rank_documents
from .licences import scan_licences
from .line_dedup import drop_repeated_lines
from .ngram_join import similar_documents
from .secrets import find_secrets
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .warc import assemble, read_records, write_captures


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_by_ngram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies: three-word runs, Jaccard similarity of 90 per cent or more."""
    return similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens, and how many are left once personal data is masked."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both to compare runs by."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items found in documents, copied or reworded."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as searchable token files and list from them where each document's ids are."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with one occurrence of each line that repeats."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model of the three quarters of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~language.held_out()))
    return language.identify(docs, model).withColumn("held_out", language.held_out()).select("doc_id", "held_out", "lang_pred", "score", "sure")


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC capture and list the captures found in the archive."""
    path = work_dir(spark, "archive")
    write_captures(read_table(spark, folder, "pages"), path)
    found = assemble(read_records(spark, path))
    page = F.col("metadata.fields")["page-id"].cast("long")
    listed = found.select(page.alias("page_id"), F.col("capture.http_length").alias("payload_bytes"), F.col("capture.payload_digest").alias("payload_digest"), F.col("capture.record_type").alias("record_type"), F.col("capture.record_id").alias("id"), F.col("capture.refers_to").alias("to"))
    named = listed.where("record_type = 'response'").select(F.col("id").alias("to"), F.col("page_id").alias("refers_to"))
    return listed.join(named, "to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base rules and a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, folder, "labels")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """List the licences that each document states."""
    return scan_licences(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, with counts and a digest of the three basic kinds to compare runs by."""
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(listed(of(*basic)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item's words best, to review what the corpus says on it."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)
