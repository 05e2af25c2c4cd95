"""Ready-made runs of the operators over a folder that holds the tables documents, pages, benchmark and conversations.

Each function takes ``(spark, folder)`` and works on whole tables with the
operators' own settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm import (
    byte_bpe, decontamination, divergence, languages, line_frequency, quality, repeats, search, sharding, shingle_join, url_filter)
from tabsift.sources.tables import read_table

#: Shards that documents are placed on for training readers.
SHARDS = [f"shard-{i:03d}" for i in range(256)]

#: Sites and sections that pages may or may not come from; other pages are allowed.
URL_ENTRIES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted to labelled documents outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.fit_languages(documents.where(~held_out))
    return languages.predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "outlier")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.with_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, which changes for few documents when shards come or go."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return sharding.place_on_shards(documents, ["doc_id"], SHARDS)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a large share of its source's documents hold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_frequency.drop_boilerplate(documents)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, where documents link that share three quarters of their five-word runs."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document because an earlier place has the same 100 bytes, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is part of benchmark items, and of which."""
    return decontamination.find_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("items")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by the longest entry that fits its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_ENTRIES).drop("url")


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording is from that of the others in its language, and the words that set it apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
