"""From raw documents to token ids: quality rules, line dedup, near duplicates, benchmark decontamination, encoding.

Each stage gets the documents that the one before kept, as a written table.
The first one numbers the rows, since documents may lack an identifier or share
one; the others tell them apart by that row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm import byte_bpe, decontamination, line_frequency, quality, shingle_join
from tabsift.llm.selection import number_rows, rows_with_ids, send_few_texts_at_a_time
from tabsift.session import materialize
from tabsift.sources.tables import read_table


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows_with_ids(documents, materialize(rejected.select("row_id"), "rejected"), "row_id", "left_anti")


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Number the documents and drop those that the quality rules reject."""
    send_few_texts_at_a_time(spark)
    numbered = number_rows(documents, "doc_id", "numbered-documents")
    return _without(numbered, quality.judge_documents(numbered, "row_id").where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take boilerplate lines out of the texts."""
    cleaned = line_frequency.drop_boilerplate(documents).drop("n_dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first row, by identifier, of each group of near duplicates."""
    return _without(documents, shingle_join.similar_groups(documents, "row_id").where("row_id != component_id"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark's items."""
    found = decontamination.find_items(documents, read_table(spark, folder, "benchmark"), "row_id")
    return _without(documents, found.where("contaminated"))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    tokens = byte_bpe.with_token_ids(documents.select("doc_id", "source", "text"), byte_bpe.read_ranks())
    return tokens.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), name)
    return documents
