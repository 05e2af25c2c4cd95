"""Ranks all documents of a corpus for each of a set of query texts by how well their words match.

A document's score for a query adds up, over the query's different terms, how
rare the term is in the corpus times how prominent it is in the document. All
of these factors are whole numbers, so scores are exact and ties are real.

The queries' terms form a compact vocabulary, and each document is first
reduced to its counts of those terms. Scores are then products of dense
matrices: a tile of queries by their terms, times a tile of documents by the
same terms. The products are taken in float64, which adds whole numbers
exactly below 2**53; the number of terms in a product is bounded accordingly.
Each task keeps the best documents of every query, and Spark ranks what the
tasks have kept.

Queries go through the corpus in blocks of bounded size, and each block's
ranking is written before the next begins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsift.session import materialize

TOP = 50
#: Characters of query text that one pass over the corpus answers.
BLOCK_CHARS = 1 << 20
QUERY_TILE = 64
DOCUMENT_TILE = 1024
#: Terms in one product at most; fewer if their sum could reach 2**53.
TERM_TILE = 4096
#: The largest prominence of a term in a document.
MAX_IMPACT = 1_000_000
#: Bytes of a text that are split into terms at a time.
PIECE_BYTES = 1 << 20

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
COUNTS = "struct<n: long, terms: array<int>, counts: array<long>>"


def split_terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, a piece at a time: runs of letters, digits and characters outside ASCII, A-Z in lower case."""
    start = 0
    while text and start < len(text):
        gap = _GAP.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text[start:end].lower())
        start = end


@dataclass
class Queries:
    """A block of queries: their names, and the places of their terms in the block's vocabulary."""

    names: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def read_queries(queries: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of about ``BLOCK_CHARS``; the texts of one name, which may be NULL, make one query."""
    block, held = Queries([], [], {}), 0
    rows = queries.select(F.col(item), F.col(text).cast("string")).orderBy(item)
    known: set[int] = set()
    last = object()
    for name, words in rows.toLocalIterator():
        if name != last or not block.names:
            if block.names:
                block.terms.append(np.array(sorted(known), dtype=np.int64))
            if held >= BLOCK_CHARS:
                yield block
                block, held = Queries([], [], {}), 0
            block.names.append(name)
            last, known = name, set()
        held += len(words or "")
        for terms in split_terms((words or "").encode()):
            known.update(block.vocabulary.setdefault(term, len(block.vocabulary)) for term in terms)
    if block.names:
        block.terms.append(np.array(sorted(known), dtype=np.int64))
        yield block


def count_terms(documents: DataFrame, doc: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc, n, terms, counts) of each document with a term: all its terms, and how often it holds those of the vocabulary."""

    def count(texts: pa.Array) -> pa.Array:
        totals, offsets, terms, counts = [], [0], [], []
        for text in texts.cast(pa.large_binary()):
            found, n = Counter(), 0
            for piece in split_terms(text.as_py()):
                n += len(piece)
                found.update(map(vocabulary.get, piece))
            found.pop(None, None)
            totals.append(n)
            terms.extend(found.keys())
            counts.extend(found.values())
            offsets.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
                 for values, kind in ((terms, pa.int32()), (counts, pa.int64()))]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), *lists], ["n", "terms", "counts"])

    counted = documents.select(F.col(doc).alias("doc"), F.arrow_udf(count, COUNTS)(F.col(text).cast("string")).alias("found"))
    return counted.select("doc", "found.*").where("n > 0")


def _tiles(terms: list[np.ndarray], weights: np.ndarray) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Tiles of queries: the first query's number, then the places of some terms and the queries' weights for these."""
    width = min(TERM_TILE, (2**53 - 1) // (MAX_IMPACT * max(1, int(weights.max(initial=0)))))
    for first in range(0, len(terms), QUERY_TILE):
        own = terms[first:first + QUERY_TILE]
        together = np.unique(np.concatenate(own))
        parts = []
        for start in range(0, max(1, len(together)), width):
            columns = together[start:start + width]
            place = np.full(len(weights), -1)
            place[columns] = np.arange(len(columns))
            matrix = np.zeros((len(own), len(columns)))
            for row, held in enumerate(own):
                at = place[held]
                matrix[row, at[at >= 0]] = weights[held[at >= 0]]
            parts.append((place, matrix))
        yield first, parts


def _score_documents(terms: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, top: int
                     ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = list(_tiles(terms, weights))
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), None)] * len(terms)
        for batch in batches:
            kind = batch["doc"].type
            for start in range(0, len(batch), DOCUMENT_TILE):
                tile = batch.slice(start, DOCUMENT_TILE)
                lengths = tile["terms"].value_lengths().to_numpy()
                row = np.repeat(np.arange(len(tile)), lengths)
                term, counts = tile["terms"].flatten().to_numpy(), tile["counts"].flatten().to_numpy()
                size = 50 + 50 * tile["n"].to_numpy() * n_documents // n_terms
                impact = 1_000_000_000 * counts // (1000 * counts + 20 * size[row])
                documents = tile["doc"].to_numpy(zero_copy_only=False)
                for first, parts in tiles:
                    scores = 0
                    for place, matrix in parts:
                        column = place[term]
                        dense = np.zeros((len(tile), matrix.shape[1]))
                        dense[row[column >= 0], column[column >= 0]] = impact[column >= 0]
                        scores = scores + (matrix @ dense.T).astype(np.int64)
                    for query, found in enumerate(scores, start=first):
                        best[query] = _keep_best(*best[query], found, documents, top)
        for query, (scores, documents) in enumerate(best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), query, np.int32)), pa.array(documents, kind), pa.array(scores)],
                    ["query", "doc", "score"])

    return score


def _keep_best(scores: np.ndarray, documents: np.ndarray | None, more: np.ndarray, names: np.ndarray, top: int
               ) -> tuple[np.ndarray, np.ndarray | None]:
    """The ``top`` best of those held so far and of a tile's; of equal scores, those with the smaller name."""
    at = np.flatnonzero(more >= (scores[-1] if len(scores) == top else 1))
    if not len(at):
        return scores, documents
    scores = np.concatenate([scores, more[at]])
    documents = names[at] if documents is None else np.concatenate([documents, names[at]])
    by_name = np.argsort(documents, kind="stable")
    by = by_name[np.argsort(-scores[by_name], kind="stable")][:top]
    return scores[by], documents[by]


def rank_documents(documents: DataFrame, queries: DataFrame, doc: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """(item, rank, doc, score): the ``top`` documents with a score above 0 for each query, best first.

    With N documents that hold a term, L terms in all of them, n in one, df
    documents with a term and tf of its occurrences in the document:

    * a term weighs floor(1000 * ln((2 N + 2) / (2 df + 1)));
    * its prominence is 10**9 tf div (1000 tf + 20 m), where m = 50 + 50 n N div L.

    Ranks start at 1, and equal scores are ranked by the document's identifier.
    NULL and empty texts hold no terms. Query rows with the same identifier, or
    with none, make one query with the terms of all. Documents without an
    identifier count in the statistics but are not ranked; documents that share
    one are ranked each by itself. Without documents or queries there are no rows.
    """
    kind = queries.schema[item].dataType
    fields = T.StructType([T.StructField(item, kind), T.StructField("rank", T.IntegerType()),
                           T.StructField(doc, documents.schema[doc].dataType), T.StructField("score", T.LongType())])
    spark, rankings = documents.sparkSession, []
    for block in read_queries(queries, item, item_text):
        counted = materialize(count_terms(documents, doc, text, block.vocabulary), "term-counts")
        n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_documents:
            break
        weights = np.full(len(block.vocabulary), math.floor(1000 * math.log(2 * n_documents + 2)), dtype=np.int64)
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
        for term, df in holding.collect():  # a row for each term of the block at most
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
        scored = counted.where("doc is not null").mapInArrow(
            _score_documents(block.terms, weights, n_documents, n_terms, top),
            T.StructType([T.StructField("query", T.IntegerType()), T.StructField("doc", fields[doc].dataType),
                          T.StructField("score", T.LongType())]))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
        names = spark.createDataFrame(list(enumerate(block.names)), T.StructType(
            [T.StructField("query", T.IntegerType()), T.StructField("name", kind)]))
        ranked = scored.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query")
        rankings.append(materialize(
            ranked.select(F.col("name").alias(item), "rank", F.col("doc").alias(doc), "score"), "ranking"))
    return reduce(DataFrame.unionAll, rankings) if rankings else spark.createDataFrame([], fields)
