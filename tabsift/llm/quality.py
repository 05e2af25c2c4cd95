"""Quality rules for documents: measures of each text, and how much of it is made of lines its host repeats.

A document fails if it is short, if it repeats itself, or if little of it is
left once the lines that very many of its host's documents share are set
aside. The first document that holds such a line keeps it, so no content is
lost with all its holders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.llm import fingerprints as fp
from tabsift.llm.line_frequency import line_key, page_shares, text_lines
from tabsift.session import materialize

MIN_WORDS = 50
#: Percent of the words that may stand in repeated runs of three words.
MAX_REPEATED_PERCENT = 50
#: A line is over the limit where more than this share of the host's different documents hold it ...
MAX_DOCUMENT_SHARE = 0.05
#: ... and more than so many of them.
MAX_DOCUMENTS = 50
#: A document is depleted if lines over the limit make up more than this share of its characters.
MAX_REPEATED_LINES_SHARE = 0.8

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    totals = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=totals[1:])
    return np.diff(totals[bounds])


def _repeated(prints: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint: does its row hold it more than once, and is this one not the first."""
    keys = fp.mix(prints + rows.astype(np.uint64) * fp._GOLDEN)
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return counts[inverse] > 1, later


def measure_chunk(chunk: fp.Chunk) -> list[np.ndarray]:
    """The ``MEASURES`` of each text of a chunk."""
    found = fp.words(chunk, fp.NOT_SPACE, lower=False)
    first_bytes = (chunk.data & 0xC0) != 0x80
    runs, first = found.runs(3)
    repeated, _ = _repeated(runs, np.searchsorted(found.bounds[1:], first, side="right"))
    in_repeat = np.zeros(len(found.prints), dtype=bool)
    for k in range(3):
        in_repeat[first[repeated] + k] = True

    feeds = np.flatnonzero(chunk.data == 10)
    starts = np.sort(np.concatenate([chunk.bounds[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, chunk.bounds[1:]]))
    worded = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(chunk.bounds[1:], starts, side="right")
    _, later = _repeated(fp.span_fingerprints(fp.prefix_sums(chunk.data), starts, ends), rows)
    return [
        np.diff(found.bounds),
        _sums(first_bytes & fp.NOT_SPACE[chunk.data], chunk.bounds),
        _sums(SYMBOLS[chunk.data], chunk.bounds),
        np.bincount(rows[later], minlength=len(chunk.bounds) - 1),
        _sums(in_repeat, found.bounds),
    ]


def text_measures(texts: pa.Array) -> pa.Array:
    parts = [measure_chunk(chunk) for chunk in fp.chunks(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, dtype=np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


def judge_documents(documents: DataFrame, doc: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row for each row of ``documents``: its identifier, the measures, ``base_failed`` and ``kept``.

    n_words counts runs of characters other than ASCII white space, word_chars
    the code points in them, n_symbols the characters ``#*$%&|<>``, n_dup_lines
    the lines with a word that equal an earlier line, and n_repeat_words the
    words in runs of three that the text holds more than once. NULL and empty
    texts have no words and fail. Documents without a host share one.
    """
    measures = "struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">"
    lines = F.transform(text_lines(F.col(text)), lambda line: F.struct(
        line_key(line).alias("key"), F.length(line).alias("chars")))
    judged = materialize(documents.select(
        F.col(doc).alias("page"), F.col(host).alias("site"), F.xxhash64(text).alias("content"),
        F.arrow_udf(text_measures, measures)(F.col(text)).alias("measures"),
        F.filter(lines, lambda line: line["key"].isNotNull()).alias("lines"),
    ), "document-measures")
    frequent = page_shares(judged.select("page", "site", "content", F.col("lines.key").alias("lines"))).where(
        (F.col("n_pages") > MAX_DOCUMENTS) & (F.col("n_pages") > F.col("site_pages") * F.lit(MAX_DOCUMENT_SHARE)))
    limits = frequent.groupBy(F.col("site").alias("limit_site")).agg(
        F.map_from_entries(F.collect_list(F.struct("line", "first_page"))).alias("first_holders"))
    held = judged.join(limits, F.col("site").eqNullSafe(F.col("limit_site")), "left")

    def chars(lines):
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])

    over = F.filter("lines", lambda line: F.coalesce(
        F.element_at("first_holders", line["key"]) != F.col("page"), F.lit(False)))
    depleted = F.when(F.col("first_holders").isNull(), F.lit(False)).otherwise(
        chars(over) > chars(F.col("lines")) * F.lit(MAX_REPEATED_LINES_SHARE))
    n_words, n_repeat = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    return held.select(F.col("page").alias(doc), "measures.*", failed.alias("base_failed"),
                       (~failed & ~depleted).alias("kept"))
