"""Shows how the wording of each source differs from that of the other sources of its language.

Tasks count words by sorting pointers: every word of a slice of text is the
place of its first byte in the Arrow buffer, and these places are put in order
by eight bytes at a time, each time only within runs that are still equal. A
run of equal words then tells in how many documents and how often the word
occurs, for each source. Spark adds up the slices' counts.

Texts stay in the buffers that they come in, a slice holds about
``SLICE_BYTES`` of them, and a longer text is counted piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.llm import fingerprints as fp
from tabsift.session import materialize

#: Documents of a language that must hold a word for it to count.
MIN_DOCUMENTS = 30
#: Added to each word's count, so that a source without it still has a share.
SMOOTHING = 5
#: Shares are given in parts of this number.
SCALE = 1_000_000_000
#: Words listed for each source.
TOP_WORDS = 50

SLICE_BYTES = 1 << 22
#: Words times sources that one task compares at a time, eight bytes each.
TILE_CELLS = 1 << 21
#: Bytes after which the few words that are still equal are compared whole.
LONG_WORD = 64

#: Bytes inside a word: ASCII letters in lower case and anything outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

COUNTS = "lang string, source string, term string, n_docs long, n long"


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word; a word never crosses one of the ``bounds`` between texts."""
    inside = LETTERS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[bounds < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(~inside)
    ends = np.append(stops, len(data))[np.searchsorted(stops, starts)]
    return starts, np.minimum(ends, np.append(bounds, len(data))[np.searchsorted(bounds, starts, side="right")]) - starts


def sort_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' indices in byte order, equal ones in text order, and a mark where a different word begins."""
    order, new = np.arange(len(starts)), np.zeros(len(starts), dtype=bool)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))
    open_places, run, depth = order.copy(), np.zeros(len(starts), dtype=np.int64), 0
    while len(open_places):
        word = order[open_places]
        if depth < LONG_WORD:
            left = np.clip(lengths[word] - depth, 0, 8).astype(np.uint64)
            key = eight[np.minimum(starts[word] + depth, len(data))].astype(np.uint64)
            # Bytes past the word's end become zero, which no word holds.
            key = np.where(left == 0, 0, key >> (64 - 8 * np.maximum(left, 1)) << (64 - 8 * np.maximum(left, 1)))
            depth += 8
        else:
            rest = np.array([data[starts[w] + depth:starts[w] + lengths[w]].tobytes() + b"." for w in word], dtype=object)
            key = np.unique(rest, return_inverse=True)[1]
            depth = int(lengths.max())
        by = np.lexsort((key, run))
        order[open_places], key = word[by], key[by]
        first = np.ones(len(by), dtype=bool)
        first[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new[open_places[first]] = True
        run = np.cumsum(first) - 1
        longer = np.bincount(run, lengths[order[open_places]] > depth) > 0
        go_on = (longer & (np.bincount(run) > 1))[run]
        open_places, run = open_places[go_on], run[go_on]
    return order, new


def count_words(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[list[str], np.ndarray, ...]:
    """(word, group, documents, occurrences) of texts that lie in the order of their groups."""
    data = fp.ASCII_LOWER[data]
    starts, lengths = word_spans(data, bounds[:-1])
    order, new_word = sort_words(data, starts, lengths)
    document = np.searchsorted(bounds, starts[order], side="right") - 1
    group = groups[document]
    new_group, new_document = new_word.copy(), new_word.copy()
    new_group[1:] |= group[1:] != group[:-1]
    new_document[1:] |= document[1:] != document[:-1]
    at = np.flatnonzero(new_group)
    words = [data[starts[w]:starts[w] + lengths[w]].tobytes().decode() for w in order[new_word]]
    words = [words[k] for k in (np.cumsum(new_word) - 1)[at]]
    if not len(at):
        return words, group, at, at
    return words, group[at], np.add.reduceat(new_document.astype(np.int64), at), np.diff(np.append(at, len(order)))


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text cut between words."""
    start = 0
    while start < len(data):
        end, step = start + SLICE_BYTES, 1 << 12
        while end < len(data) and (inside := LETTERS[fp.ASCII_LOWER[data[end:end + step]]]).all():
            end += step
        end = min(len(data), end + int(np.argmin(inside))) if end < len(data) else len(data)
        yield data[start:end]
        start = end


def _count_long(data: np.ndarray) -> tuple[list[str], np.ndarray, ...]:
    totals: dict[str, int] = {}
    for piece in _pieces(data):
        words, _, _, counts = count_words(piece, np.array([0, len(piece)]), np.zeros(1, np.int64))
        for word, n in zip(words, counts.tolist()):
            totals[word] = totals.get(word, 0) + n
    ones = np.ones(len(totals), np.int64)
    return list(totals), ones - 1, ones, np.array([*totals.values()], dtype=np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        if not len(batch):
            continue
        langs, sources, texts = ([*batch[c].chunks][0] for c in ("lang", "source", "text"))
        pairs = pa.StructArray.from_arrays([langs, sources], ["lang", "source"])
        change = np.ones(len(pairs), dtype=bool)
        change[1:] = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(sources[1:], sources[:-1])).to_numpy(False)
        group_of, first = np.cumsum(change) - 1, np.flatnonzero(change)
        zero = np.zeros(len(first), np.int64)
        # A row without a word for each group, so that groups without words are known too.
        yield _rows(pairs, first, [None] * len(first), zero, zero)
        for chunk in fp.chunks(texts, SLICE_BYTES):
            own = group_of[chunk.first:chunk.last]
            if len(chunk.data) > 2 * SLICE_BYTES and len(own) == 1:
                words, group, documents, counts = _count_long(chunk.data)
                group = group + own[0]
            else:
                words, group, documents, counts = count_words(chunk.data, chunk.bounds, own)
            yield _rows(pairs, first[group], words, documents, counts)


def _rows(pairs: pa.StructArray, at: np.ndarray, words: list, documents: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    lang, source = pairs.take(pa.array(at, pa.int64())).flatten()
    return pa.RecordBatch.from_arrays(
        [lang, source, pa.array(words, pa.string()), pa.array(documents, pa.int64()), pa.array(counts, pa.int64())],
        ["lang", "source", "term", "n_docs", "n"])


def word_counts(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n_docs, n) over all texts, and a row with a NULL term for every lang and source.

    Words are runs of letters and characters outside ASCII, with A-Z in lower
    case. NULL counts as an empty text in every column.
    """
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    return named.mapInArrow(_count_batches, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def _share(count: str, total: str) -> Column:
    """A word's smoothed share as a whole number; decimals hold the product exactly, however large the corpus."""
    return (1 + F.expr(f"(cast({count} + {SMOOTHING} as decimal(20, 0)) * {SCALE}) div "
                       f"greatest(cast({total} as decimal(20, 0)) + {SMOOTHING} * n_terms, 1)")).cast("long")


def _compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources over one tile's words; rows without a word hold the share of words not seen."""
    known = tile["term"].isna()
    base = tile[known].sort_values("source")
    sources = pd.Index(base["source"])
    cells = tile[~known]
    word, words = pd.factorize(cells["term"])
    shares = np.tile(base["share"].to_numpy(np.int64), (len(words), 1))
    shares[word, sources.get_indexer(cells["source"])] = cells["share"]
    return pd.concat([
        pd.DataFrame({"lang": tile["lang"].iat[0], "source": name, "item": sources,
                      "value": np.abs(shares - shares[:, [k]]).sum(axis=0)}).drop(index=k)
        for k, name in enumerate(sources)])


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_words: int = TOP_WORDS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Part ``pair`` compares a source with every other one of its language, by
    the sum of the differences between their words' shares. Part ``term`` lists
    the source's words whose share exceeds the language's, the largest excess
    first and ``top_words`` at most. Only words count that stand in at least
    ``min_documents`` documents of the language. A share is
    1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * words)).
    Ranks start at 1 and ties go to the smaller item.

    NULL counts as an empty text in every column, so documents without a
    language or source form one of their own. A source without words has equal
    shares for all words; an empty table gives no rows. Other columns are ignored.
    """
    counts = materialize(word_counts(documents, text, lang, source), "word-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n")).where(F.col("n_docs") >= min_documents)
    cells = materialize(counts.where("term is not null").drop("n_docs").join(kept.drop("n_docs"), ["lang", "term"]), "kept-words")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    terms = cells.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    per_lang = groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(terms, "lang", "left").fillna(0)
    tiles = F.ceil(F.greatest(F.col("n_terms") * F.col("n_sources"), F.lit(1)) / TILE_CELLS)
    groups = materialize(groups.join(per_lang.withColumn("tiles", tiles), "lang"), "source-totals")

    shares = cells.join(groups, ["lang", "source"]).withColumns(
        {"share": _share("n", "total"), "lang_share": _share("lang_n", "lang_total")})
    unseen = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "source",
                           F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share"))
    tiled = shares.select("lang", F.pmod(F.xxhash64("term"), "tiles").alias("tile"), "source", "term", "share")
    pairs = tiled.unionByName(unseen).groupBy("lang", "tile").applyInPandas(
        _compare_tile, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    excess = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [found.withColumn("rank", place).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, found in (("pair", pairs), ("term", excess))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_words))
