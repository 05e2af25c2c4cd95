"""Finds passages of benchmark items in documents.

An item's windows are its runs of 13 words; a shorter item is one window. To
hold a window, a document must hold every shingle (a few neighbouring words)
of it, so the window's rarest shingle leads to all candidates. A candidate
must have room for the window around that shingle, and match it word by word.

The benchmark goes to the documents in blocks of bounded size, each with a
pass over the text where it lies: documents are never shuffled, and there may
be any number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.llm import fingerprints as fp

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
#: A document is contaminated if at least one word in so many is part of an item.
WORDS_FOR_EACH_HIT = 20
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 1 << 20
_FILTER_BITS = 22

#: What a pass finds in a document: the hit words as start and end indices in turn, and the items.
FOUND = "struct<n_words: long, hit: array<long>, items: array<string>>"


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count says."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Lookup:
    """Finds the places of known fingerprints among many."""

    def __init__(self, prints: np.ndarray):
        self.known = np.unique(prints)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices into ``prints`` and the matching indices into ``known``."""
        at = np.flatnonzero(self.maybe[prints >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return at, at
        place = np.minimum(np.searchsorted(self.known, prints[at]), len(self.known) - 1)
        same = self.known[place] == prints[at]
        return at[same], place[same]


@dataclass
class Windows:
    """The different windows of some items, each with the items that hold it."""

    words: np.ndarray  # fingerprints, 0 past the end of a short window
    sizes: np.ndarray
    shingles: np.ndarray  # the fingerprint of the shingle at each place, 0 where none fits
    holders: np.ndarray  # items, window after window
    first_holder: np.ndarray  # where each window's holders start, and the end

    @classmethod
    def of(cls, texts: list[str | None]) -> Windows:
        places = np.arange(WINDOW_WORDS)
        parts = []
        for chunk in fp.chunks(pa.array(texts, pa.string())):
            found = fp.words(chunk, fp.ALPHANUMERIC)
            lengths = np.diff(found.bounds)
            for size in range(1, WINDOW_WORDS + 1):
                prints, first = found.runs(size)
                rows = np.searchsorted(found.bounds[1:], first, side="right")
                whole = np.flatnonzero((lengths[rows] == size) | (size == WINDOW_WORDS))
                if not len(whole):
                    continue
                width = min(SHINGLE_WORDS, size)
                shingle_at = np.zeros(len(found.prints) + WINDOW_WORDS, dtype=np.uint64)
                shingles, at = found.runs(width)
                shingle_at[at] = shingles
                index = first[whole, None] + places
                words = np.append(found.prints, np.zeros(WINDOW_WORDS, dtype=np.uint64))[index]
                parts.append((prints[whole], np.where(places < size, words, 0), np.full(len(whole), size),
                              np.where(places <= size - width, shingle_at[index], 0), chunk.first + rows[whole]))
        if not parts:
            none = np.zeros((0, WINDOW_WORDS), dtype=np.uint64)
            return cls(none, np.zeros(0, np.int64), none, np.zeros(0, np.int64), np.zeros(1, np.int64))
        prints, words, sizes, shingles, items = map(np.concatenate, zip(*parts))
        order = np.argsort(prints, kind="stable")
        starts = np.flatnonzero(np.append(True, prints[order][1:] != prints[order][:-1]))
        one = order[starts]
        return cls(words[one], sizes[one], shingles[one], items[order], np.append(starts, len(order)))

    def shingle_sizes(self) -> list[int]:
        return sorted({min(SHINGLE_WORDS, int(size)) for size in np.unique(self.sizes)})


def shingle_counts(documents: DataFrame, text: str, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The windows' shingles and how often the documents hold each: no more rows than the block has shingles."""
    lookup, sizes = Lookup(windows.shingles[windows.shingles > 0]), windows.shingle_sizes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(lookup.known), dtype=np.int64)
        for batch in batches:
            for chunk in fp.chunks(batch.column(0)):
                found = fp.words(chunk, fp.ALPHANUMERIC)
                for size in sizes:
                    totals += np.bincount(lookup.find(found.runs(size)[0])[1], minlength=len(totals))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["shingle", "n"])

    counts = np.zeros(len(lookup.known), dtype=np.int64)
    rows = documents.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    for shingle, n in rows.collect():
        counts[shingle] = n
    return lookup.known, counts


class Search:
    """Looks for a block of items by the rarest shingle of each window."""

    def __init__(self, ids: list[str | None], windows: Windows, known: np.ndarray, counts: np.ndarray):
        frequency = counts[np.minimum(np.searchsorted(known, windows.shingles), len(known) - 1)]
        self.place = np.where(windows.shingles > 0, frequency, np.iinfo(np.int64).max).argmin(axis=1)
        key = windows.shingles[np.arange(len(self.place)), self.place]
        self.lookup = Lookup(key)
        self.by_key = np.argsort(key, kind="stable")
        self.first = np.append(np.searchsorted(key[self.by_key], self.lookup.known), len(key))
        self.words, self.sizes, self.shingle_sizes = windows.words, windows.sizes, windows.shingle_sizes()
        self.names = sorted({name for name in ids if name is not None})
        rank = {name: i for i, name in enumerate(self.names)}
        self.holders = np.array([rank.get(name, -1) for name in ids], dtype=np.int64)[windows.holders]
        self.first_holder = windows.first_holder

    def matches(self, found: fp.Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of the windows that occur."""
        starts, numbers = [], []
        for size in self.shingle_sizes:
            prints, first = found.runs(size)
            at, key = self.lookup.find(prints)
            n = self.first[key + 1] - self.first[key]
            window = self.by_key[spread(self.first[key], n)]
            at = np.repeat(first[at], n)
            row = np.searchsorted(found.bounds[1:], at, side="right")
            start = at - self.place[window]
            fits = (start >= found.bounds[row]) & (start + self.sizes[window] <= found.bounds[row + 1])
            start, window = start[fits], window[fits]
            for k in range(WINDOW_WORDS):
                here = np.minimum(start + k, len(found.prints) - 1)
                same = (k >= self.sizes[window]) | (found.prints[here] == self.words[window, k])
                start, window = start[same], window[same]
            starts.append(start)
            numbers.append(window)
        return np.concatenate(starts), np.concatenate(numbers)

    def chunk(self, chunk: fp.Chunk, before: pa.StructArray | None) -> pa.StructArray:
        found = fp.words(chunk, fp.ALPHANUMERIC)
        n, rows = len(found.prints), len(found.bounds) - 1
        start, window = self.matches(found) if len(self.words) and n else (np.zeros(0, np.int64),) * 2
        row = np.searchsorted(found.bounds[1:], start, side="right")
        n_holders = self.first_holder[window + 1] - self.first_holder[window]
        held = np.unique(np.stack([np.repeat(row, n_holders),
                                   self.holders[spread(self.first_holder[window], n_holders)]], axis=1), axis=0)
        held = held[held[:, 1] >= 0]
        items = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(held[:, 0], np.arange(rows + 1)), pa.int32()),
            pa.array(self.names, pa.string()).take(pa.array(held[:, 1])))
        end = start + self.sizes[window]
        if before is not None:
            spans = before.field("hit")
            shift = np.repeat(found.bounds[:-1], spans.value_lengths().to_numpy())
            spans = spans.flatten().to_numpy() + shift
            start, end = np.append(start, spans[::2]), np.append(end, spans[1::2])
            items = pa.array([sorted({*a, *b}) for a, b in zip(before.field("items").to_pylist(), items.to_pylist())],
                             pa.list_(pa.string()))
        open_spans = np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))
        hit = np.concatenate([[False], open_spans[:n] > 0, [False]])
        cuts = np.zeros(n + 1, dtype=bool)
        cuts[found.bounds] = True
        begins = np.flatnonzero(hit[1:] & (~hit[:-1] | cuts) & (np.arange(n + 1) < n))
        ends = np.flatnonzero(hit[:-1] & (~hit[1:] | cuts))
        of = np.searchsorted(found.bounds[1:], begins, side="right")
        edges = np.stack([begins, ends], axis=1) - found.bounds[of][:, None]
        spans = pa.ListArray.from_arrays(
            pa.array(2 * np.searchsorted(of, np.arange(rows + 1)), pa.int32()), pa.array(edges.ravel(), pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(found.bounds), pa.int64()), spans, items], ["n_words", "hit", "items"])

    def column(self, text: Column, before: Column | None) -> Column:
        def search(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
            parts = [self.chunk(c, earlier[0].slice(c.first, c.last - c.first) if earlier else None)
                     for c in fp.chunks(texts)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("hit", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

        if before is None:
            return F.arrow_udf(lambda texts: search(texts), FOUND)(text)
        return F.arrow_udf(lambda texts, earlier: search(texts, earlier), FOUND)(text, before)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    """The items in blocks of about ``BLOCK_CHARS``, one partition on the driver at a time; at least one block."""
    ids, texts, held = [], [], 0
    for name, words in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        if held >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(name)
        texts.append(words)
        held += len(words or "")
    yield ids, texts


def find_items(documents: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each row of ``documents``: its identifier, n_words, n_hit, n_items, items_sha256, contaminated, items.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    in lower case. n_hit counts the words inside any occurrence of an item's
    window, items lists the items that occur, sorted as text and each once,
    and items_sha256 is the digest of that list joined by commas. A document
    is contaminated if at least one word, and one in twenty, is hit. NULL and
    empty texts have no words, in documents and items alike; items without an
    identifier count as hits but are not listed.
    """
    searched = documents.select(F.col(doc).alias("doc"), F.col(text).alias("words"))
    found = None
    for ids, texts in _blocks(benchmark, item, item_text):
        windows = Windows.of(texts)
        known, counts = (shingle_counts(searched, "words", windows) if len(windows.words)
                         else (np.zeros(1, np.uint64), np.zeros(1, np.int64)))
        search = Search(ids, windows, known, counts)
        searched = searched.withColumn("found", search.column(F.col("words"), found))
        found = F.col("found")
    n_hit = F.aggregate(F.transform("found.hit", lambda edge, i: F.when(i % 2 == 1, edge).otherwise(-edge)),
                        F.lit(0).cast("long"), lambda total, edge: total + edge)
    return searched.select(
        F.col("doc").alias(doc), "found.n_words", n_hit.alias("n_hit"), F.col("found.items").alias("items"),
    ).select(
        doc, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (WORDS_FOR_EACH_HIT * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "items")
