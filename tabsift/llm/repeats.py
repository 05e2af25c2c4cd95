"""Finds byte strings that repeat across documents, and takes out all but the first occurrence.

1.  A document equal to an earlier one is a repeat as a whole.
2.  Anchors: places whose next 52 bytes have the smallest hash among the 49
    such places in some string of 100 bytes. Equal strings of 100 bytes have
    equal anchors, so every repeat shows as an anchor that occurs twice.
3.  The text around the anchors of one kind is a sparse suffix array: sorted
    by what follows, with the lengths of common prefixes. A scan with a stack
    gives its tree of common-prefix intervals. An interval's occurrences are
    compared by what stands before them; where that differs the repeat cannot
    be extended, so each interval splits into maximal repeats, each with all
    its occurrences.

Only hashes of anchors and the surroundings of repeated ones are shuffled. An
anchor with very many occurrences is dealt out by the strings around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.llm import fingerprints as fp
from tabsift.llm.selection import MAX_SENT_IDS, number_rows, rows_with_ids
from tabsift.session import materialize

REPEAT_BYTES = 100
ANCHOR_BYTES = 52
#: Places an anchor is the smallest of, so that it lies in every string of REPEAT_BYTES.
PLACES = REPEAT_BYTES - ANCHOR_BYTES + 1
#: Anchors compared by one task, and occurrences beyond which an anchor is dealt out by its surroundings.
SLICE_ANCHORS = 4_000_000
GROUP_ANCHORS = 20_000
COMMON_ANCHOR = 20_000


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each PLACES neighbouring values."""
    width = 1
    while 2 * width <= PLACES:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = PLACES - width
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(chunk: fp.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a chunk's texts, in text order."""
    n = len(chunk.data)
    if n < REPEAT_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(n - ANCHOR_BYTES + 1)
    hashes = fp.span_fingerprints(fp.prefix_sums(chunk.data), start, start + ANCHOR_BYTES)
    smallest = _sliding(hashes, np.minimum)
    for edge in chunk.bounds[1:]:  # strings that would reach into the next text
        smallest[max(0, edge - REPEAT_BYTES + 1):edge] = 0
    padded = np.zeros(len(smallest) + 2 * (PLACES - 1), dtype=np.uint64)
    padded[PLACES - 1:len(smallest) + PLACES - 1] = smallest
    found = np.flatnonzero(_sliding(padded, np.maximum) == hashes)
    return found, hashes[found]


_PIECE = "slice int, docs binary, known binary, known_owners binary, owners binary, single binary, several binary"


def _key(hashes: np.ndarray, bits: int) -> np.ndarray:
    """32 + bits bits: the slice, and 32 bits that tell its anchors apart. Anchors have small hashes, so they are mixed anew."""
    return (fp.mix(hashes) >> np.uint64(32 - bits)).astype(np.int64)


def _cut_by_anchor(bits: int):
    def pieces(docs: list, owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        owners, keys = owners[order].astype(np.uint16), keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        several = np.diff(np.append(starts, len(keys))) > 1
        known = np.repeat(several, np.diff(np.append(starts, len(keys))))
        single, repeated = starts[~several], starts[several]
        names, known = np.array(docs, dtype=np.int64), np.flatnonzero(known)
        edges = np.arange((1 << bits) + 1, dtype=np.int64) << 32
        cut, cut_repeated = np.searchsorted(keys[single], edges), np.searchsorted(keys[repeated], edges)
        share = np.linspace(0, len(known), (1 << bits) + 1).astype(np.int64)  # settled already, so any slice may carry them
        rows = []
        for i in range(1 << bits):
            one, more = single[cut[i]:cut[i + 1]], repeated[cut_repeated[i]:cut_repeated[i + 1]]
            settled = known[share[i]:share[i + 1]]
            held, owner = np.unique(owners[np.append(settled, one)], return_inverse=True)
            owner = owner.astype(np.uint16)
            rows.append((i, names[held].tobytes(), keys[settled].tobytes(), owner[:len(settled)].tobytes(),
                         owner[len(settled):].tobytes(), keys[one].astype(np.uint32).tobytes(),
                         keys[more].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if k else pa.int32()) for k, c in enumerate(zip(*rows))],
            [field.split()[0] for field in _PIECE.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, owners, keys, total = [], [], [], 0
        for batch in batches:
            for chunk in fp.chunks(batch.column(1), rows=10_000):
                place, hashes = anchors(chunk)
                owners.append(len(docs) + np.searchsorted(chunk.bounds[1:], place, side="right"))
                keys.append(_key(hashes, bits))
                docs += batch.column(0).slice(chunk.first, chunk.last - chunk.first).to_pylist()
                total += len(place)
                if len(docs) > 50_000 or total > 1_000_000:
                    yield pieces(docs, np.concatenate(owners), np.concatenate(keys))
                    docs, owners, keys, total = [], [], [], 0
        if docs:
            yield pieces(docs, np.concatenate(owners), np.concatenate(keys))

    return cut


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Documents and keys of the anchors in a slice of which there are several."""
    pieces = table.to_pylist()
    docs = [np.frombuffer(p["docs"], np.int64) for p in pieces]
    holder = np.concatenate([d[np.frombuffer(p["owners"], np.uint16)] for d, p in zip(docs, pieces)])
    keys = np.concatenate([np.frombuffer(p["single"], np.uint32) for p in pieces])
    several = np.unique(np.concatenate([np.frombuffer(p["several"], np.uint32) for p in pieces]))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = (counts[inverse] > 1) | np.isin(keys, several)
    top = np.int64(pieces[0]["slice"]) << 32
    return pa.table({
        "doc": np.concatenate([holder[found], *[d[np.frombuffer(p["known_owners"], np.uint16)] for d, p in zip(docs, pieces)]]),
        "anchor": np.concatenate([top + keys[found], *[np.frombuffer(p["known"], np.int64) for p in pieces]])})


#: One occurrence of an anchor: where its document has it, and what stands before and after.
_OCCURRENCE = "bin int, anchor long, doc long, place long, before binary, after binary, known binary"
_REPEAT = "doc long, start long, end long"


def _surroundings(bits: int, bins: int):
    """Cut out the text around repeated anchors. Equal surroundings leave a task once; the others are known repeats."""
    names = [field.split()[0] for field in _OCCURRENCE.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def flush(first: dict, known: list) -> pa.RecordBatch:
        rows = [(anchor % bins, anchor, *at, before, after, None) for (anchor, before, after), at in first.items()]
        if known:
            rows.append((known[0][0] % bins, None, None, None, None, None, merged(np.array(known, dtype=np.int64)).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[int, bytes, bytes], tuple[int, int]] = {}
        known: list[tuple[int, int, int]] = []

        def add(anchor: int, before: bytes, after: bytes, doc: int, place: int) -> None:
            at = first.setdefault((anchor, before, after), (doc, place))
            if at != (doc, place) and len(before) + len(after) >= REPEAT_BYTES:
                if (doc, place) < at:
                    first[anchor, before, after], (doc, place) = (doc, place), at
                known.append((doc, place - len(before), place + len(after)))

        for batch in batches:
            column = batch.column(1).cast(pa.large_binary())
            for i, (doc, some, common) in enumerate(zip(*[batch.column(c).to_pylist() for c in (0, 2, 3)])):
                chunk = next(fp.chunks(column.slice(i, 1)))
                text = chunk.data.tobytes()
                place, hashes = anchors(chunk)
                keys = _key(hashes, bits)
                for a, key in zip(*[x[np.isin(keys, some)].tolist() for x in (place, keys)]):
                    add(key, text[max(0, a - PLACES + 1):a], text[a:a + REPEAT_BYTES], doc, a)
                for a in place[np.isin(keys, common)].tolist():
                    for start in range(max(0, a - PLACES + 1), min(a, len(text) - REPEAT_BYTES) + 1):
                        string = text[start:start + REPEAT_BYTES]
                        add(hash_bytes(string), b"", string, doc, start)
                if len(first) > 100_000 or len(known) > 500_000:
                    yield flush(first, known)
                    first.clear()
                    known.clear()
        if first:
            yield flush(first, known)

    return cut


def merged(spans: np.ndarray) -> np.ndarray:
    """Rows (document, start, end) with those that overlap or touch joined."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if not len(spans):
        return spans
    shift = np.cumsum(np.append(False, spans[1:, 0] != spans[:-1, 0])).astype(np.int64) << 40
    reach = np.maximum.accumulate(spans[:, 2] + shift)
    first = np.flatnonzero(np.append(True, (spans[1:, 1] + shift[1:] > reach[:-1])))
    last = np.append(first[1:], len(spans)) - 1
    return np.stack([spans[first, 0], spans[first, 1], reach[last] - shift[last]], axis=1)


def hash_bytes(string: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(string, digest_size=7).digest(), "big")


def common_length(one: bytes, other: bytes) -> int:
    """How many leading bytes are equal."""
    n = min(len(one), len(other))
    if one[:n] == other[:n]:
        return n
    differ = int.from_bytes(one[:n], "big") ^ int.from_bytes(other[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(strings: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted strings: each (length, first, last) whose strings share a longest prefix so long.

    One scan with a stack of open intervals; those shorter than ``least`` are left out.
    """
    opened: list[tuple[int, int]] = []
    for i in range(1, len(strings) + 1):
        common = common_length(strings[i - 1], strings[i]) if i < len(strings) else -1
        first = i - 1
        while opened and opened[-1][0] > common:
            length, first = opened.pop()
            yield length, first, i - 1
        if common >= least and (not opened or opened[-1][0] < common):
            opened.append((common, first))


def maximal_repeats(occurrences: list[tuple[bytes, bytes, int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Maximal repeats around one anchor: bytes before it, bytes after it, and all occurrences (document, place).

    An occurrence is given as the reversed bytes before, the bytes after, document and place.
    """
    by_after = sorted(occurrences, key=lambda o: o[1])
    for after, first, last in prefix_intervals([o[1] for o in by_after], ANCHOR_BYTES):
        members = sorted(by_after[first:last + 1])
        for before, low, high in prefix_intervals([o[0] for o in members], max(0, REPEAT_BYTES - after)):
            group = members[low:high + 1]
            if common_length(min(o[1] for o in group), max(o[1] for o in group)) == after:  # else a longer repeat has them
                yield before, after, [o[2:] for o in group]


def _find_repeats(table: pa.Table) -> pa.Table:
    """The bytes covered by later occurrences of repeats. Those around one anchor make one span, since all hold it."""
    by_anchor: dict[int, list] = {}
    spans = [np.zeros((0, 3), dtype=np.int64)]
    for anchor, doc, place, before, after, known in zip(*[
            table.column(c).to_pylist() for c in ("anchor", "doc", "place", "before", "after", "known")]):
        if known is None:
            by_anchor.setdefault(anchor, []).append((before[::-1], after, doc, place))
        else:
            spans.append(np.frombuffer(known, np.int64).reshape(-1, 3))
    for occurrences in by_anchor.values():
        if len(occurrences) < 2:
            continue
        covered: dict[tuple[int, int], tuple[int, int]] = {}
        for before, after, places in maximal_repeats(occurrences):
            first = min(places)
            for at in places:
                if at != first:
                    known_before, known_after = covered.get(at, (0, 0))
                    covered[at] = max(before, known_before), max(after, known_after)
        if covered:
            spans.append(np.array([(doc, place - before, place + after)
                                   for (doc, place), (before, after) in covered.items()], dtype=np.int64))
    return pa.table(dict(zip(("doc", "start", "end"), merged(np.concatenate(spans)).T)))


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Where documents repeat strings of 100 bytes and more that start earlier: doc, start, end.

    ``texts`` has doc (long, no NULL) and text. Places count UTF-8 bytes. A
    long repeat is covered by overlapping rows.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (2 * size // PLACES // SLICE_ANCHORS).bit_length())
    found = materialize(
        texts.select("doc", "text").mapInArrow(_cut_by_anchor(bits), _PIECE)
        .groupBy("slice").applyInArrow(_repeated_anchors, "doc long, anchor long"), "repeated-anchors")
    common = materialize(found.groupBy("anchor").count().where(F.col("count") > COMMON_ANCHOR).select(
        "anchor", F.lit(True).alias("common")), "common-anchors")
    if common.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS:  # else one very common anchor would meet in one task
        common = F.broadcast(common)
    listed = found.join(common, "anchor", "left").groupBy(F.col("doc").alias("holder")).agg(
        F.collect_set(F.when(F.col("common").isNull(), F.col("anchor"))).alias("some"),
        F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common"))
    bins = found.count() // GROUP_ANCHORS + 1
    around = texts.join(listed, F.col("doc") == F.col("holder")).select("doc", "text", "some", "common")
    return around.mapInArrow(_surroundings(bits, bins), _OCCURRENCE).groupBy("bin").applyInArrow(_find_repeats, _REPEAT)


def _without_spans(documents: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for text, own in zip(documents.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        parts, at, n_runs = [], 0, 0
        for span in sorted((s["start"], s["end"]) for s in own):
            if span[0] > at or not n_runs:
                parts.append(text[at:span[0]])
                n_runs += 1
            at = max(at, span[1])
        parts.append(text[at:])
        kept.append(b"".join(parts))
        removed.append(len(text) - len(kept[-1]))
        runs.append(n_runs)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its identifier, n_bytes, n_removed, n_spans and kept (binary).

    Texts are taken as UTF-8 bytes, NULL as none. A byte goes if it lies in a
    string of 100 bytes that also starts earlier: in a document with a smaller
    identifier, or further up in the same one. n_spans counts the removed
    runs. Rows that share an identifier are different documents in the order
    they are read, and rows without one come last.
    """
    texts = number_rows(documents.select(F.col(doc).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")),
                        "id", "numbered-texts").withColumnRenamed("row_id", "doc")
    content = [F.sha2(F.col("text").cast("binary"), 256).alias("content"), F.octet_length("text").cast("long").alias("n_bytes")]
    sizes = materialize(texts.select("doc", "id", *content), "document-contents")
    first = sizes.groupBy("content").agg(F.min("doc").alias("first"))
    copies = materialize(sizes.join(first, "content").where((F.col("doc") != F.col("first")) & (
        F.col("n_bytes") >= REPEAT_BYTES)).select(F.col("doc").alias("copy")), "document-copies")
    different = rows_with_ids(texts, copies, "doc", "left_anti")
    spans = materialize(repeated_strings(different).groupBy(F.col("doc").alias("of")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeat-spans")
    cut = rows_with_ids(texts, spans.select("of"), "doc").join(spans, F.col("doc") == F.col("of")).select("id", F.arrow_udf(
        _without_spans, "struct<kept: binary, n_removed: long, n_spans: long>")("text", "spans").alias("cut"))
    whole = rows_with_ids(rows_with_ids(texts, copies, "doc", "left_anti"), spans.select("of"), "doc", "left_anti")
    none = F.lit(0).cast("long")
    return cut.select(F.col("id").alias(doc), (F.octet_length("cut.kept") + F.col("cut.n_removed")).alias("n_bytes"),
                      "cut.n_removed", "cut.n_spans", "cut.kept").unionByName(
        whole.select(F.col("id").alias(doc), F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"),
                     none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))).unionByName(
        rows_with_ids(sizes, copies, "doc").select(
            F.col("id").alias(doc), "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
            F.lit(b"").alias("kept")))
