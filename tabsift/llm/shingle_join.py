"""Exact self-join of documents by the Jaccard similarity of their word shingles, down to linked groups.

1.  Documents with equal shingle sets are one document from here on.
2.  A partner holds at least three quarters of a document's shingles. So a
    document goes if over a quarter of them are found to be in no other set.
3.  Two linked sets share one of their rarest shingles (a quarter of each set
    and one more). Documents that share such a shingle, directly or through
    others, form a block; all links lie within blocks.
4.  Each block becomes a tree of signatures: bitmaps of the sets, OR-combined
    level by level, with the range of set sizes below. Walking the tree
    against itself drops every pair of nodes whose largest possible overlap is
    too small for a link. What is left is compared shingle by shingle.
5.  The links found, no more than a block has documents, are joined into groups.

A block too large for one task is dealt into tiles, and each pair of tiles is
compared in a task of its own, so size changes where work is done, not what
is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabsift.llm import fingerprints as fp
from tabsift.llm.components import connected_components
from tabsift.llm.selection import rows_with_ids
from tabsift.session import materialize

SHINGLE_WORDS = 5
#: Two sets are linked if 100 * (shingles in both) >= SIMILARITY * (shingles in either).
SIMILARITY = 75
#: Of so many eighths of all shingles it is asked whether other sets hold them. A set with more than a quarter of its
#: shingles among those that none does has no partner, whatever the rest; most sets show that with three eighths.
PROBED_EIGHTHS = 3
#: Shingles of a block that one task compares.
TILE_SHINGLES = 2_000_000
SET_SUMMARY = "struct<n_shingles: long, set_a: long, set_b: long>"
_FANOUT = 8


@dataclass
class ShingleSets:
    """Distinct shingles of the texts of a chunk, each text's sorted, and where each text's begin and end."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chunk: fp.Chunk) -> ShingleSets:
        found = fp.words(chunk, fp.NOT_SPACE)
        lengths = np.diff(found.bounds)
        prints, rows = [], []
        for size in range(1, SHINGLE_WORDS + 1):
            if size < SHINGLE_WORDS and not (lengths == size).any():
                continue
            runs, first = found.runs(size)
            row = np.searchsorted(found.bounds[1:], first, side="right")
            whole = (lengths[row] == size) | (size == SHINGLE_WORDS)
            prints.append(runs[whole])
            rows.append(row[whole])
        prints, rows = np.concatenate(prints), np.concatenate(rows)
        order = np.lexsort((prints, rows))
        prints, rows = prints[order], rows[order]
        new = np.ones(len(prints), dtype=bool)
        new[1:] = (prints[1:] != prints[:-1]) | (rows[1:] != rows[:-1])
        return cls(prints[new], np.searchsorted(rows[new], np.arange(len(lengths) + 1)))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def identities(self, salt: int) -> np.ndarray:
        """A number for each set that depends on its members only."""
        sums = np.zeros(len(self.shingles) + 1, dtype=np.uint64)
        np.cumsum(fp.mix(self.shingles ^ np.uint64(salt)), dtype=np.uint64, out=sums[1:])
        return fp.mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]])


def set_summary(texts: pa.Array) -> pa.Array:
    """Size and identity of each text's shingle set."""
    parts = [(s.sizes(), s.identities(1).view(np.int64), s.identities(2).view(np.int64))
             for s in map(ShingleSets.of, fp.chunks(texts))]
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["n_shingles", "set_a", "set_b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in fp.chunks(batch.column(0)):
            found = ShingleSets.of(chunk)
            probed = found.shingles % np.uint64(8) < PROBED_EIGHTHS
            owner = np.repeat(found.identities(1).view(np.int64), found.sizes())[probed]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(found.shingles[probed].view(np.int64))], ["set_a", "shingle"])


def unshared_shingles(documents: DataFrame, text: str) -> DataFrame:
    """set_a and n_unshared: how many of each set's probed shingles no other set holds; sets without any are left out.

    Only a shingle's first and last holder are compared, so one that very many
    documents hold is combined before the shuffle and takes no more room than
    any other.
    """
    held = documents.select(text).mapInArrow(_shingle_rows, "set_a long, shingle long")
    holders = held.groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last"))
    return holders.where("set_a = last").groupBy("set_a").agg(F.count(F.lit(1)).alias("n_unshared"))


def rare_shingle_blocks(sets: DataFrame) -> DataFrame:
    """The block of each document that shares one of its rarest shingles with another: node, component.

    ``sets`` has doc, n_shingles and shingles. A linked pair shares a shingle
    among the rarest n - ceil(0.75 n) + 1 of each side's n, in one order for all.
    """
    each = sets.select("doc", "n_shingles", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets")).where("n_sets > 1")
    own = Window.partitionBy("doc")
    shared = each.join(held, "shingle").select(
        "doc", "shingle", "n_shingles", F.count(F.lit(1)).over(own).alias("n_shared"),
        F.row_number().over(own.orderBy("n_sets", "shingle")).alias("place"))
    needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILARITY / 100) + 1
    rare = shared.where(F.col("place") <= needed - (F.col("n_shingles") - F.col("n_shared"))).select("doc", "shingle")
    least = rare.groupBy("shingle").agg(F.min("doc").alias("least"))
    return connected_components(rare.join(least, "shingle").where("doc != least").select("doc", "least").distinct())


class SignatureTree:
    """Sets as leaves of a tree whose nodes know which shingles and set sizes can occur below them."""

    def __init__(self, flat: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        bits = 1 << int(np.clip(np.ceil(np.log2(16 * np.median(sizes) + 1)), 8, 16))
        signatures = np.zeros((len(sizes), bits // 8), dtype=np.uint8)
        bit = fp.mix(flat) % np.uint64(bits)
        np.bitwise_or.at(signatures, (np.repeat(np.arange(len(sizes)), sizes), (bit >> np.uint64(3)).astype(np.int64)),
                         np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        signatures = signatures.view(np.uint64)
        spare = sizes - np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
        self.levels = [(signatures, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > _FANOUT:
            signatures, least, most, spare = self.levels[-1]
            starts = np.arange(0, len(signatures), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(signatures, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(spare, starts)))
        self.step = max(1, (8 << 20) // (bits // 8))

    def possible(self, level: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the largest possible overlap of sets below two nodes suffices for a link."""
        signatures, least, most, spare = self.levels[level]
        common = np.bitwise_count(signatures[one] & signatures[other]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(spare[one], spare[other]), np.minimum(most[one], most[other]))
        return (100 + SIMILARITY) * overlap >= SIMILARITY * (least[one] + least[other])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that may be linked, some at a time, the smaller index first."""
        top = np.arange(len(self.levels[-1][0]))
        one, other = np.meshgrid(top, top, indexing="ij")
        waiting = [(len(self.levels) - 1, one[one <= other], other[one <= other])]
        while waiting:
            level, one, other = waiting.pop()
            if len(one) > self.step:
                waiting.append((level, one[self.step:], other[self.step:]))
                one, other = one[:self.step], other[:self.step]
            may = self.possible(level, one, other)
            one, other = one[may], other[may]
            if not level:
                yield one[one < other], other[one < other]
            elif len(one):
                child = np.arange(_FANOUT)
                one = np.broadcast_to(one[:, None, None] * _FANOUT + child[:, None], (len(one), _FANOUT, _FANOUT)).ravel()
                other = np.broadcast_to(other[:, None, None] * _FANOUT + child, (len(other), _FANOUT, _FANOUT)).ravel()
                real = (one <= other) & (other < len(self.levels[level - 1][0]))
                waiting.append((level - 1, one[real], other[real]))


def linked_pairs(sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets that join them into the same groups as all links would: fewer than there are sets.

    With ``side``, only sets of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    flat = np.concatenate([sets[i] for i in order])
    names, local = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(names), dtype=bool)
    group = np.arange(len(sets))
    links = []
    for one, other in SignatureTree(flat, bounds).pairs():
        if side is not None:
            differ = side[order[one]] != side[order[other]]
            one, other = one[differ], other[differ]
        by_one = np.argsort(one, kind="stable")
        one, other = one[by_one], other[by_one]
        edges = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else []
        for start, end in zip(edges, np.append(edges[1:], len(one))):
            a, b = one[start], other[start:end]
            b = b[group[b] != group[a]]
            if not len(b):
                continue
            own = local[bounds[a]:bounds[a + 1]]
            marked[own] = True
            first = np.cumsum(sizes[b]) - sizes[b]
            held = marked[local[np.arange(sizes[b].sum()) + np.repeat(bounds[b] - first, sizes[b])]]
            overlap = np.add.reduceat(held, first, dtype=np.int64)
            marked[own] = False
            for x in b[(100 + SIMILARITY) * overlap >= SIMILARITY * (sizes[a] + sizes[b])]:
                if group[x] != group[a]:
                    links.append((int(order[a]), int(order[x])))
                    group[group == group[x]] = group[a]
    return links


def _link_tile(table: pa.Table) -> pa.Table:
    docs, lists = table.column("doc"), table.column("shingles").combine_chunks()
    tiles = table.column("tile").to_numpy()
    sets = np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    across = table.column("first_tile")[0].as_py() != table.column("last_tile")[0].as_py()
    links = np.array(linked_pairs(sets, tiles if across else None), dtype=np.int64).reshape(-1, 2)
    return pa.table({"one": docs.take(pa.array(links[:, 0])), "other": docs.take(pa.array(links[:, 1]))})


def shingle_lists(documents: DataFrame) -> DataFrame:
    """``doc`` with its n_shingles and shingles, from ``doc`` and ``text``."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in fp.chunks(batch.column(1)):
                found = ShingleSets.of(chunk)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.last - chunk.first), pa.array(found.sizes(), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.shingles.view(np.int64))),
                ], ["doc", "n_shingles", "shingles"])

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.select("doc", "text").mapInArrow(lists, f"doc {kind}, n_shingles long, shingles array<long>")


def link_blocks(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (one, other) that join the documents of each block into the groups that all its links make."""
    held = sets.join(blocks, F.col("doc") == F.col("node")).drop("node")
    tiles = held.groupBy(F.col("component").alias("block")).agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("n_tiles"))
    dealt = held.join(tiles, F.col("component") == F.col("block")).select(
        "block", "doc", "shingles", F.pmod(F.xxhash64("doc"), "n_tiles").cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("with_tile"))
    kind = sets.schema["doc"].dataType.simpleString()
    return dealt.select(
        "block", "doc", "shingles", "tile", F.least("tile", "with_tile").alias("first_tile"),
        F.greatest("tile", "with_tile").alias("last_tile"),
    ).groupBy("block", "first_tile", "last_tile").applyInArrow(_link_tile, f"one {kind}, other {kind}")


def similar_groups(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``documents``: its identifier, n_shingles and component_id.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a text's set has its different runs of five words, or all its
    words as one run if they are fewer. component_id is the smallest identifier
    that links lead to, the document's own included. NULL texts and texts
    without words have no shingles and link with nothing. Rows that share an
    identifier count as one document with all their links.
    """
    texts = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    summary = materialize(texts.select("doc", F.arrow_udf(set_summary, SET_SUMMARY)("text").alias("set")).select("doc", "set.*"), "set-summaries")
    identity = ["n_shingles", "set_a", "set_b"]
    different = summary.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc").alias("first_doc"))
    n_shared = F.col("n_shingles") - F.coalesce("n_unshared", F.lit(0))
    candidates = materialize(different.join(unshared_shingles(texts, "text"), "set_a", "left").where(
        100 * n_shared >= SIMILARITY * F.col("n_shingles")).select("first_doc"), "candidates")
    sets = materialize(shingle_lists(rows_with_ids(texts, candidates, "doc")), "shingle-sets")
    groups = connected_components(link_blocks(sets, rare_shingle_blocks(sets)))
    joined = summary.join(different, identity, "left").join(groups, F.col("first_doc") == F.col("node"), "left")
    return joined.select(F.col("doc").alias(doc), "n_shingles",
                         F.coalesce("component", "first_doc", "doc").alias("component_id"))
