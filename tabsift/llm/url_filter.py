"""Allows or blocks web pages by lists of hosts and paths.

An entry such as ``example.org/news/`` fits pages of that host and of its
subdomains whose path starts with the entry's path. Of all entries that fit,
the longest decides, so a short entry can block a site and longer ones allow
parts of it, or the other way round.

Entries are kept in a trie: first the host's labels from the last to the
first, then the segments of the path. A page is looked up by walking its own
labels and segments, however many entries there are. Each task gets the trie
of one block of entries; a longer list takes one pass over the pages for each
block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(UPPER, LOWER)
#: Characters of entries that a task holds as a trie, some 200 MB at most.
BLOCK_CHARS = 1 << 23

#: What an entry counts by, so that the greatest of those that fit decides.
FOUND = "struct<length: int, host_length: int, rule: string, verdict: string>"


@dataclass(slots=True)
class Node:
    """A place in the trie: what follows it by label or segment, the paths of this host, and the entries that end here."""

    next: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    ends: dict[str, tuple[int, int, str, str]] = field(default_factory=dict)
    end_lengths: set[int] = field(default_factory=set)

    def step(self, name: str) -> Node:
        return self.next.setdefault(name, Node())


def build_trie(entries: Iterable[tuple[str, str]]) -> Node:
    """The trie of (entry, verdict) pairs; of equal entries, ``block`` wins over ``allow``."""
    root = Node()
    for text, verdict in entries:
        host, slash, path = text.partition("/")
        host = host.translate(_FOLD)
        node = root
        for label in reversed(host.split(".")):
            node = node.step(label)
        node.paths = node.paths or Node()
        node = node.paths
        *folders, last = (slash + path).split("/")  # the last segment may be the start of a longer one
        for name in folders:
            node = node.step(name)
        found = (len(text), len(host), host + slash + path, verdict)
        node.ends[last] = max(found, node.ends.get(last, found))
        node.end_lengths.add(len(last))
    return root


def find_entry(root: Node, host: str, path: str) -> tuple[int, int, str, str] | None:
    """The longest entry that fits, of equally long ones that with the longer host."""
    best, at = None, root
    segments = path.split("/")
    for label in reversed(host.split(".")):
        at = at.next.get(label)
        if at is None:
            break
        node = at.paths
        for segment in segments:
            if node is None:
                break
            for length in node.end_lengths:
                found = node.ends.get(segment[:length]) if length <= len(segment) else None
                if found and (best is None or found > best):
                    best = found
            node = node.next.get(segment)
    return best


def _blocks(entries: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    block, held = [], 0
    for entry in entries:
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append(entry)
        held += len(entry[0])
    yield block


def _look_up(entries: list[tuple[str, str]], host: Column, path: Column) -> Column:
    tries: list[Node] = []

    def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not tries:
            tries.append(build_trie(entries))
        found = [find_entry(tries[0], h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        names = ("length", "host_length", "rule", "verdict")
        return pa.array([f and dict(zip(names, f)) for f in found], pa.struct(
            list(zip(names, (pa.int32(), pa.int32(), pa.string(), pa.string())))))

    return F.arrow_udf(find, FOUND)(host, path)


def judge_urls(pages: DataFrame, entries: Iterable[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are replaced.

    ``entries`` are pairs of text, such as ``example.org/news/``, and verdict,
    ``allow`` or ``block``. The host is what stands between the first ``://``
    and the next ``/``, ``?`` or ``#``, with A-Z in lower case. The path goes on
    to the next ``?`` or ``#``. Both are empty for a NULL or a text without
    ``://``. rule is the entry that decided, or NULL where none fits and the
    verdict is ``default``. Repeated pages are judged alike.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), parts, k), F.lit(""))
    kept = [pages[c] for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"),
                          F.lit(None).cast(FOUND).alias("rule"))
    for k, block in enumerate(_blocks(entries)):
        if k:
            judged = materialize(judged, "judged-urls")  # else all tries would be in memory at once
        judged = judged.withColumn("rule", F.greatest("rule", _look_up(block, F.col("host"), F.col("path"))))
    return judged.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})
