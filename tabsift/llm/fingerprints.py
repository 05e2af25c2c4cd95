"""64-bit fingerprints of the words and word runs of many texts at once, computed with numpy on UTF-8 bytes.

Equal byte strings have equal fingerprints on every machine. Two different
words or runs share one with a chance of about 2**-64, so a comparison of two
documents is wrong about as rarely as a disk error.

Memory is about 40 bytes for each byte of the chunk in hand, and a chunk is
never smaller than one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD1342543DE82EF95

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Bytes inside a word when words end at ASCII white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes inside a word when words are ASCII digits, lower-case ASCII letters and anything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_PLACE_VALUES = mix(np.arange(1001, 1065, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64, remembered between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 19), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_fingerprints`` takes any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def span_fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint for each span of bytes, whatever its place in the data."""
    back = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


@dataclass
class Chunk:
    """Neighbouring texts of a batch: the rows' range, their bytes, and where each row's bytes begin and end."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, size: int = 1 << 18, rows: int = 1 << 16) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole rows, about ``size`` bytes and ``rows`` at most; NULL is an empty text."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = max(first + 1, min(last, first + rows))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a chunk in text order: fingerprints, byte spans, and where each row's words begin and end."""

    prints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``size`` words that stay within a row, and the index of each run's first word."""
        n = max(0, len(self.prints) - size + 1)
        at = np.ones(n, dtype=bool)
        for k in range(1, size):
            cut = self.bounds[1:-1] - k
            at[cut[(cut >= 0) & (cut < n)]] = False
        total = np.full(n, (size * int(_GOLDEN)) % (1 << 64), dtype=np.uint64)
        for k in range(size):
            total += self.prints[k:k + n] * _PLACE_VALUES[k]
        first = np.flatnonzero(at)
        return mix(total[first]), first


def words(chunk: Chunk, inside: np.ndarray, lower: bool = True) -> Words:
    """Split a chunk into maximal runs of the bytes marked in ``inside``; ``lower`` folds A-Z first."""
    data = ASCII_LOWER[chunk.data] if lower else chunk.data
    flags = np.zeros(len(data) + 2, dtype=bool)
    flags[1:-1] = inside[data]
    edges = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < len(data))]
    begins = flags[1:-1] & ~flags[:-2]
    begins[edges] = flags[1:-1][edges]
    finishes = flags[1:-1] & ~flags[2:]
    finishes[edges - 1] = flags[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(span_fingerprints(prefix_sums(data), starts, ends), starts, ends,
                 np.searchsorted(starts, chunk.bounds))
