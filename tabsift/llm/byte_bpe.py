"""Byte-level BPE encoding and decoding of text columns, id for id what the rank file's own tokenizer gives.

A text is a tree. Its upper joins lie between matches of the split pattern,
which no merge crosses, so the tokens of both sides are simply concatenated.
Inside one match the two halves are encoded on their own and joined by
encoding a window around the cut anew. The window grows until the pair of
tokens on each of its edges encodes to itself. A token sequence in which every
neighbouring pair encodes to itself is the encoding of the whole text: a first
merge across some border would also happen in that border's pair alone. So
the result equals merging the whole match at once, while no step handles more
than a few tokens.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.llm.selection import send_few_texts_at_a_time

#: How the .tiktoken rank files split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces up to this many bytes are merged directly; longer ones are halved.
LEAF_BYTES = 12
#: So many ids are looked up at a time when decoding; longer runs are halved.
LEAF_IDS = 256
#: Encoded matches a worker remembers: the first it meets, which frequent ones are among (about 120 MB).
REMEMBERED = 600_000
NO_RANK = 1 << 60


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the 50k vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class Encoder(dict):
    """Maps each match of the split pattern to its token ids, encoding it when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of both halves, one after the other."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def __missing__(self, match: str) -> tuple[int, ...]:
        data = match.encode()
        known = self.ranks.get(data)
        ids = tuple(self.encode_tree(data)) if known is None else (known,)
        if len(self) < REMEMBERED and len(data) <= 64:
            self[match] = ids
        return ids

    def encode_tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_tree(data[:half]), self.encode_tree(data[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of both sides' bytes, from the encodings of each."""
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.merge(self.decode(left[-a:] + right[:b]))
            left_moves = a < len(left) and not self.stays(left[-a - 1], window[0])
            right_moves = b < len(right) and not self.stays(window[-1], right[b])
            if not left_moves and not right_moves:
                return left[:-a] + window + right[b:]
            a, b = a << left_moves, b << right_moves

    def stays(self, one: int, other: int) -> bool:
        return self.merge(self.tokens[one] + self.tokens[other]) == [one, other]

    def merge(self, data: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can be merged."""
        rank_of = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs:
            best = min(pairs)
            if best == NO_RANK:
                break
            i = pairs.index(best)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + merged, NO_RANK)
            if i < len(pairs):
                pairs[i] = rank_of(merged + parts[i + 1], NO_RANK)
        return [self.ranks[part] for part in parts]


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as array<int>. NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        work = encoder(ranks)
        return pa.array((work.encode(t.as_py() or "") for t in texts), type=pa.list_(pa.int32()))

    return token_ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for. NULL stands for no bytes."""

    @F.arrow_udf("binary")
    def token_bytes(column: pa.Array) -> pa.Array:
        work, flat = encoder(ranks), column.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array((work.decode(flat[a:b]) for a, b in zip([0, *ends], ends)), type=pa.binary())

    # Without a step between the two, Spark would encode once more to feed this function with fresh ids.
    return token_bytes(F.coalesce(ids, F.array().cast("array<int>")))


def with_token_ids(documents: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All rows and columns of ``documents`` plus the column ``ids``, which replaces one of that name."""
    send_few_texts_at_a_time(documents.sparkSession)
    return documents.withColumn(ids, encode(F.col(text), ranks))
