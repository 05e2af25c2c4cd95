import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tabsift.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  \n", "it's  we'LL\u2003x", "a\x1c\x1d b\x85\u00a0 c", "x" * 5000, " " * 700, "né日本🙂" * 300,
       "<|endoftext|>", "1234567890" * 40, "Mississippi" * 90, "\u200b\ufeff\x00 \x0b"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.encoder(ranks).ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rows = [(i, text, "other") for i, text in enumerate(ODD)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, token_ids string")
    tokens = byte_bpe.with_token_ids(documents, ranks)
    got = tokens.withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert len(got) == len(ODD)
    for r in got:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()
    assert byte_bpe.with_token_ids(documents.limit(0), ranks).collect() == []


def test_joined_halves_equal_direct_merging(ranks, library):
    work, rng = byte_bpe.Encoder(ranks), random.Random(5)
    for _ in range(400):
        data = bytes(rng.choice(b"aaabnthe  s\xc3\xa9-=") for _ in range(rng.randint(1, 300)))
        assert work.encode_tree(data) == work.merge(data) == library._encode_single_piece(data)


def test_ordinary_words_are_joined_from_halves(ranks, library, monkeypatch):
    work, joined = byte_bpe.Encoder(ranks), []
    join = work.join
    monkeypatch.setattr(work, "join", lambda left, right: joined.append(work.decode(left + right)) or join(left, right))
    text = "The lighthouse keeper mistrusted unseaworthiness and counterclockwise staircases. " * 40
    ids = work.encode(text)
    assert ids == library.encode_ordinary(text) and len(ids) > 2 * byte_bpe.LEAF_IDS
    assert b" unseaworthiness" in joined
    assert work.decode(ids) == text.encode()  # halved more than once
