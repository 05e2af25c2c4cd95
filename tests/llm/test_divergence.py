import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from plain import fold, invented_texts
from tabsift.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compare(rows, least, top):
    counts, langs, holding = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(fold(text))
        counts[lang or "", source or ""].update(words)
        langs[lang or ""].update(words)
        holding[lang or ""].update(set(words))
    found = set()
    for lang, source in counts:
        kept = [w for w, n in holding[lang].items() if n >= least]
        shares = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for w in kept}
        own = shares(counts[lang, source])
        others = {s: sum(abs(own[w] - q) for w, q in shares(counts[lang, s]).items())
                  for held, s in counts if held == lang and s != source}
        whole = shares(langs[lang])
        words = {w: own[w] - whole[w] for w in kept if counts[lang, source][w] and own[w] > whole[w]}
        for part, values, last in (("pair", others, None), ("term", words, top)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
            found |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("slice_bytes,cells", [(1 << 22, 1 << 21), (300, 40)])
def test_equals_plain_counts(spark, monkeypatch, slice_bytes, cells):
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(divergence, "TILE_CELLS", cells)
    texts = [*invented_texts(120).values(), "ab " * 900 + "y" * 5000 + " " + "y" * 5000 + "z"]
    rows = [(t, ["en", "de", None][k % 3], ["a", "b", "", "ü", None][k * k % 5]) for k, t in enumerate(texts)]
    rows += [(None, "fr", "a"), ("!", "fr", "b"), *[("one word", "en", "a")] * 40]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    found = divergence.source_divergence(df, min_documents=4, top_words=6)
    assert {tuple(r) for r in found.collect()} == compare(rows, 4, 6)


def test_no_documents(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(df).count() == 0


def test_words_are_sorted_by_all_their_bytes():
    words = ["b", "a", "same" * 30, "abcdefgh", "abcdefghi", "same" * 30, "a", "é" * 40, "same" * 30 + "x", "abcdefgh"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, lengths = divergence.word_spans(data, np.array([0]))
    order, new = divergence.sort_words(data, starts, lengths)
    assert [words[k] for k in order] == sorted(words, key=str.encode)
    assert new.sum() == len({*words}) and list(order[:2]) == [1, 6]
