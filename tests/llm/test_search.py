import math
import re
from collections import Counter

from plain import fold, invented_texts
from tabsift.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def rank(texts, queries, top):
    held = {i: Counter(TERM.findall(fold(t))) for i, t in texts.items()}
    held = {i: c for i, c in held.items() if c}
    total, df = sum(c.total() for c in held.values()), Counter(w for c in held.values() for w in c)
    found = set()
    for name, text in queries.items():
        scores = {}
        for i, c in held.items():
            m = 100 - 50 + 50 * c.total() * len(held) // total
            scores[i] = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                            for w in {*TERM.findall(fold(text))} if w in c)
        best = sorted((i for i, s in scores.items() if s > 0), key=lambda i: (-scores[i], i))[:top]
        found |= {(name, k, i, scores[i]) for k, i in enumerate(best, 1)}
    return found


def test_ranking_equals_scoring_each_document(spark, monkeypatch):
    texts = invented_texts(150)
    texts |= {1000 + i: "Equal words 7 Été" for i in range(30)} | {2000: "word " * 3000 + "x" * 9000}
    queries = {i: texts[i] for i in range(20)} | {900: "equal été", 901: "", 902: None, 903: "nowhere", 904: "x" * 9000 + " ra the 7"}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([*queries.items()], "item_id int, text string")
    expected = rank(texts, queries, 7)
    assert {tuple(r) for r in search.rank_documents(documents, items, top=7).collect()} == expected
    for name, value in (("BLOCK_CHARS", 900), ("QUERY_TILE", 3), ("DOCUMENT_TILE", 11), ("TERM_TILE", 5), ("PIECE_BYTES", 50)):
        monkeypatch.setattr(search, name, value)
    assert {tuple(r) for r in search.rank_documents(documents, items, top=7).collect()} == expected


def test_odd_identifiers_and_empty_tables(spark):
    documents = spark.createDataFrame([("b", "ra"), ("a", "ra"), (None, "ra ra"), ("a", "ra"), ("c", "st")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "ra"), ("q", "no"), (None, "st"), (None, "st")], "item_id string, text string")
    ranked = search.rank_documents(documents, items)
    assert sorted((r.item_id or "", r.rank, r.doc_id) for r in ranked.collect()) == [("", 1, "c"), ("q", 1, "a"), ("q", 2, "a"), ("q", 3, "b")]
    assert search.rank_documents(documents.limit(0), items).count() == 0
    none = search.rank_documents(documents, items.limit(0))
    assert none.count() == 0 and none.columns == ["item_id", "rank", "doc_id", "score"]
