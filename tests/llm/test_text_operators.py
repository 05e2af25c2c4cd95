"""Operators on word runs against versions that look at one document, or one pair, at a time."""

import pytest
from pyspark.sql import functions as F

import plain
from tabsift.llm import decontamination, line_frequency, quality, shingle_join

SCHEMA = "doc_id long, text string, source string, n_words string, words string"


@pytest.fixture(scope="module")
def texts():
    return plain.invented_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, f"host{i % 3}" if i % 7 else None, "x", "y") for i, t in texts.items()],
                                 SCHEMA).repartition(3)


def test_similar_groups(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents).collect()}
    want = plain.groups(texts)
    assert got == want
    assert len({c for _, c in want.values()}) < len(want) - 5


def test_similar_groups_in_tiles(documents, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 100)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents).collect()}
    assert got == plain.groups(texts)


def test_similar_groups_of_no_documents(documents):
    assert shingle_join.similar_groups(documents.limit(0)).collect() == []


def test_document_measures(documents, texts):
    rows = quality.judge_documents(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain.measures(texts[r.doc_id])
        assert tuple(r[1:6]) == want, (r.doc_id, texts[r.doc_id])
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)
    assert quality.judge_documents(documents.limit(0)).collect() == []


def test_depleted_documents_are_rejected_but_for_the_first(spark):
    menu = "\n".join(f"menu entry {k} " + " ".join(f"w{k}x{j}" for j in range(9)) for k in range(8))
    own = lambda i: " ".join(f"own{i}word{j}" for j in range(60))
    rows = [(i, f"{menu}\nvisit {i}", "a") for i in range(60)] + [(100 + i, f"{own(i)}\nmenu entry", "a") for i in range(9)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i in kept if kept[i]] and {i for i in kept if kept[i]} == {0, *range(100, 109)}


def test_boilerplate_lines(spark):
    rows = [(i, f"Own line {i}\n Cookie notice\nnext {i}", "a") for i in range(20)]
    rows += [(50 + i, "a page saved often\nwith two lines", "a") for i in range(30)]
    rows += [(90, "Cookie notice", "b"), (91, None, "a"), (92, "", None), (93, "cookie notice ", "a")]
    pages = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, boilerplate string")
    cleaned = line_frequency.drop_boilerplate(pages, min_pages=5)
    assert cleaned.columns == [*pages.columns, "n_dropped_lines"]
    got = {r.doc_id: (r.text, r.n_dropped_lines, r.boilerplate) for r in cleaned.collect()}
    assert got[3] == ("Own line 3\nnext 3", 1, "kept")
    assert got[55] == ("a page saved often\nwith two lines", 0, "kept")
    assert got[90][0] == "Cookie notice" and got[91][0] is None and got[92][0] == "" and got[93][:2] == ("", 1)
    assert len(got) == len(rows)
    assert line_frequency.drop_boilerplate(pages.limit(0)).collect() == []


def test_notices_of_one_language_are_boilerplate(spark):
    """An invented site of 600 English, 20 French and 12 German pages, each language with its own notice."""
    notices = ["All rights reserved"] * 600 + ["Tous droits réservés"] * 20 + ["Alle Rechte vorbehalten"] * 12
    rows = [(i, f"Own line {i}\nshared by few {i // 5}\n{notice}", "a") for i, notice in enumerate(notices)]
    cleaned = line_frequency.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {
        i: f"Own line {i}\nshared by few {i // 5}" for i in range(len(rows))}


ITEMS = [("b2", 3), ("a10", 7), ("a10", 9), (None, 11), ("short", "one"), ("none", None), ("blank", "!!"), ("c", "a b c")]


@pytest.mark.parametrize("block_chars", [1 << 20, 200])
def test_benchmark_passages(spark, documents, texts, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    items = [(name, texts[t] if isinstance(t, int) else t) for name, t in ITEMS]
    found = decontamination.find_items(documents, spark.createDataFrame(items, "item_id string, text string").coalesce(1))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_hit, names = plain.passages(texts[r.doc_id], items)
        names = [n for n in names if n != "None"]
        assert (r.n_words, r.n_hit, r["items"], r.n_items) == (n_words, n_hit, names, len(names)), r.doc_id
        assert r.items_sha256 == plain.sha(",".join(names))
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    assert any(r.contaminated for r in rows)


def test_no_items_or_documents(spark, documents):
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_items(documents, items).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.find_items(documents.limit(0), items).collect() == []
