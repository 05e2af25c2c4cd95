import random

import pytest

import plain
from tabsift.llm import repeats


def removed(texts):
    """(n_bytes, n_removed, n_spans, kept bytes) by id, looking every string of 100 bytes up."""
    seen, got = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data) + 1)
        for k in range(len(data) - 99):
            string = data[k:k + 100]
            if string in seen:
                gone[k:k + 100] = b"\x01" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        got[i] = len(data), len(data) - len(kept), sum(g > before for g, before in zip(gone, b"\0" + gone)), kept
    return got


@pytest.fixture(scope="module")
def texts():
    """Invented texts that share passages of about 100 bytes at varied places."""
    rng = random.Random(11)
    texts = plain.invented_texts(80)
    passage = " ".join(texts[i] or "" for i in (1, 2, 3))[:600]
    for i in range(200, 260):
        start, size = rng.randrange(300), rng.randint(80, 250)
        noise = "".join(rng.choices("abcdefgh ", k=rng.randint(0, 40)))
        texts[i] = noise + passage[start:start + size] + noise[::-1]
    return texts | {300: "ab" * 200, 301: "xyz " * 60, 302: "ab" * 90, 303: "q" * 99, 304: "q" * 100, 305: "q" * 101}


@pytest.mark.parametrize("common", [20_000, 3])
def test_removed_bytes(spark, texts, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common)
    monkeypatch.setattr(repeats, "SLICE_ANCHORS", 500 if common == 3 else 4_000_000)
    monkeypatch.setattr(repeats, "GROUP_ANCHORS", 100 if common == 3 else 150_000)
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()}
    want = removed(texts)
    assert {i: (got[i][:3], want[i][:3]) for i in want if got[i] != want[i]} == {}
    assert len(got) == len(texts)


def test_missing_and_shared_identifiers(spark):
    passage = " ".join(f"word{k}" for k in range(30))
    rows = [(1, "one " + passage), (1, passage + " two"), (2, "short"), (2, "other"), (None, passage), (None, "one " + passage)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()]
    want = removed(dict(enumerate(text for _, text in rows)))
    assert sorted(got, key=str) == sorted(((i, *want[k]) for k, (i, _) in enumerate(rows)), key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty).collect() == []


def test_maximal_repeats_have_all_occurrences():
    core = bytes(range(60, 120)) * 2
    occurrence = lambda before, after, place: ((b"<" + before)[::-1], core[:60] + after, place, 0)
    groups = list(repeats.maximal_repeats([
        occurrence(b"left" * 10, core[60:] + b"1", 1), occurrence(b"left" * 10, core[60:] + b"2", 2),
        occurrence(b"Left" * 10, core[60:] + b"3", 3), occurrence(b"", b"other" * 9, 4)]))
    assert [(before, after, sorted(d for d, _ in places)) for before, after, places in groups] == [
        (41, 120, [1, 2]), (3, 120, [1, 2, 3])]


def test_prefix_intervals():
    strings = sorted([b"aab", b"aabc", b"aabd", b"ab", b"b"])
    assert sorted(repeats.prefix_intervals(strings, 1)) == [(1, 0, 3), (3, 0, 2)]
