"""Merging deliveries, unifying spellings and recovering values, on small hand-made tables."""

import datetime as dt

from tabsift.operators import lookup, spelling
from tabsift.operators.accounts import fill_from_same_key, same_under_other_keys
from tabsift.plans.deliveries import PLACEHOLDER, merge_deliveries
from tabsift.plans.spec import ColumnRoles

ROLES = ColumnRoles(("id", "a", "y"), "id", "y", (), ("a",))


def hour(n):
    return dt.datetime(2026, 1, 1, n)


def merged(spark, deliveries, lines):
    """Deliveries are (file_id, name, exported at, received at); lines (file_id, line_no, line)."""
    files = spark.createDataFrame([(i, name, "x", hour(e), hour(r)) for i, name, e, r in deliveries],
                                  "file_id long, file_name string, source_system string, exported_at timestamp, received_at timestamp")
    text = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    out = merge_deliveries(files, text, ROLES)
    assert out.current.columns == ["file_id", "line_no", "exported_at", "id", "a", "y"]
    return (sorted((r.id or "", r.a, r.y, r.file_id, r.line_no) for r in out.current.collect()),
            sorted(tuple(r) for r in out.malformed.collect()))


def test_latest_record_of_each_subscriber(spark):
    deliveries = [(1, "f1", 1, 9), (2, "f2", 2, 3), (3, "f3", 2, 4)]
    lines = [(1, 0, "id,a,y"), (1, 1, "k,old,Yes"), (1, 2, "only,1,"), (1, 3, f"{PLACEHOLDER},p,"), (1, 4, f"{PLACEHOLDER},p,"),
             (2, 0, "id,a,y"), (2, 1, "k,first,No"), (2, 2, ",n,"), (2, 3, '" k",spaced,""'), (2, 4, ""), (2, 5, "k,short"),
             (3, 1, "k,tie,No"), (3, 2, 'k,"x,y",'), (3, 3, "k,a,b,c"), (3, 4, f"{PLACEHOLDER},p,")]
    current, malformed = merged(spark, deliveries, lines)
    assert current == [
        ("", "n", None, 2, 2), (" k", "spaced", None, 2, 3), *[(PLACEHOLDER, "p", None, *at) for at in ((1, 3), (1, 4), (3, 4))],
        ("k", "x,y", None, 3, 2), ("only", "1", None, 1, 2)]
    assert malformed == [(2, 5, "k,short"), (3, 3, "k,a,b,c")]
    # Sending a file again changes nothing, and nor does the order in which files arrive.
    again = [(9, n, line) for i, n, line in lines if i == 1]
    assert merged(spark, [*deliveries, (9, "f1", 1, 10)], lines + again) == (current, malformed)
    assert merged(spark, [(i, f, e, 20 - r) for i, f, e, r in deliveries], lines) == (current, malformed)


def test_no_deliveries(spark):
    assert merged(spark, [(1, "f", 1, 1)], [(1, 0, "id,a,y")]) == ([], [])


SPELLINGS = [" Male", "male", "Male", "Male", "F", None, "a  b", "A b", "A b", "a b", "É", "é", "1", "1.0", " ", ""]
UNIFIED = ["Male", "Male", "Male", "Male", "F", None, "A b", "A b", "A b", "A b", "É", "É", "1", "1.0", "", ""]


def test_one_spelling_for_each_value(spark, monkeypatch):
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(SPELLINGS)], "i int, x string, kept string")
    for few, size in ((200, 1 << 20), (0, 1 << 20), (0, -1)):  # as constants, by a broadcast join, by a shuffled join
        monkeypatch.setattr(spelling, "FEW_CHANGES", few)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", size)
        spellings = spelling.fit_spellings(df, ["x"])
        once = spellings.transform(df)
        assert once.columns == df.columns
        assert [(r.x, r.kept) for r in once.orderBy("i").collect()] == list(zip(UNIFIED, SPELLINGS))
        assert [r.x for r in spelling.fit_spellings(once, ["x"]).transform(once).orderBy("i").collect()] == UNIFIED


def test_gaps_are_filled_where_an_account_agrees(spark):
    rows = [("k", "1", None), ("k", None, "b"), ("k", None, "c"), ("k", "1", None), ("K", None, None), (None, None, "z"), (None, "5", None),
            ("one", None, " "), ("one", "1.0", None), ("one", "1", None)]
    df = spark.createDataFrame(rows, "id string, x string, y string")
    filled = fill_from_same_key(df, "id")
    want = [("k", "1", None), ("k", "1", "b"), ("k", "1", "c"), ("k", "1", None), ("K", None, None), (None, None, "z"), (None, "5", None),
            ("one", None, " "), ("one", "1.0", " "), ("one", "1", " ")]
    key = lambda r: tuple(v or "" for v in r)
    assert sorted((tuple(r) for r in filled.collect()), key=key) == sorted(want, key=key)
    assert sorted((tuple(r) for r in fill_from_same_key(filled, "id").collect()), key=key) == sorted(want, key=key)


def test_accounts_held_twice(spark):
    rows = [("b", "1", None), ("a", "1", None), ("a", "1", None), (None, "1", None), ("c", "2", "x"), ("c", "2", "x"), (None, "2", "x"),
            ("B;a", "3", "x"), ("b", "3", "x"), ("b", "3", "X")]
    found = same_under_other_keys(spark.createDataFrame(rows, "id string, x string, y string"), "id")
    assert sorted((r.x, r.y, r.customer_ids, r.n_rows) for r in found.collect()) == [("1", None, ["a", "b"], 4), ("3", "x", ["B;a", "b"], 2)]
