"""CSV parsing and extract validation against Python's csv module and hand-built deliveries."""

import csv
import re
import os
import tempfile

import pytest

from tabsift.operators.extracts import extract_inventory, null_profile_by_source, parsed_rows
from tabsift.plans import extract_jobs
from tabsift.plans.subscribers import roles
from tabsift.sources.csv_text import parse_csv_lines, read_csv, write_csv
from tabsift.sources.tables import read_table


def sortable(row) -> tuple:
    return tuple((v is not None, v or "") for v in row)


def python_fields(line: str, width: int) -> tuple:
    fields = next(csv.reader([line])) if line else []
    fields = (fields + [None] * width)[:width]
    return tuple(None if f == "" else f for f in fields)


def test_line_parser_semantics(spark):
    lines = spark.createDataFrame(
        [(1, 0, "a,b,c"), (1, 1, "1,,x"), (1, 2, '2," ",""'), (1, 3, "3"), (1, 4, "4,NA,y,z"),
         (1, 5, ""), (1, 6, ' a ,"b,c", d')],
        "file_id long, line_no long, line string",
    )
    out = parse_csv_lines(lines, ["a", "b", "c"], keep=["line_no"]).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in out] == [
        ("1", None, "x"), ("2", " ", None), ("3", None, None), ("4", "NA", "y"), (" a ", "b,c", " d"),
    ]
    nulls = {c: sum(1 for r in out[:4] if r[c] is None) for c in "abc"}
    assert nulls == {"a": 0, "b": 2, "c": 2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    columns = list(roles(spark, folder).columns)
    got = {(r["file_id"], r["line_no"]): tuple(r)[2:] for r in extract_jobs.csv_scan(spark, folder).collect()}
    lines = read_table(spark, folder, "export_lines").collect()
    want = {
        (r["file_id"], r["line_no"]): python_fields(r["line"], len(columns))
        for r in lines if r["line_no"] > 0 and r["line"] != ""
    }
    assert got == want


def test_file_reader_matches_line_parser(spark, data_root):
    folder = f"{data_root}/sf0.001"
    columns = list(roles(spark, folder).columns)
    lines = read_table(spark, folder, "export_lines")
    target = tempfile.mkdtemp(prefix="extract-files-", dir="/tmp")
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
     .select("file_id", "line").write.partitionBy("file_id").text(f"{target}/landing"))
    from_files = sorted((tuple(r) for r in read_csv(spark, f"{target}/landing", columns).collect()), key=sortable)
    from_lines = sorted((tuple(r) for r in parsed_rows(lines, columns, keep=()).collect()), key=sortable)
    assert from_files == from_lines


def test_csv_round_trip(spark):
    rows = [("a", None, " x "), ("b,c", "NA", None), ("d", "1,234.56", "e")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    target = os.path.join(tempfile.mkdtemp(prefix="csv-round-trip-", dir="/tmp"), "out")
    write_csv(df, target)
    got = sorted((tuple(r) for r in read_csv(spark, target, ["p", "q", "r"]).collect()), key=sortable)
    assert got == sorted(rows, key=sortable)


def test_inventory_on_made_up_deliveries(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [(1, "s/a.csv", "x", t, t), (2, "s/b.csv", "y", t, t + dt.timedelta(hours=1)),
         (3, "s/a.csv", "x", t, t + dt.timedelta(days=3)), (4, "s/c.csv", "y", t, t)],
        "file_id long, file_name string, source_system string, exported_at timestamp, received_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 0, "p,q"), (1, 1, "1,2"), (1, 2, "1"), (1, 3, '"1,5",2,3'), (1, 4, ""),
         (2, 0, "p,Q"), (2, 1, "1,2"), (3, 0, "p,q"), (3, 1, "1,2"), (3, 2, "1"), (3, 3, '"1,5",2,3')],
        "file_id long, line_no long, line string",
    )
    inv = {r["file_id"]: r for r in extract_inventory(files, lines, ["p", "q"]).collect()}
    assert [inv[1][c] for c in ("header_ok", "n_data_lines", "n_short", "n_long", "is_redelivery")] == \
        [True, 3, 1, 1, False]
    assert (inv[2]["header_ok"], inv[3]["is_redelivery"]) == (False, True)
    assert [inv[4][c] for c in ("header_ok", "n_data_lines", "n_short", "n_long")] == [False, 0, 0, 0]
    prof = {(r["source_system"], r["column"]): (r["n_rows"], r["n_null"])
            for r in null_profile_by_source(files, lines, ["p", "q"]).collect()}
    assert prof[("x", "q")] == (6, 2) and prof[("y", "p")] == (1, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_jobs_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    columns = list(roles(spark, folder).columns)
    system = {r["file_id"]: r["source_system"] for r in read_table(spark, folder, "export_files").collect()}
    parsed = [(r["file_id"], python_fields(r["line"], len(columns)))
              for r in read_table(spark, folder, "export_lines").collect() if r["line_no"] > 0 and r["line"] != ""]
    parsed = [(system[f], dict(zip(columns, v))) for f, v in parsed if f in system]
    got = {r["source_system"]: r for r in extract_jobs.label_share_by_source(spark, folder).collect()}
    for s in set(x[0] for x in parsed):
        mine = [row for src, row in parsed if src == s]
        labelled = [row for row in mine if row["Label"] not in (None, "NA")]
        assert got[s]["positive_label"] == "Yes"
        assert (got[s]["n_rows"], got[s]["n_unlabelled"]) == (len(mine), len(mine) - len(labelled))
        assert got[s]["positive_share"] == pytest.approx(
            sum(row["Label"] == "Yes" for row in labelled) / len(labelled))
    number = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
    want = {}
    for s, row in parsed:
        for c in ("tenure", "MonthlyCharges", "TotalCharges"):
            v = row[c]
            if v is not None and not number.fullmatch(v):
                want[(s, c, v)] = want.get((s, c, v), 0) + 1
    got = {(r["source_system"], r["column"], r["value"]): r["n"]
           for r in extract_jobs.unparsable_numeric_by_source(spark, folder).collect()}
    assert got == want
