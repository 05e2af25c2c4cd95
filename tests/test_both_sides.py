"""Results must not depend on which side of a size threshold the data falls."""

import pytest
from pyspark.sql import functions as F

from tabsift.operators import association, encoding, modeling, ordering


def test_rows_with_a_null_group_keep_their_totals(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 2, 7), ("a", 1, 3)], "g string, k int, v long")
    totals = [sorted(map(tuple, ordering.running_totals(df, ["k"], ["v"], partition_by=["g"], small_rows=n).collect()), key=str)
              for n in (0, 100)]
    assert totals[0] == totals[1] and len(totals[0]) == 3


@pytest.mark.parametrize("rows", [[(float(i), float(i * i % 7)) for i in range(9)], [(1.0, 2.0)], []])
def test_constant_columns_and_short_tables_have_no_correlation(spark, monkeypatch, rows):
    df = spark.createDataFrame(rows, "a double, b double").withColumn("same", F.lit(3.0))
    got = []
    for size in (0, 6):
        monkeypatch.setattr(association, "SMALL_MATRIX", size)
        got.append({(r.col_a, r.col_b): r.r if r.r is None else round(r.r, 9)
                    for r in association.pearson(df, ["a", "b", "same"]).collect()})
    assert got[0] == got[1] and got[0]["same", "same"] is None
    assert (got[0]["a", "a"] == 1.0) == (len(rows) > 1)


def test_short_columns_can_be_listed_beside_a_wide_one(spark, monkeypatch):
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", 10)
    df = spark.createDataFrame([(f"id{i}", "f" if i % 3 else "m") for i in range(50)], "id string, gender string")
    index = encoding.fit_frequency_index(df, ["id", "gender"])
    assert index.values("gender") == ["f", "m"]


def test_binned_area_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "LabelInd double, probability double")
    assert modeling.auc_binned(empty).first()["auc"] is None


def test_encoding_keeps_methods_small_enough_to_compile(spark):
    from tabsift.operators.encoding import fit_encoder

    setting = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(setting)
    rows = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), ("b", 3.0, "y")], "c string, m double, label string")
    encoded = fit_encoder(rows, "label").transform(rows)
    assert int(spark.conf.get(setting)) <= 8_000
    assert sorted(tuple(r.features) for r in encoded.collect()) == [(0.0, 1.0), (1.0, 2.0), (1.0, 3.0)]
