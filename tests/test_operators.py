"""Operator semantics on small tables built here, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsift.functions.distributions import chi_square_tail
from tabsift.functions.numbers import parse_number
from tabsift.operators import cleaning as ops
from tabsift.operators import encoding, lookup, ordering, profile
from tabsift.operators.association import chi_square, label_rates, pearson, rarer_label
from tabsift.operators.impute import fill_value_table, impute
from tabsift.operators.modeling import (
    auc_binned, auc_exact, auc_from_predictions, fit_logistic, keyed_split, predict,
)
from tabsift.plans import cleaning as recipe
from tabsift.plans.spec import ColumnRoles


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_number_text_rule(spark):
    good = {" 5 ": 5.0, "1e3": 1000.0, "+5": 5.0, ".5": 0.5, "5.": 5.0, "-3": -3.0, "1.0": 1.0, "\t7\n": 7.0}
    bad = [" ", "", "NA", "1,234.56", "NaN", "Infinity", "1d", "0x10", "e5", "-"]
    df = one_col(spark, list(good) + bad)
    got = {r["x"]: r["v"] for r in df.select("x", parse_number("x").alias("v")).collect()}
    for text, value in good.items():
        assert got[text] == value, text
    for text in bad:
        assert got[text] is None, text


def test_float_cast_is_nearest_float(spark):
    df = one_col(spark, ["58.02", "0.1"])
    rows = df.select(parse_number("x", "float").alias("f")).collect()
    assert [r["f"] for r in rows] == [float(np.float32(58.02)), float(np.float32(0.1))]


def test_select_columns_ignores_case(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Label string, Contract string, tenure string")
    assert ops.select_columns(df, ["LABEL", "contract", "Tenure"]).columns == ["Label", "Contract", "tenure"]
    assert ops.select_columns(df, ["label", "CONTRACT", "tenure"]).collect() == ops.select_columns(
        df, ["LABEL", "contract", "Tenure"]).collect()


def test_drop_missing_all_and_any(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (" ", "NA")], "p string, q string")
    assert ops.drop_missing(df, "all").count() == 2
    assert ops.drop_missing(df, "any").collect() == [(" ", "NA")]


def test_filter_below_strict_bound(spark):
    df = one_col(spark, ["1.0", "13.9", "-3", "14", "x", None, " 2 "])
    kept = [r["x"] for r in ops.filter_below(df, "x", 14).collect()]
    assert kept == ["1.0", "13.9", "-3", " 2 "]


def test_fill_constant_keeps_values(spark):
    df = one_col(spark, [None, " ", "male"])
    assert [r["x"] for r in ops.fill_constant(df, {"x": "Unknown"}).collect()] == ["Unknown", " ", "male"]


def test_max_is_not_mode(spark):
    df = one_col(spark, ["No", "No", "Yes", None])
    assert [r["x"] for r in impute(df, {"x": "max"}).collect()][-1] == "Yes"
    assert [r["x"] for r in impute(df, {"x": "mode"}).collect()][-1] == "No"
    mixed = one_col(spark, ["Yes", "no", "No ", None])
    assert [r["x"] for r in impute(mixed, {"x": "max"}).collect()][-1] == "no"


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    for strategy in ("max", "mode", "mean"):
        assert [r["x"] for r in impute(df, {"x": strategy}).collect()] == [None, None]


def test_mean_rounding_half_away_from_zero(spark):
    assert [r["x"] for r in impute(one_col(spark, ["1", "2", "2", None]), {"x": "mean"}).collect()][-1] == \
        pytest.approx(1.7, abs=1e-6)
    assert [r["x"] for r in impute(one_col(spark, ["0", "0.5", None]), {"x": "mean"}).collect()][-1] == \
        pytest.approx(0.3, abs=1e-6)
    table = fill_value_table(one_col(spark, ["2480", "2482", None, "NA"]), {"x": "mean"}).collect()[0]
    assert (table["fill_value"], table["n_missing"]) == ("2481.0", 2)


def test_mode_ignores_null_and_takes_smallest_tie(spark):
    df = one_col(spark, ["b", "b", "a", "a", None, None, None])
    assert [r["x"] for r in impute(df, {"x": "mode"}).collect()][-1] == "a"
    exact = one_col(spark, ["1", "1.0", "1.0", None])
    assert [r["x"] for r in impute(exact, {"x": "mode"}).collect()][-1] == "1.0"


def test_mean_fills_unparsable_text(spark):
    df = one_col(spark, ["1", " ", "3"])
    assert [r["x"] for r in impute(df, {"x": "mean"}).collect()] == [1.0, 2.0, 3.0]


def test_cleaning_order_merges_after_identifier_drop(spark):
    df = spark.createDataFrame(
        [("1", "b", "Y"), ("2", "b", "Y"), ("3", None, "Y"), ("4", "z", None)], "id string, x string, Label string"
    )
    roles = ColumnRoles(columns=("id", "x", "Label"), identifier="id", label="Label", numeric=(),
                        categorical=("x",))
    assert recipe.clean_table(df, roles).collect() == [("b", "Y")]


def test_running_totals_paths_agree(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b", "c") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, v long")
    small = ordering.running_totals(df, ["k"], ["v"], partition_by=["g"])
    large = ordering.running_totals(df, ["k"], ["v"], partition_by=["g"], small_rows=0)
    expected = {}
    for g in ("a", "b", "c"):
        acc = 0
        for i in range(300):
            expected[(g, i)] = acc
            acc += (i * 7) % 5
    for out in (small, large):
        got = {(r["g"], r["k"]): r["before_v"] for r in out.collect()}
        assert got == expected


def test_frequency_index_order_and_one_hot(spark):
    df = one_col(spark, ["b", "b", "a", "a", "c"])
    index = encoding.fit_frequency_index(df, ["x"])
    assert index.values("x") == ["a", "b", "c"]
    coded = index.transform(df, ["x"]).select("x", encoding.one_hot("x_idx", index.sizes["x"]).alias("v"))
    got = {r["x"]: r["v"] for r in coded.collect()}
    assert got == {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 0.0]}


def test_large_dictionary_path_matches_small(spark, monkeypatch):
    values = ["hot"] * 400 + [f"id{i:04d}" for i in range(600)] + [f"id{i:04d}" for i in range(0, 600, 3)]
    df = one_col(spark, values)
    small = encoding.fit_frequency_index(df, ["x"])
    expected = {r["x"]: r["x_idx"] for r in small.transform(df, ["x"]).distinct().collect()}
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", 0)
    monkeypatch.setattr(encoding, "LITERAL_MAP", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "SMALL_ROWS", 0)
    large = encoding.fit_frequency_index(df, ["x"])
    assert not large.local
    coded = large.transform(df, ["x"])
    assert coded.count() == len(values)
    assert {r["x"]: r["x_idx"] for r in coded.distinct().collect()} == expected
    assert expected["hot"] == 0.0


def test_label_index_follows_each_row(spark):
    df = spark.createDataFrame([(i, "Yes" if i % 3 == 0 else "No") for i in range(60)], "x int, Label string")
    index = encoding.fit_frequency_index(df.repartition(7), ["Label"])
    out = index.transform(df.repartition(5), ["Label"]).collect()
    assert all((r["Label_idx"] == 1.0) == (r["x"] % 3 == 0) for r in out)
    assert rarer_label(df, "Label") == "Yes"


def test_rarer_label_tie_goes_to_later_text(spark):
    df = one_col(spark, ["No", "Yes"], "Label")
    assert rarer_label(df, "Label") == "Yes"


def test_chi_square_two_by_two(spark):
    rows = [("a", "p")] * 10 + [("a", "q")] * 20 + [("b", "p")] * 20 + [("b", "q")] * 10
    df = spark.createDataFrame(rows, "x string, y string")
    whole = chi_square(df, ["x"], "y").collect()[0]
    assert whole["statistic"] == pytest.approx(20 / 3, rel=1e-6)
    assert whole["dof"] == 1
    assert whole["p_value"] == pytest.approx(math.erfc(math.sqrt(whole["statistic"] / 2)), rel=1e-6)
    assert whole["p_value"] == pytest.approx(0.009823, abs=1e-6)
    slot = chi_square(df, ["x"], "y", per_slot=True).collect()
    assert len(slot) == 1 and slot[0]["statistic"] == pytest.approx(whole["statistic"], rel=1e-9)


def test_chi_square_constant_column(spark):
    df = spark.createDataFrame([("a", "p"), ("a", "q")], "x string, y string")
    row = chi_square(df, ["x"], "y").collect()[0]
    assert (row["statistic"], row["dof"], row["p_value"]) == (0.0, 0, 1.0)


def test_chi_square_of_many_values_and_gaps(spark):
    # 10,001 values seen twice each, once with either label: expected counts are met exactly.
    df = spark.range(20_002).selectExpr("cast(id div 2 as string) AS x", "cast(id % 2 as string) AS y", "cast(null as string) AS z")
    found = {r["feature"]: r for r in chi_square(df, ["x", "z"], "y").collect()}
    assert found["x"]["dof"] == 10_000 and found["x"]["statistic"] == pytest.approx(0, abs=1e-6) and found["x"]["p_value"] == 1.0
    assert (found["z"]["statistic"], found["z"]["dof"], found["z"]["p_value"]) == (0.0, 0, 1.0)
    # Value c meets one label of three only, and rows without value or label don't count.
    pairs = [("a", "p")] * 5 + [("a", "q")] * 4 + [("b", "q")] * 3 + [("b", "r")] * 2 + [("c", "p")] + [(None, "p"), ("a", None)]
    df = spark.createDataFrame(pairs, "x string, y string")
    table = np.array([[5, 4, 0], [0, 3, 2], [1, 0, 0]])

    def statistic(t):
        expected = np.outer(t.sum(1), t.sum(0)) / t.sum()
        return ((t - expected) ** 2 / expected).sum()

    whole = chi_square(df, ["x"], "y").first()
    assert (whole["dof"], whole["statistic"]) == (4, pytest.approx(statistic(table)))
    slots = {r["value"]: r for r in chi_square(df, ["x"], "y", per_slot=True).collect()}
    assert {v: r["slot"] for v, r in slots.items()} == {"a": 0, "b": 1}
    for k, v in enumerate("ab"):
        assert slots[v]["dof"] == 2
        assert slots[v]["statistic"] == pytest.approx(statistic(np.array([table[k], table.sum(0) - table[k]])))


@pytest.mark.parametrize("x,dof,tail", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (23.20925, 10, 0.01), (0, 5, 1), (1, 0, 1)])
def test_chi_square_tail_at_table_values(x, dof, tail):
    assert chi_square_tail(x, dof) == pytest.approx(tail, rel=1e-5)


def test_pearson_small_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0)], "a double, b double, k double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in pearson(df, ["a", "b", "k"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.5) and r[("b", "a")] == pytest.approx(0.5)
    assert r[("a", "k")] is None and r[("k", "k")] is None and r[("a", "a")] == pytest.approx(1.0)
    tri = pearson(df, ["a", "b", "k"], triangle=True).collect()
    assert {(x["col_a"], x["col_b"]) for x in tri} == {("b", "a"), ("k", "a"), ("k", "b")}


def test_pearson_many_columns_with_and_without_nulls(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(200, 8))
    data[:, 3] = data[:, 0] * 2 + rng.normal(size=200) * 0.1
    cols = [f"c{i}" for i in range(8)]
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in data], ", ".join(f"{c} double" for c in cols))
    got = {(x["col_a"], x["col_b"]): x["r"] for x in pearson(df, cols).collect()}
    want = np.corrcoef(data.T)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)
    with_null = df.withColumn("c1", F.when(F.col("c0") > 1.0, None).otherwise(F.col("c1")))
    keep = data[:, 0] <= 1.0
    got = {(x["col_a"], x["col_b"]): x["r"] for x in pearson(with_null, cols).collect()}
    assert got[("c1", "c2")] == pytest.approx(np.corrcoef(data[keep, 1], data[keep, 2])[0, 1], abs=1e-9)
    assert got[("c0", "c2")] == pytest.approx(want[0, 2], abs=1e-9)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    parts = [
        sorted(r["k"] for r in keyed_split(df.repartition(n), seed=250).where("split = 'test'").collect())
        for n in (1, 2, 4)
    ]
    assert parts[0] == parts[1] == parts[2]
    assert 120 < len(parts[0]) < 280


def test_logistic_single_feature_gives_group_rates(spark):
    rows = [([1.0], 1.0 if i == 0 else 0.0) for i in range(4)] + [([0.0], 0.0 if i == 0 else 1.0) for i in range(4)]
    df = spark.createDataFrame(rows * 25, "features array<double>, LabelInd double")
    model = fit_logistic(df, tol=1e-12)
    probs = {tuple(r["features"]): r["probability"] for r in predict(model, df).collect()}
    assert probs[(1.0,)] == pytest.approx(0.25, abs=1e-6)
    assert probs[(0.0,)] == pytest.approx(0.75, abs=1e-6)


def test_auc_forms(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.2), (1.0, 0.4), (1.0, 0.9)], "y double, p double")
    df = df.withColumn("prediction", F.when(F.col("p") > 0.5, 1.0).otherwise(0.0))
    assert auc_from_predictions(df, "y").collect()[0]["auc"] == pytest.approx(0.75)
    assert auc_exact(df, "y", "p").collect()[0]["auc"] == pytest.approx(1.0)
    assert auc_binned(df, "y", "p").collect()[0]["auc"] == pytest.approx(1.0)
    ties = spark.createDataFrame([(0.0, 0.5), (1.0, 0.5), (1.0, 0.7), (0.0, 0.1)], "y double, p double")
    assert auc_exact(ties, "y", "p").collect()[0]["auc"] == pytest.approx((1.5 + 2) / 4)
    one_class = spark.createDataFrame([(1.0, 0.3, 1.0)], "y double, p double, prediction double")
    assert auc_exact(one_class, "y", "p").collect()[0]["auc"] is None
    assert auc_from_predictions(one_class, "y").collect()[0]["auc"] is None


def test_auc_exact_against_pairs_and_distributed_path(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 500).astype(float)
    s = np.round(rng.normal(size=500) + y, 1)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, s)], "y double, s double")
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc_exact(df, "y", "s").collect()[0]["auc"] == pytest.approx(want, rel=1e-12)
    binned = auc_binned(df, "y", "s").collect()[0]["auc"]
    assert binned == pytest.approx(want, rel=0.01)


def test_auc_distributed_running_totals(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_ROWS", 0)
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.2), (1.0, 0.4), (1.0, 0.9), (0.0, 0.4)], "y double, p double")
    # positive 0.4 beats two negatives and ties one (2.5), positive 0.9 beats all three (3): 5.5 of 6 pairs
    assert auc_exact(df, "y", "p").collect()[0]["auc"] == pytest.approx(5.5 / 6)


def test_label_rates_and_profiles(spark):
    df = spark.createDataFrame([("a", "Yes"), ("a", "No"), ("b", "No"), (None, "No")], "x string, Label string")
    rates = {r["value"]: (r["n"], r["n_positive"], r["rate"]) for r in label_rates(df, ["x"], "Label").collect()}
    assert rates == {"a": (2, 1, 0.5), "b": (1, 0, 0.0), None: (1, 0, 0.0)}
    counts = {(r["column"], r["value"]): r["n"] for r in profile.category_profile(df, ["x", "Label"]).collect()}
    assert counts[("x", None)] == 1 and counts[("Label", "No")] == 3
    top = {r["column"]: (r["value"], r["n"]) for r in profile.most_frequent(df).collect()}
    assert top == {"x": ("a", 2), "Label": ("No", 3)}
    nulls = {r["column"]: r["n_null"] for r in profile.null_profile(df).collect()}
    assert nulls == {"x": 1, "Label": 0}
    ranked = profile.value_counts_sorted(df, "x").collect()
    assert [(r["position"], r["value"], r["n"]) for r in ranked] == [(1, None, 1), (2, "b", 1), (3, "a", 2)]


def test_fill_impact_counts_hand_made_rows(spark):
    """Rows made up for the test: the second becomes equal to the first by filling, so its value isn't from a fill alone."""
    raw = spark.createDataFrame(
        [("i1", "b", "1", "Yes"), ("i2", None, "1", "Yes"), ("i3", None, "x", "No"), ("i4", "a", "1", None)],
        "id string, kind string, size string, y string")
    roles = ColumnRoles(columns=("id", "kind", "size", "y"), identifier="id", label="y", numeric=("size",),
                        categorical=("kind",))
    got = {r["column"]: (r["fill_value"], r["n_filled"], r["n_rows"]) for r in recipe.fill_impact(raw, roles).collect()}
    assert got == {"kind": ("b", 1, 2), "size": ("1.0", 1, 2), "y": ("Yes", 0, 2)}


def test_listed_blocks_equal_computed_ones(spark, monkeypatch):
    from tabsift.operators import encoding

    rows = spark.createDataFrame([("a", "u", 1.0, "n"), ("a", "v", 2.0, "n"), ("b", "u", 3.0, "y"), ("c", "u", 4.0, "n")],
                                 "x string, z string, m double, y string")
    others = rows.unionByName(spark.createDataFrame([("d", None, 5.0, "n")], rows.schema))
    encoder = encoding.fit_encoder(rows, "y")
    for unseen in (False, True):
        found = []
        for limit in (encoding.LISTED_BLOCKS, 0):
            monkeypatch.setattr(encoding, "LISTED_BLOCKS", limit)
            found.append(sorted((r["m"], r["features"], r["LabelInd"]) for r in encoder.transform(others, unseen_as_commonest=unseen).collect()))
            monkeypatch.undo()
        assert found[0] == found[1]
        assert found[0][-1][1] == ([1.0, 0.0, 1.0, 5.0] if unseen else [0.0, 0.0, 0.0, 5.0])
    unlabelled = encoder.transform(others.drop("y"))
    assert unlabelled.columns == ["x", "z", "m", "features"] and unlabelled.count() == 5
