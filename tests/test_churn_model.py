"""Scoring with the churn model, and the studies behind it, on small hand-made tables and against plain optimisation."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsift.operators.modeling import split_fraction
from tabsift.plans import churn_model, study, validation
from tabsift.plans import cleaning as recipe
from tabsift.plans.spec import ColumnRoles
from tabsift.plans.subscribers import roles, subscribers

ROLES = ColumnRoles(("id", "plan", "age", "m", "y"), "id", "y", ("m",), ("plan", "age"),
                    {"plan": "max", "age": "mode", "m": "mean"}, {"age": 14.0})
SCHEMA = "id string, plan string, age string, m string, y string"


def raw_rows():
    """Half of plan a's and a quarter of plan b's different subscribers leave; m tells the rows apart and says nothing else."""
    rows = []
    for plan, left in (("a", 2), ("b", 1)):
        for k in range(40):
            rows.append((f"{plan}{k}", plan, "0", str(k // 4), "Yes" if k % 4 < left else "No"))
    rows = [(i, p, str(int(i[1:]) % 4 % 2) if p == "a" else "0", m, y) for i, p, _, m, y in rows]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return churn_model.fit_churn_model(spark.createDataFrame(raw_rows(), SCHEMA), ROLES)


def test_rows_to_score_never_influence_the_model(spark, model):
    labelled = raw_rows()
    unlabelled = [("u1", "a", "0", "3", None), ("u2", "a", "0", "3", None), ("u3", None, "0", "3", None), ("u4", "b", "0", "3", None),
                  ("u5", "new", "99", " ", None), ("u6", "a", "0", None, None), ("u6", "a", "0", None, None)] * 3
    scored = churn_model.score_unlabelled(spark.createDataFrame(labelled + unlabelled, SCHEMA), ROLES)
    assert scored.columns == ["id", "plan", "age", "m", "probability", "predicted_label"]
    rows = scored.collect()
    assert sorted(tuple(r)[:4] for r in rows if r.id != "u3") == sorted(r[:4] for r in unlabelled if r[0] != "u3") and len(rows) == 21
    by_id = {r.id: r for r in rows}
    direct = {r.id: r.probability for r in model.score(spark.createDataFrame(unlabelled, SCHEMA).drop("y")).collect()}
    assert all(math.isclose(by_id[i].probability, p, abs_tol=1e-9) for i, p in direct.items())
    assert by_id["u1"].probability == by_id["u2"].probability
    assert by_id["u3"].probability == by_id["u4"].probability  # the greatest plan fills the gap
    assert all(r.predicted_label == ("Yes" if r.probability > 0.5 else "No") for r in rows)


def test_values_unknown_to_the_model_count_as_the_commonest(spark, model):
    commonest = {c: model.encoder.index.values(c)[0] for c in ("plan", "age")}
    rows = [("new", "unseen", "99", "4"), ("known", commonest["plan"], commonest["age"], "4")]
    first, second = model.score(spark.createDataFrame(rows, "id string, plan string, age string, m string")).collect()
    assert first.probability == second.probability and (first.plan, first.age) == ("unseen", "99")


def test_quality_by_month_counts_first_deliveries_in_utc(spark, model):
    stamp = lambda *at: dt.datetime(*at, tzinfo=dt.timezone.utc)
    files = [(1, "f1", stamp(2026, 1, 31, 23, 59), stamp(2026, 3, 1)), (2, "f2", stamp(2026, 2, 1), stamp(2026, 2, 2)),
             (3, "f1", stamp(2026, 1, 31, 23, 59), stamp(2026, 3, 2)), (4, "f4", stamp(2026, 4, 1), stamp(2026, 4, 2))]
    records = [(1, "a", "0", "1", "Yes"), (1, "a", "0", "1", "No"), (1, "b", "0", "2", "No"), (1, "b", "0", "2", "NA"), (1, "b", "0", "2", None),
               (2, "b", "0", "1", "No"), (2, "b", "0", "1", "No"), (3, "a", "0", "1", "Yes"), (4, "a", "0", "1", "maybe")]
    records = spark.createDataFrame(records, "file_id long, plan string, age string, m string, y string")
    found = churn_model.quality_by_month(
        model, spark.createDataFrame(files, "file_id long, file_name string, exported_at timestamp, received_at timestamp"), records, "y")
    january, february = sorted(found.collect())
    scored = {(r.file_id, r.plan, r.y): r for r in model.score(records).collect()}
    assert (january.month, january.n_rows, january.n_positive) == (dt.date(2026, 1, 1), 3, 1)
    assert math.isclose(january.observed_rate, 1 / 3)
    own = [scored[1, "a", "Yes"], scored[1, "a", "No"], scored[1, "b", "No"]]
    assert math.isclose(january.predicted_rate, sum(r.probability for r in own) / 3)
    right = [r.predicted_label == r.y for r in own]
    assert math.isclose(january.auc, (right[0] + (right[1] + right[2]) / 2) / 2)
    assert (february.month, february.n_rows, february.n_positive, february.auc) == (dt.date(2026, 2, 1), 2, 0, None)


def fit_plain(x, y, penalty):
    """Minimise mean log loss + penalty / 2 * squared coefficients of scaled features by Newton steps."""
    scale = x.std(axis=0, ddof=1)
    x = np.column_stack([np.ones(len(x)), x[:, scale > 0] / scale[scale > 0]])
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return lambda new: np.column_stack([np.ones(len(new)), new[:, scale > 0] / scale[scale > 0]]) @ w > 0


def test_penalties_are_scored_on_held_out_folds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw, r = subscribers(spark, folder), roles(spark, folder)
    rows = {(x.penalty, x.fold): x for x in validation.tune_penalty(raw, r, (0.01, 0.1), 3).collect()}
    cleaned = recipe.clean_table(raw, r)
    encoded = study.cleaned_encoder(cleaned, r).transform(cleaned).select(
        "features", "LabelInd", F.floor(split_fraction(cleaned.columns, study.SEED) * 3)).collect()
    x, y, fold = (np.array([e[k] for e in encoded]) for k in range(3))
    for (penalty, k), row in rows.items():
        assert (row.n_train, row.n_test) == ((fold != k).sum(), (fold == k).sum())
        said = fit_plain(x[fold != k], y[fold != k], penalty)(x[fold == k])
        actual = y[fold == k] == 1
        assert math.isclose(row.auc, (said[actual].mean() + (~said[~actual]).mean()) / 2, abs_tol=0.004)
    means = {p: np.mean([rows[p, k].auc for k in range(3)]) for p in (0.01, 0.1)}
    assert {p for (p, _), row in rows.items() if row.chosen} == {max(means, key=lambda p: (means[p], p))}


def test_forms_of_labelled_rows(spark):
    rows = [("1", "a", "0", "1", "No"), ("2", "a", "0", "1", "No"), ("3", "b", "0", "1.0", "No"), ("4", None, "0", "1", "No"),
            ("5", "a", None, "1", "Yes"), ("6", "a", "0", "1", None), ("7", "a", "17", "x", "Yes")]
    forms = validation.cleaned_forms(spark.createDataFrame(rows, SCHEMA), ROLES).collect()
    # Plan 'b' fills the gap of row 4, which then equals row 3.
    assert sorted(tuple(f) for f in forms) == [
        ("a", "0", 1.0, "No", 2, True), ("a", "0", 1.0, "Yes", 1, False), ("a", "17", 1.0, "Yes", 1, False), ("b", "0", 1.0, "No", 2, True)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ablation_tests_all_variants_on_the_same_rows(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw, r = subscribers(spark, folder), roles(spark, folder)
    rows = {x.variant: x for x in validation.cleaning_ablation(raw, r).collect()}
    assert len({x.n_test for x in rows.values()}) == 1 and len(rows) == 4
    assert rows["full"].n_train + rows["full"].n_test == recipe.clean_table(raw, r).count()
    n = {v: x.n_train for v, x in rows.items()}
    assert n["unfilled"] <= n["full"] <= n["outliers_kept"] and n["full"] <= n["repeats_kept"]
    assert all(0.5 < x.auc < 1 for x in rows.values())


def test_models_share_each_pass_over_the_rows(spark, monkeypatch):
    from tabsift.operators import logistic

    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=2000), rng.normal(size=2000) * 50 + 300, rng.integers(0, 2, 2000)])
    x = np.column_stack([x, 1 - x[:, 2]])  # the last two always add up to one
    y = (rng.random(2000) < 1 / (1 + np.exp(-x[:, 0] + x[:, 2]))).astype(float)
    half = np.arange(2000) % 2
    rows = spark.createDataFrame([(a.tolist(), float(b), 1.0, float(h)) for a, b, h in zip(x, y, half)],
                                 "x array<double>, y double, every double, half double").cache()
    passes, add_up = [], logistic._add_up
    monkeypatch.setattr(logistic, "_add_up", lambda *a: passes.append(1) or add_up(*a))
    fits = [(0.0, 0), (0.1, 0), (0.1, 1)]
    models = logistic.fit_models(rows, fits, 4)
    assert len(passes) <= 8
    for (penalty, part), model in zip(fits, models):
        own = half == 1 if part else half >= 0
        margin = model.intercept + x @ model.coefficients.toArray()
        p = 1 / (1 + np.exp(-margin[own]))
        # At the largest likelihood the penalty's slope balances that of the mean loss.
        slope = x[own].T @ (p - y[own]) / own.sum() + penalty * model.coefficients.toArray() * x[own].var(axis=0, ddof=1)
        assert np.max(np.abs(slope / x.std(axis=0))) < 1e-5 and abs((p - y[own]).mean()) < 1e-5
