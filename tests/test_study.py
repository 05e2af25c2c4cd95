"""The study workflows on the smallest scale: laws of the split and the models, and a Newton check."""

import math
import os
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsift.operators.modeling import fit_logistic, predict
from tabsift.plans import cleaning as recipe
from tabsift.plans import study, study_jobs, table_jobs
from tabsift.plans.subscribers import roles, subscribers
from tabsift.session import materialize, temporary_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_split_is_complete_and_near_weights(spark, folder):
    split = study_jobs.train_test_split(spark, folder)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n = sum(counts.values())
    assert n == table_jobs.clean_table(spark, folder).count()
    assert abs(counts["train"] / n - 0.8) <= 4 * (0.16 / n) ** 0.5
    again = {tuple(r) for r in study_jobs.train_test_split(spark, folder).repartition(3).collect()}
    assert again == {tuple(r) for r in split.collect()}


def test_feature_layouts(spark, folder):
    onehot = study_jobs.encode_onehot(spark, folder)
    slots = study_jobs.feature_slot_map(spark, folder).collect()
    widths = {len(r["features"]) for r in onehot.select("features").collect()}
    assert widths == {len(slots)}
    assert [r["kind"] for r in slots][-3:] == ["numeric"] * 3
    ordinal = study_jobs.encode_ordinal(spark, folder)
    first = ordinal.select("customerID", "features").collect()
    assert {len(r["features"]) for r in first} == {20}
    placeholder = [r["features"][0] for r in first if r["customerID"] == "0000-UNASG"]
    assert placeholder and set(placeholder) == {0.0}


def newton_probabilities(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Maximum-likelihood logistic regression by Newton steps with a pseudo-inverse (collinear columns)."""
    x1 = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x1.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x1 @ w))
        step = np.linalg.pinv(x1.T @ (x1 * (p * (1 - p))[:, None])) @ (x1.T @ (y - p))
        w += step
        if np.max(np.abs(step)) < 1e-10:
            break
    return 1 / (1 + np.exp(-x1 @ w))


def test_logistic_matches_newton(spark, folder):
    r = roles(spark, folder)
    cleaned = recipe.clean_table(subscribers(spark, folder), r)
    encoded = study.cleaned_encoder(cleaned, r).transform(cleaned)
    train = encoded.where(F.col("Contract").isNotNull())
    model = fit_logistic(train, "features", "LabelInd", tol=1e-10, maxIter=500)
    rows = predict(model, train, "features").select("features", "LabelInd", "probability").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["LabelInd"] for r in rows])
    want = newton_probabilities(x, y)
    got = np.array([r["probability"] for r in rows])
    assert np.max(np.abs(got - want)) < 2e-3


def test_compare_preprocessing_laws(spark, folder):
    out = {r["variant"]: r for r in study_jobs.compare_preprocessing(spark, folder).collect()}
    assert set(out) == {"cleaned", "baseline"}
    assert out["cleaned"]["n_train"] + out["cleaned"]["n_test"] == table_jobs.clean_table(spark, folder).count()
    assert out["baseline"]["n_train"] + out["baseline"]["n_test"] == \
        table_jobs.baseline_table(spark, folder).count()
    assert out["cleaned"]["auc"] > 0.5 and out["baseline"]["auc"] > 0.5


def test_association_study_shape(spark, folder):
    rows = study_jobs.association_study(spark, folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r["measure"], []).append(r)
    assert len(by["pearson_numeric"]) == 16 and len(by["pearson_category"]) == 289
    assert all(r["col_a"].startswith("gender=") and r["dof"] == 1 for r in by["chi_square"])


def test_clean_and_profile_writes_side_outputs(spark, folder):
    r = roles(spark, folder)
    cleaned, profiles = study.clean_and_profile(subscribers(spark, folder), r)
    assert cleaned.count() == table_jobs.clean_table(spark, folder).count()
    for name in ("null_profile_raw", "impute_fill_values", "null_profile_cleaned", "null_profile_baseline",
                 "category_profile", "SeniorCitizen_counts_around_filter"):
        assert spark.read.parquet(profiles.tables[name]).count() > 0
    fills = {tuple(x) for x in spark.read.parquet(profiles.tables["impute_fill_values"]).collect()}
    assert fills == {tuple(x) for x in table_jobs.impute_fill_values(spark, folder).collect()}
    around = {tuple(x) for x in spark.read.parquet(profiles.tables["SeniorCitizen_counts_around_filter"]).collect()}
    assert around == {tuple(x) for x in table_jobs.senior_counts_around_filter(spark, folder).collect()}


def upper_gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c = 1 / 1e-300
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        h *= d * c
        if abs(d * c - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def pearson_chi2(pairs: list[tuple]) -> tuple[float, int]:
    n = len(pairs)
    rows, cols, cells = Counter(p[0] for p in pairs), Counter(p[1] for p in pairs), Counter(pairs)
    stat = sum((cells.get((a, b), 0) - rows[a] * cols[b] / n) ** 2 / (rows[a] * cols[b] / n)
               for a in rows for b in cols)
    return stat, (len(rows) - 1) * (len(cols) - 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chi_square_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cleaned = table_jobs.clean_table(spark, folder).collect()
    got = {r["feature"]: r for r in study_jobs.chi_square_columns(spark, folder).collect()}
    for c, r in got.items():
        stat, dof = pearson_chi2([(x[c], x["Label"]) for x in cleaned])
        assert r["dof"] == dof and r["statistic"] == pytest.approx(stat, rel=1e-9, abs=1e-9)
        want_p = 1.0 if dof == 0 else upper_gamma_q(dof / 2, stat / 2)
        assert r["p_value"] == pytest.approx(want_p, rel=1e-6, abs=1e-12)
    slots = study_jobs.chi_square_slots(spark, folder).collect()
    for r in slots:
        stat, dof = pearson_chi2([(x[r["feature"]] == r["value"], x["Label"]) for x in cleaned])
        assert r["dof"] == dof and r["statistic"] == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-6, abs=1e-12)


def test_command_line_runner_writes_a_job(spark, folder, tmp_path):
    from tabsift.__main__ import main

    out = str(tmp_path / "contracts")
    main(["table_jobs.contract_counts_cleaned", folder, out])
    written = {(r["Contract"], r["n"]) for r in spark.read.parquet(out).collect()}
    assert written == {(r["Contract"], r["n"]) for r in table_jobs.contract_counts_cleaned(spark, folder).collect()}


def test_temporary_tables_are_removed(spark, folder):
    with temporary_tables(spark):
        cleaned = table_jobs.clean_table(spark, folder)
        files = cleaned.inputFiles()
        assert cleaned.count() and all(os.path.exists(urlparse(f).path) for f in files)
    assert files and not any(os.path.exists(urlparse(f).path) for f in files)


def test_fit_writes_only_what_it_reads(spark, folder, monkeypatch):
    written = {}

    def noted(df, name="table"):
        written[name] = df.columns
        return materialize(df, name)

    monkeypatch.setattr(study_jobs, "materialize", noted)
    terms = study_jobs.logistic_fit(spark, folder).collect()
    assert written["encoded"] == ["features", "LabelInd"]
    assert [t["slot"] for t in terms] == list(range(-1, len(terms) - 1))
