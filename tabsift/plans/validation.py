"""Choices behind the churn model, put to the test: its penalty, and each step of the cleaning recipe.

Rows fall into folds and sides by their own values and the seed, so results do
not depend on how the data is partitioned. The fits of a cross-validation share
each pass over the rows; those of the ablation, whose rows differ, are submitted
from concurrent threads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.operators.logistic import fit_models
from tabsift.operators.modeling import auc_of, fit_logistic, predict, split_fraction
from tabsift.plans import cleaning as recipe
from tabsift.plans import study
from tabsift.plans.spec import ColumnRoles
from tabsift.session import materialize

PENALTIES = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5
#: Fits that run at the same time.
CONCURRENT_FITS = 4


def tune_penalty(raw: DataFrame, roles: ColumnRoles, penalties: tuple[float, ...] = PENALTIES, folds: int = FOLDS) -> DataFrame:
    """``(penalty, fold, n_train, n_test, auc, chosen)`` from cross-validation on the cleaned table.

    For each penalty and fold, a model is fitted on the other folds and scored
    on this one. ``chosen`` marks the penalty with the highest mean ``auc``, ties
    to the larger penalty; a fold with one label only has no ``auc`` and doesn't
    count in the mean.
    """
    cleaned = materialize(recipe.clean_table(raw, roles), "cleaned")
    fold = F.floor(split_fraction(cleaned.columns, study.SEED) * folds).cast("int").alias("fold")
    encoder = study.cleaned_encoder(cleaned, roles)
    encoded = materialize(encoder.transform(cleaned).select("features", study.LABEL_INDEX, fold), "encoded")
    width = len(encoder.slot_map())
    rows = encoded.select("features", study.LABEL_INDEX, *[(F.col("fold") != k).cast("double").alias(f"not_{k}") for k in range(folds)])
    fits = [(p, k) for p in penalties for k in range(folds)]
    models = dict(zip(fits, fit_models(rows, fits, width)))
    scored = encoded.select("fold", study.LABEL_INDEX, *[
        F.coalesce(*[F.when(F.col("fold") == k, models[p, k].prediction(F.col("features"))) for k in range(folds)]).alias(f"said_{i}")
        for i, p in enumerate(penalties)])
    tested = {r["fold"]: r for r in scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), *[auc_of(study.LABEL_INDEX, f"said_{i}").alias(f"auc_{i}") for i in range(len(penalties))]).collect()}
    total = sum(r["n"] for r in tested.values())
    runs = [(p, k, tested[k]["n"], tested[k][f"auc_{penalties.index(p)}"]) if k in tested else (p, k, 0, None) for p, k in fits]
    scores = {p: [auc for penalty, _, _, auc in runs if penalty == p and auc is not None] for p in penalties}
    chosen = max(penalties, key=lambda p: (fmean(scores[p]) if scores[p] else -1.0, p))
    return raw.sparkSession.createDataFrame(
        [(p, k, total - n_test, n_test, auc, p == chosen) for p, k, n_test, auc in runs],
        "penalty double, fold int, n_train bigint, n_test bigint, auc double, chosen boolean")


def cleaned_forms(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """The different rows that filling and conversion make of the labelled rows.

    ``_rows`` says how many labelled rows became each of them, and ``_unfilled``
    whether one of these lacked nothing.
    """
    labelled = raw.where(F.col(roles.label).isNotNull()).drop(roles.identifier)
    fills = recipe.fit_fills(materialize(recipe.labelled_distinct(raw, roles), "labelled_distinct"), roles)
    unfilled = F.lit(True)
    for c in labelled.columns:
        unfilled = unfilled & ~fills.fills_cell(c)
    return fills.transform(labelled.withColumn("_whole", unfilled)).groupBy(*labelled.columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_or("_whole").alias("_unfilled"))


def cleaning_ablation(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """``(variant, n_train, n_test, auc)``: the model's score with one cleaning step left out at a time.

    All variants are tested on the same rows, different cleaned rows of which no
    variant trains on any. ``full`` trains on the recipe's rows, ``outliers_kept``
    also on those above the bounds, ``repeats_kept`` on every labelled row
    however often it occurs, and ``unfilled`` only on rows that were complete.
    Dictionaries come from a variant's training and test rows together, and
    class 1 is always the cleaned table's rarer label.
    """
    forms = materialize(study.split_rows(cleaned_forms(raw, roles), key=[c for c in raw.columns if c != roles.identifier]), "forms")
    train, test = (forms.where(F.col("split") == side) for side in ("train", "test"))
    train_bounded, test = recipe.apply_bounds(train, roles), recipe.apply_bounds(test, roles)
    rarer = study.rarer_label(recipe.apply_bounds(forms, roles), roles.label)
    once = F.lit(1).cast("long")
    variants = {
        "full": (train_bounded, once), "outliers_kept": (train, once), "repeats_kept": (train_bounded, F.col("_rows")),
        "unfilled": (train_bounded.where("_unfilled"), once)}

    def run(variant: str) -> study.BranchRun:
        rows, weight = variants[variant]
        both = rows.withColumn("_weight", weight).unionByName(test.withColumn("_weight", once))
        encoded = study.cleaned_encoder(both.drop("_rows", "_unfilled", "_weight", "split"), roles).transform(both).select(
            "features", "_weight", "split", (F.col(roles.label) == rarer).cast("double").alias("actual"))
        encoded = materialize(encoded, "encoded")
        training = encoded.where(F.col("split") == "train")
        model = fit_logistic(training, "features", "actual", weight="_weight")
        n_test, auc = predict(model, encoded.where(F.col("split") == "test")).agg(
            F.count(F.lit(1)), auc_of("actual", "prediction")).first()
        return study.BranchRun(variant, training.agg(F.sum("_weight")).first()[0], n_test, auc)

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        return study.metrics_frame(raw.sparkSession, list(pool.map(run, variants)))
