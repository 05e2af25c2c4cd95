"""The churn study as workflows over the two branches.

* cleaned branch: :func:`tabsift.plans.cleaning.clean_table`, one-hot
  category blocks (table order, label left out, single-valued columns add no
  slots) followed by the measures;
* baseline branch: complete raw rows, raw category indices with the
  identifier in slot 0, then the measures (no one-hot expansion).

In both, encoders are fitted on all of the branch's rows before the split,
class 1 is the branch's rarer label, the split is keyed on row content
(about 80/20, seed 250) and the model is unregularised logistic regression.
The branches use different rows and encodings, so their scores compare the
whole preprocessing, not one step of it.

Workflows persist a branch once, fit and score it, gather only the few metric
rows, release the cache and hand the metrics back as a small DataFrame.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.operators.association import chi_square, pearson, rarer_label
from tabsift.operators.encoding import Encoder, FrequencyIndex, fit_encoder, fit_frequency_index
from tabsift.operators.modeling import auc_exact, auc_from_predictions, fit_logistic, keyed_split, predict
from tabsift.operators.profile import category_profile, null_profile, value_counts_sorted
from tabsift.plans import cleaning as recipe
from tabsift.plans.spec import ColumnRoles
from tabsift.session import checkpoint_dir, materialize

SEED = 250
WEIGHTS = (0.8, 0.2)
LABEL_INDEX = "LabelInd"
METRICS_SCHEMA = "variant string, n_train bigint, n_test bigint, auc double"


def cleaned_encoder(cleaned: DataFrame, roles: ColumnRoles) -> Encoder:
    cats = [c for c in cleaned.columns if c in roles.features_text]
    nums = [c for c in cleaned.columns if c in roles.numeric]
    return fit_encoder(cleaned, roles.label, "onehot", cats, nums)


def baseline_encoder(baseline: DataFrame, roles: ColumnRoles) -> Encoder:
    cats = [c for c in baseline.columns if (c in roles.features_text or c == roles.identifier)]
    nums = [c for c in baseline.columns if c in roles.numeric]
    return fit_encoder(baseline, roles.label, "ordinal", cats, nums)


def split_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Add ``split`` ('train'/'test') keyed on the row's own values and the seed."""
    return keyed_split(df, WEIGHTS, SEED, key=key)


@dataclass
class BranchRun:
    variant: str
    n_train: int
    n_test: int
    auc: float | None


#: Area under the curve by the column it scores: the 0/1 prediction or the probability.
SCORES = {"prediction": auc_from_predictions, "probability": auc_exact}


def run_branch(df: DataFrame, encoder: Encoder, variant: str, score: str = "prediction") -> BranchRun:
    """Encode, split, fit on train rows and score test rows of one branch."""
    encoded = split_rows(encoder.transform(df), key=list(df.columns)).select("features", LABEL_INDEX, "split")
    encoded = materialize(encoded, "encoded")
    counts = {r["split"]: r["n"] for r in encoded.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = fit_logistic(encoded.where(F.col("split") == "train"), "features", LABEL_INDEX)
    scored = predict(model, encoded.where(F.col("split") == "test"), "features")
    auc = SCORES[score](scored, LABEL_INDEX, score).first()["auc"]
    return BranchRun(variant, counts.get("train", 0), counts.get("test", 0), auc)


def metrics_frame(spark, runs: list[BranchRun]) -> DataFrame:
    rows = [(r.variant, r.n_train, r.n_test, r.auc) for r in runs]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def model_cleaned(raw: DataFrame, roles: ColumnRoles, score: str = "prediction") -> BranchRun:
    """Persist the cleaned table once; the encoder fit, the encoding and the fit all read it."""
    cleaned = recipe.clean_table(raw, roles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return run_branch(cleaned, cleaned_encoder(cleaned, roles), "cleaned", score)
    finally:
        cleaned.unpersist()


def model_baseline(raw: DataFrame, roles: ColumnRoles, score: str = "prediction") -> BranchRun:
    baseline = recipe.baseline_table(raw, roles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return run_branch(baseline, baseline_encoder(baseline, roles), "baseline", score)
    finally:
        baseline.unpersist()


def compare_preprocessing(raw: DataFrame, roles: ColumnRoles, score: str = "prediction") -> list[BranchRun]:
    """Both branches from the same raw rows, fitted concurrently.

    The branches share nothing but the input, and an iterative fit runs many
    small jobs; submitting both from two threads lets the scheduler overlap them.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        cleaned = pool.submit(model_cleaned, raw, roles, score)
        baseline = pool.submit(model_baseline, raw, roles, score)
        return [cleaned.result(), baseline.result()]


def text_index(cleaned: DataFrame, roles: ColumnRoles) -> FrequencyIndex:
    """Frequency dictionaries of every text column of the cleaned table (label included)."""
    return fit_frequency_index(cleaned, [c for c in cleaned.columns if c in roles.text], suffix="__idx")


def with_label_index(
    cleaned: DataFrame, label: str, name: str = LABEL_INDEX, index: FrequencyIndex | None = None
) -> DataFrame:
    """Each row with the frequency index of its own label (no positional zip)."""
    index = index or fit_frequency_index(cleaned, [label], suffix="__idx")
    coded = index.transform(cleaned, [label])
    return coded.select(*cleaned.columns, F.col(label + index.suffix).alias(name))


def corr_numeric(
    cleaned: DataFrame, roles: ColumnRoles, triangle: bool = False, index: FrequencyIndex | None = None
) -> DataFrame:
    """Pearson matrix of the measures and the label index (named after the label)."""
    coded = with_label_index(cleaned, roles.label, "__label_index", index)
    cols = [c for c in cleaned.columns if c in roles.numeric]
    df = coded.select(*cols, F.col("__label_index").alias(roles.label))
    return pearson(df, [*cols, roles.label], triangle=triangle)


def corr_categorical(
    cleaned: DataFrame, roles: ColumnRoles, triangle: bool = False, index: FrequencyIndex | None = None
) -> DataFrame:
    """Pearson matrix of the frequency indices of the category columns and the label (label last)."""
    cols = [c for c in cleaned.columns if c in roles.features_text] + [roles.label]
    index = index or fit_frequency_index(cleaned, cols, suffix="__idx")
    coded = index.transform(cleaned, cols).select(*[F.col(c + index.suffix).alias(c) for c in cols])
    return pearson(coded, cols, triangle=triangle)


def chi_square_slots(
    cleaned: DataFrame, roles: ColumnRoles, columns: list[str] | None = None, index: FrequencyIndex | None = None
) -> DataFrame:
    cols = columns or [c for c in cleaned.columns if c in roles.features_text]
    return chi_square(cleaned, cols, roles.label, per_slot=True, index=index)


def chi_square_columns(cleaned: DataFrame, roles: ColumnRoles, index: FrequencyIndex | None = None) -> DataFrame:
    cols = [c for c in cleaned.columns if c in roles.features_text]
    return chi_square(cleaned, cols, roles.label, per_slot=False, index=index)


def association_study(cleaned: DataFrame, roles: ColumnRoles, chi_column: str = "gender") -> DataFrame:
    """Chi-square of one column per slot, numeric and category correlations, as one long table.

    One set of dictionaries serves all three parts, which run concurrently.
    """
    index = text_index(cleaned, roles)
    with ThreadPoolExecutor(max_workers=3) as pool:
        chi_part = pool.submit(chi_square_slots, cleaned, roles, [chi_column], index)
        numeric_part = pool.submit(corr_numeric, cleaned, roles, False, index)
        category_part = pool.submit(corr_categorical, cleaned, roles, False, index)
        chi = chi_part.result().select(
            F.lit("chi_square").alias("measure"),
            F.concat(F.lit(chi_column + "="), F.col("value")).alias("col_a"),
            F.lit(roles.label).alias("col_b"),
            F.col("statistic").alias("value"),
            "dof",
            "p_value",
        )
        numeric, category = numeric_part.result(), category_part.result()

    def corr_rows(df: DataFrame, measure: str) -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure"), "col_a", "col_b", F.col("r").alias("value"),
            F.lit(None).cast("int").alias("dof"), F.lit(None).cast("double").alias("p_value"),
        )

    return chi.unionByName(corr_rows(numeric, "pearson_numeric")).unionByName(
        corr_rows(category, "pearson_category")
    )


@dataclass
class Profiles:
    """Side outputs of the profiling and cleaning flow, each written as a table."""

    folder: str
    tables: dict[str, str] = field(default_factory=dict)


def _study_folder(spark) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/study-{uuid.uuid4().hex}"


def _write(df: DataFrame, folder: str, name: str, profiles: Profiles) -> None:
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    profiles.tables[name] = path


def clean_and_profile(raw: DataFrame, roles: ColumnRoles, folder: str | None = None) -> tuple[DataFrame, Profiles]:
    """Profile and clean; side outputs go to ``folder`` (default: a new folder under the checkpoint folder).

    Returns the cleaned table and where each side output was written: raw
    null profile, fill values, null profiles of both branches, category counts
    before the outlier filter and value counts around each bounded column's
    filter. The recipe's checkpointed stages are shared by all of them.
    """
    spark = raw.sparkSession
    folder = folder or _study_folder(spark)
    profiles = Profiles(folder)
    _write(null_profile(raw), folder, "null_profile_raw", profiles)
    stages = recipe.cleaning_stages(raw, roles)
    _write(recipe.fill_values(stages.deduplicated, roles), folder, "impute_fill_values", profiles)
    _write(null_profile(stages.imputed), folder, "null_profile_cleaned", profiles)
    _write(null_profile(recipe.baseline_table(raw, roles)), folder, "null_profile_baseline", profiles)
    _write(category_profile(stages.imputed, roles.text), folder, "category_profile", profiles)
    for c in roles.upper_bounds:
        before = value_counts_sorted(stages.imputed, c).select(F.lit("before").alias("stage"), "*")
        after = value_counts_sorted(stages.cleaned, c).select(F.lit("after").alias("stage"), "*")
        _write(before.unionByName(after), folder, f"{c}_counts_around_filter", profiles)
    return stages.cleaned, profiles


def full_study(raw: DataFrame, roles: ColumnRoles, folder: str | None = None) -> tuple[list[BranchRun], Profiles]:
    """Profile and clean, test association, then train and score both branches, in this order."""
    spark = raw.sparkSession
    folder = folder or _study_folder(spark)
    cleaned, profiles = clean_and_profile(raw, roles, folder)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(association_study(cleaned, roles), folder, "association_study", profiles)
        cleaned_run = run_branch(cleaned, cleaned_encoder(cleaned, roles), "cleaned")
    finally:
        cleaned.unpersist()
    runs = [cleaned_run, model_baseline(raw, roles)]
    _write(metrics_frame(spark, runs), folder, "compare_preprocessing", profiles)
    return runs, profiles
