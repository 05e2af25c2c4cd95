"""Named jobs for encoding, association and modelling of the subscriber study.

Each takes ``(spark, folder)`` and returns a DataFrame. Jobs that fit models
run their Spark jobs when called and return the small metric table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.encoding import assemble, fit_frequency_index, one_hot
from tabsift.operators.modeling import auc_binned, auc_exact, auc_from_predictions, fit_logistic, predict
from tabsift.operators.extracts import parsed_rows
from tabsift.plans import churn_model, study, validation
from tabsift.plans import cleaning as recipe
from tabsift.plans.subscribers import EXPORT_FILES, EXPORT_LINES, roles, subscribers
from tabsift.session import materialize
from tabsift.sources.tables import read_table


def _cleaned(spark: SparkSession, folder: str):
    """The cleaned table, written once for the several reads that a dictionary and its use take."""
    r = roles(spark, folder)
    return materialize(recipe.clean_table(subscribers(spark, folder), r), "cleaned"), r


def _baseline(spark: SparkSession, folder: str):
    r = roles(spark, folder)
    return recipe.baseline_table(subscribers(spark, folder), r), r


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency dictionaries ``(column, value, n, idx)`` of every text column of the cleaned table."""
    cleaned, r = _cleaned(spark, folder)
    cols = [c for c in cleaned.columns if c in r.text]
    return fit_frequency_index(cleaned, cols).dictionary


def index_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of the identifier over the baseline table, built without gathering its values."""
    baseline, r = _baseline(spark, folder)
    return fit_frequency_index(baseline, [r.identifier]).dictionary.select("value", "n", "idx")


def one_hot_contract_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Contract and payment method of each cleaned row with their one-hot arrays (last value dropped)."""
    cleaned, _ = _cleaned(spark, folder)
    cols = ["Contract", "PaymentMethod"]
    index = fit_frequency_index(cleaned, cols)
    coded = index.transform(cleaned, cols)
    return coded.select(*cols, *[one_hot(c + "_idx", index.sizes[c]).alias(c + "_vec") for c in cols])


def assemble_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline identifier with its three measures as one feature array, in the given order."""
    baseline, r = _baseline(spark, folder)
    return baseline.select(r.identifier, assemble(list(r.numeric)).alias("features"))


def encode_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with ``features`` (one-hot blocks, then measures) and ``LabelInd``."""
    cleaned, r = _cleaned(spark, folder)
    return study.cleaned_encoder(cleaned, r).transform(cleaned)


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline table with ``features`` and ``LabelInd``.

    ``features`` has 20 slots: the category indices, identifier first, then the measures.
    """
    baseline, r = _baseline(spark, folder)
    return study.baseline_encoder(baseline, r).transform(baseline)


def with_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with each row's own label index (most frequent label 0.0)."""
    cleaned, r = _cleaned(spark, folder)
    return study.with_label_index(cleaned, r.label)


def feature_slot_map(spark: SparkSession, folder: str) -> DataFrame:
    """What each slot of the cleaned branch's feature vector stands for."""
    cleaned, r = _cleaned(spark, folder)
    slots = study.cleaned_encoder(cleaned, r).slot_map()
    return spark.createDataFrame(slots, "slot int, column string, value string, kind string")


def chi_square_gender(spark: SparkSession, folder: str) -> DataFrame:
    """``(slot, value, statistic, dof, p_value)``: one chi-square test per one-hot slot of gender against the label."""
    cleaned, r = _cleaned(spark, folder)
    return study.chi_square_slots(cleaned, r, ["gender"]).select("slot", "value", "statistic", "dof", "p_value")


def chi_square_columns(spark: SparkSession, folder: str) -> DataFrame:
    """``(feature, statistic, dof, p_value)``: one chi-square test per category column against the label."""
    cleaned, r = _cleaned(spark, folder)
    return study.chi_square_columns(cleaned, r).select("feature", "statistic", "dof", "p_value")


def chi_square_slots(spark: SparkSession, folder: str) -> DataFrame:
    """``(feature, slot, value, statistic, dof, p_value)``: per-slot tests of every category column."""
    cleaned, r = _cleaned(spark, folder)
    return study.chi_square_slots(cleaned, r).select("feature", "slot", "value", "statistic", "dof", "p_value")


def corr_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """``(col_a, col_b, r)``: Pearson matrix of the three measures and the label index, 16 ordered pairs."""
    cleaned, r = _cleaned(spark, folder)
    return study.corr_numeric(cleaned, r)


def corr_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """``(col_a, col_b, r)``: Pearson matrix of the 17 category indices (label last), 289 ordered pairs."""
    cleaned, r = _cleaned(spark, folder)
    return study.corr_categorical(cleaned, r)


def corr_numeric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The strict lower triangle of the numeric correlation matrix (6 pairs)."""
    cleaned, r = _cleaned(spark, folder)
    return study.corr_numeric(cleaned, r, triangle=True)


def corr_categorical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The strict lower triangle of the category-index correlation matrix (136 pairs)."""
    cleaned, r = _cleaned(spark, folder)
    return study.corr_categorical(cleaned, r, triangle=True)


def association_study(spark: SparkSession, folder: str) -> DataFrame:
    """``(measure, col_a, col_b, value, dof, p_value)``: gender chi-square per slot and both correlation matrices."""
    cleaned, r = _cleaned(spark, folder)
    return study.association_study(cleaned, r)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row tagged 'train' or 'test' (about 80/20, seed 250) by its own values."""
    return study.split_rows(recipe.clean_table(subscribers(spark, folder), roles(spark, folder)))


def _label_index(cleaned: DataFrame, label: str) -> DataFrame:
    return study.with_label_index(cleaned, label, study.LABEL_INDEX)


def auc_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced accuracy of the stand-in prediction 'Contract is Month-to-month' against the label."""
    cleaned, r = _cleaned(spark, folder)
    df = _label_index(cleaned, r.label).withColumn(
        "prediction", F.when(F.col("Contract") == "Month-to-month", 1.0).otherwise(0.0)
    )
    return auc_from_predictions(df, study.LABEL_INDEX, "prediction")


def auc_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the stand-in score -tenure against the label."""
    cleaned, r = _cleaned(spark, folder)
    return auc_exact(_label_index(cleaned, r.label), study.LABEL_INDEX, -F.col("tenure"))


def auc_probability_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of MonthlyCharges / (1 + tenure) from at most 1000 quantile bins."""
    cleaned, r = _cleaned(spark, folder)
    score = F.col("MonthlyCharges").cast("double") / (1.0 + F.col("tenure").cast("double"))
    return auc_binned(_label_index(cleaned, r.label), study.LABEL_INDEX, score, bins=1000)


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model of the cleaned branch as ``(term, coefficient)``: intercept, then one per slot."""
    cleaned, r = _cleaned(spark, folder)
    encoder = study.cleaned_encoder(cleaned, r)
    encoded = study.split_rows(encoder.transform(cleaned), key=list(cleaned.columns))
    train = materialize(encoded.where(F.col("split") == "train").select("features", study.LABEL_INDEX), "encoded")
    model = fit_logistic(train, "features", study.LABEL_INDEX)
    names = [f"{c}={v}" if v is not None else c for _, c, v, _ in encoder.slot_map()]
    rows = [("intercept", -1, float(model.intercept))]
    rows += [(n, i, float(w)) for i, (n, w) in enumerate(zip(names, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, slot int, coefficient double")


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out cleaned rows with the class-1 probability and 0/1 prediction of the fitted model."""
    cleaned, r = _cleaned(spark, folder)
    encoder = study.cleaned_encoder(cleaned, r)
    encoded = materialize(study.split_rows(encoder.transform(cleaned), key=list(cleaned.columns)), "encoded")
    model = fit_logistic(encoded.where(F.col("split") == "train"), "features", study.LABEL_INDEX)
    test = encoded.where(F.col("split") == "test")
    scored = predict(model, test, "features")
    return scored.select(*cleaned.columns, study.LABEL_INDEX, "probability", "prediction")


def model_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """``(variant, n_train, n_test, auc)`` of the cleaned branch; auc is balanced accuracy of 0/1 predictions."""
    r = roles(spark, folder)
    return study.metrics_frame(spark, [study.model_cleaned(subscribers(spark, folder), r)])


def model_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """``(variant, n_train, n_test, auc)`` of the baseline branch; auc is balanced accuracy of 0/1 predictions."""
    r = roles(spark, folder)
    return study.metrics_frame(spark, [study.model_baseline(subscribers(spark, folder), r)])


def compare_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Both branches' held-out scores side by side, from one read of the raw table."""
    r = roles(spark, folder)
    return study.metrics_frame(spark, study.compare_preprocessing(subscribers(spark, folder), r))


def model_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Both branches scored by the exact ROC area of their class-1 probability."""
    r = roles(spark, folder)
    return study.metrics_frame(spark, study.compare_preprocessing(subscribers(spark, folder), r, score="probability"))


def clean_and_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table; profiles of every stage are written beside it as side outputs."""
    r = roles(spark, folder)
    cleaned, _ = study.clean_and_profile(subscribers(spark, folder), r)
    return cleaned


def full_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study; side outputs are written to a folder, the comparison rows are returned."""
    r = roles(spark, folder)
    runs, _ = study.full_study(subscribers(spark, folder), r)
    return study.metrics_frame(spark, runs)


def score_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber row without a label, with its churn probability and predicted label."""
    return churn_model.score_unlabelled(subscribers(spark, folder), roles(spark, folder))


def model_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How well the churn model of the subscriber table fits each month's newly delivered subscribers."""
    r = roles(spark, folder)
    model = churn_model.fit_churn_model(subscribers(spark, folder), r)
    records = parsed_rows(read_table(spark, folder, EXPORT_LINES), r.columns, keep=("file_id",))
    return churn_model.quality_by_month(model, read_table(spark, folder, EXPORT_FILES), records, r.label)


def tune_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated scores of four penalties for the cleaned model, with the best one marked."""
    return validation.tune_penalty(subscribers(spark, folder), roles(spark, folder))


def cleaning_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned model's score with one cleaning step left out at a time, on the same test rows."""
    return validation.cleaning_ablation(subscribers(spark, folder), roles(spark, folder))
