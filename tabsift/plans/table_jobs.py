"""Named jobs over the raw subscriber table: filters, casts, fills and profiles.

Each function takes ``(spark, folder)``, reads the tables it needs from the
folder and returns a lazy DataFrame. Parameters of a job (which columns,
which bound) come from the roles table where they are roles, and are stated
here where they are the job's own choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators import accounts
from tabsift.operators import cleaning as ops
from tabsift.operators import profile
from tabsift.operators.impute import impute
from tabsift.operators.spelling import fit_spellings
from tabsift.plans import cleaning as recipe
from tabsift.plans.subscribers import roles, subscribers
from tabsift.session import materialize


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Label, contract and tenure, requested in other letter case."""
    return ops.select_columns(subscribers(spark, folder), ["LABEL", "contract", "Tenure"])


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every row without the identifier column."""
    r = roles(spark, folder)
    return ops.drop_columns(subscribers(spark, folder), [r.identifier])


def drop_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that carry a label."""
    r = roles(spark, folder)
    return ops.drop_unlabeled(subscribers(spark, folder), r.label)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of (gender, Dependents, tenure) where at least one value is present."""
    df = ops.select_columns(subscribers(spark, folder), ["gender", "Dependents", "tenure"])
    return ops.drop_missing(df, how="all")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no NULL column."""
    return ops.drop_missing(subscribers(spark, folder), how="any")


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Measures as 32-bit floats; unparsable text becomes NULL."""
    r = roles(spark, folder)
    return ops.cast_numeric(subscribers(spark, folder), r.numeric, "float")


def filter_below(spark: SparkSession, folder: str) -> DataFrame:
    """Rows under each declared upper bound (SeniorCitizen below 14)."""
    r = roles(spark, folder)
    df = subscribers(spark, folder)
    for c, bound in r.upper_bounds.items():
        df = ops.filter_below(df, c, bound)
    return df


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender and contract replaced by 'Unknown'."""
    return ops.fill_constant(subscribers(spark, folder), {"gender": "Unknown", "Contract": "Unknown"})


def impute_max(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary category columns filled with their greatest value."""
    r = roles(spark, folder)
    cols = [c for c in r.categorical if r.fill_strategies([c]).get(c) == "max"]
    return impute(subscribers(spark, folder), {c: "max" for c in cols})


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Measures filled with their mean rounded to one decimal, as floats."""
    r = roles(spark, folder)
    return impute(subscribers(spark, folder), {c: "mean" for c in r.numeric}, scale=1, numeric_type="float")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mode-strategy columns (SeniorCitizen) filled with their most frequent value."""
    r = roles(spark, folder)
    cols = [c for c, s in r.fill.items() if s == "mode"]
    return impute(subscribers(spark, folder), {c: "mode" for c in cols})


def impute_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value, strategy and cells to fill for every column of the labelled distinct rows."""
    r = roles(spark, folder)
    labelled = materialize(recipe.labelled_distinct(subscribers(spark, folder), r), "labelled_distinct")
    return recipe.fill_values(labelled, r)


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole rows, NULLs equal."""
    return subscribers(spark, folder).dropDuplicates()


def null_profile_raw(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, n_null)``: SQL NULLs per column of the raw table, all 21 columns from one aggregate."""
    return profile.null_profile(subscribers(spark, folder))


def null_profile_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the imputed table (the recipe before its outlier filter)."""
    r = roles(spark, folder)
    return profile.null_profile(recipe.cleaning_stages(subscribers(spark, folder), r).imputed)


def null_profile_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, n_null)`` of the baseline branch; every count is 0 by construction."""
    r = roles(spark, folder)
    return profile.null_profile(recipe.baseline_table(subscribers(spark, folder), r))


def column_max(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, max_value)``: greatest non-NULL text of every column in code-point order."""
    return profile.column_max(subscribers(spark, folder))


def column_mean(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, n_values, mean, mean_1dp)`` of each measure over the texts that parse as numbers."""
    r = roles(spark, folder)
    return profile.column_mean(subscribers(spark, folder), r.numeric, scale=1)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per contract value, NULL its own group."""
    return profile.value_counts(subscribers(spark, folder), "Contract")


def value_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """SeniorCitizen values rarest first, with positions."""
    return profile.value_counts_sorted(subscribers(spark, folder), "SeniorCitizen")


def most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, value, n)``: the most frequent non-NULL text of every column, ties to the smallest."""
    return profile.most_frequent(subscribers(spark, folder))


def category_profile_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the 17 text columns that are neither identifier nor measure, raw rows."""
    r = roles(spark, folder)
    return profile.category_profile(subscribers(spark, folder), r.text)


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the 17 text columns of the imputed table (the data behind the bar charts)."""
    r = roles(spark, folder)
    return profile.category_profile(recipe.cleaning_stages(subscribers(spark, folder), r).imputed, r.text)


def unparsable_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """``(column, value, n)``: measure texts that do not parse as numbers, with their counts."""
    r = roles(spark, folder)
    return profile.unparsable_values(subscribers(spark, folder), r.numeric)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table: the full recipe (label filter to outlier filter) with roles from the roles table."""
    r = roles(spark, folder)
    return recipe.clean_table(subscribers(spark, folder), r)


def fill_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How many cleaned rows owe each column's value to a fill, to judge how much imputation shapes the model."""
    return recipe.fill_impact(subscribers(spark, folder), roles(spark, folder))


def baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline branch: complete raw rows whose measures parse, measures as float."""
    r = roles(spark, folder)
    return recipe.baseline_table(subscribers(spark, folder), r)


def contract_counts_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per contract term after cleaning without the outlier bound."""
    r = roles(spark, folder)
    imputed = recipe.cleaning_stages(subscribers(spark, folder), r).imputed
    return imputed.groupBy("Contract").agg(F.count(F.lit(1)).alias("n"))


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(stage, n)``: rows after each recipe stage (raw to cleaned) and in the baseline branch."""
    r = roles(spark, folder)
    raw = subscribers(spark, folder)
    stages = recipe.cleaning_stages(raw, r)
    return recipe.stage_counts(stages, recipe.baseline_table(raw, r))


def senior_counts_around_filter(spark: SparkSession, folder: str) -> DataFrame:
    """SeniorCitizen counts, rarest first, before and after the outlier filter."""
    r = roles(spark, folder)
    stages = recipe.cleaning_stages(subscribers(spark, folder), r)
    return around_filter(stages, "SeniorCitizen")


def around_filter(stages: recipe.CleaningStages, column: str) -> DataFrame:
    """``(stage, position, value, n)`` of ``column`` rarest first, on the imputed and the cleaned table."""
    before = profile.value_counts_sorted(stages.imputed, column).select(F.lit("before").alias("stage"), "*")
    after = profile.value_counts_sorted(stages.cleaned, column).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


def label_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category value of the cleaned table: customers and the share with the rarer label."""
    from tabsift.operators.association import label_rates

    r = roles(spark, folder)
    cleaned = materialize(recipe.clean_table(subscribers(spark, folder), r), "cleaned")
    return label_rates(cleaned, r.features_text, r.label)


def standardise_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber row with one spelling for category values that differ only in case or white space."""
    df = subscribers(spark, folder)
    return fit_spellings(df, roles(spark, folder).text).transform(df)


def fill_from_same_account(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber row, with missing values taken from the account's other rows where these agree."""
    return accounts.fill_from_same_key(subscribers(spark, folder), roles(spark, folder).identifier)


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled subscribers that are equal in everything but their identifiers, with all of these."""
    r = roles(spark, folder)
    return accounts.same_under_other_keys(ops.drop_unlabeled(subscribers(spark, folder), r.label), r.identifier)
