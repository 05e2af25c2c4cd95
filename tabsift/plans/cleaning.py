"""The cleaning recipe and the two branches of the study.

Cleaned branch, in fixed order (order changes the answer):

1. keep labelled rows; 2. drop the identifier; 3. drop all-NULL rows;
4. whole-row distinct (NULLs equal) - the result is ``L``;
5. fill from ``L``: measures by their rounded mean (unparsable text is
   missing), mode-strategy columns by their mode, other text by its maximum;
6. measures become 32-bit floats; 7. distinct again (filling can make rows
   equal) - the *imputed* table; 8. keep rows under each upper bound - the
   *cleaned* table.

Baseline branch: complete raw rows whose measures parse, measures as float,
identifier, repeats and outliers kept.

Both distincts are hash aggregates with map-side combining, so a row repeated
millions of times collapses before the shuffle. Fill values come from one
aggregate over ``L`` (see :mod:`tabsift.operators.impute`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.numbers import is_number, parse_number
from tabsift.operators.cleaning import different_rows, drop_missing, drop_unlabeled, filter_below
from tabsift.operators.impute import Imputation, fill_value_table, fit_imputation
from tabsift.plans.spec import ColumnRoles
from tabsift.session import materialize, merge_few_partitions, read_in_small_splits


def labelled_distinct(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Steps 1-4: labelled rows without the identifier, all-NULL rows dropped, distinct."""
    read_in_small_splits(raw.sparkSession)
    merge_few_partitions(raw.sparkSession)
    df = drop_unlabeled(raw, roles.label)
    if roles.identifier and roles.identifier in df.columns:
        df = df.drop(roles.identifier)
    return different_rows(drop_missing(df, how="all"))


def fill_values(labelled: DataFrame, roles: ColumnRoles, scale: int = 1) -> DataFrame:
    """``(column, strategy, fill_value, n_missing)`` for every column of ``L``, one pass."""
    return fill_value_table(labelled, roles.fill_strategies(labelled.columns), scale)


def fit_fills(labelled: DataFrame, roles: ColumnRoles, scale: int = 1) -> Imputation:
    return fit_imputation(labelled, roles.fill_strategies(labelled.columns), scale)


def imputed_table(labelled: DataFrame, roles: ColumnRoles, fills: Imputation | None = None) -> DataFrame:
    """Steps 5-7: fill, measures to float, distinct again."""
    fills = fills or fit_fills(labelled, roles)
    return different_rows(fills.transform(labelled, numeric_type="float"))


def apply_bounds(imputed: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Step 8: keep rows strictly under every declared upper bound."""
    df = imputed
    for c, bound in roles.upper_bounds.items():
        if c in df.columns:
            df = filter_below(df, c, bound)
    return df


@dataclass
class CleaningStages:
    """Every intermediate table of the recipe, built lazily from one raw read."""

    raw: DataFrame
    labelled: DataFrame
    deduplicated: DataFrame
    fills: Imputation
    imputed: DataFrame
    cleaned: DataFrame


def cleaning_stages(raw: DataFrame, roles: ColumnRoles, scale: int = 1) -> CleaningStages:
    """Build every stage.

    ``L`` is written once to the checkpoint folder because the fills and the
    imputation both read it; so is the imputed table, which the cleaned table
    and the profiles read. Each distinct runs once and lineage stays short.
    """
    labelled = drop_unlabeled(raw, roles.label)
    dedup = materialize(labelled_distinct(raw, roles), "labelled_distinct")
    fills = fit_fills(dedup, roles, scale)
    imputed = materialize(imputed_table(dedup, roles, fills), "imputed")
    return CleaningStages(raw, labelled, dedup, fills, imputed, apply_bounds(imputed, roles))


def clean_table(raw: DataFrame, roles: ColumnRoles, scale: int = 1) -> DataFrame:
    """The full recipe, steps 1-8, as one query over ``L``, the only table it writes.

    A caller that reads the result more than once should write or cache it.
    """
    labelled = materialize(labelled_distinct(raw, roles), "labelled_distinct")
    return apply_bounds(imputed_table(labelled, roles, fit_fills(labelled, roles, scale)), roles)


def fill_impact(raw: DataFrame, roles: ColumnRoles, scale: int = 1) -> DataFrame:
    """``(column, fill_value, n_filled, n_rows)``: cleaned rows whose value in a column came from a fill.

    Filling can make several rows equal. The row they become counts as filled
    only where all of them lacked a value.
    """
    labelled = materialize(labelled_distinct(raw, roles), "labelled_distinct")
    fills = fit_fills(labelled, roles, scale)
    flags = {c: f"_filled_{i}" for i, c in enumerate(labelled.columns)}
    flagged = labelled.withColumns({flag: fills.fills_cell(c) for c, flag in flags.items()})
    merged = fills.transform(flagged).groupBy(*flags).agg(*[F.bool_and(flag).alias(flag) for flag in flags.values()])
    counts = apply_bounds(merged, roles).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(flag).alias(flag) for flag in flags.values()])
    return counts.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(fills.fills.get(c)).cast("string").alias("fill_value"), F.col(flag).alias("n_filled"))
        for c, flag in flags.items()])).alias("_c")).select("_c.*", "n_rows")


def baseline_table(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Complete raw rows whose measures parse; measures as 32-bit floats."""
    complete = drop_missing(raw, how="any")
    parses = [is_number(c) for c in roles.numeric if c in raw.columns]
    for cond in parses:
        complete = complete.where(cond)
    return complete.withColumns({c: parse_number(c, "float") for c in roles.numeric if c in raw.columns})


def stage_counts(stages: CleaningStages, baseline: DataFrame) -> DataFrame:
    """``(stage, n)`` for raw, labelled, deduplicated, imputed, cleaned and baseline.

    Each count is its own aggregate job; the pieces share scans through the
    caller's persisted inputs where present.
    """
    named = [
        ("raw", stages.raw),
        ("labelled", stages.labelled),
        ("deduplicated", stages.deduplicated),
        ("imputed", stages.imputed),
        ("cleaned", stages.cleaned),
        ("baseline", baseline),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
