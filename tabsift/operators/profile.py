"""Profiling: missing values, frequencies, extremes and means of text columns.

Each profile is one aggregate over one scan, whatever the number of columns:
column-wise statistics are a single global ``agg`` (partial aggregation on
every partition, one row per partition shuffled), and frequency tables unpivot
the columns into ``(column, value)`` pairs before a grouped count, so a value
held by a third of all rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.numbers import is_number, parse_number
from tabsift.operators.ordering import positions


def _pairs(df: DataFrame, columns: Sequence[str], extra: Sequence[str | Column] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(column, value)`` rows, after the ``extra`` columns."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("_p")
    return df.select(*extra, stacked).select("*", "_p.column", "_p.value").drop("_p")


def _long(one_row: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<name>__<column>`` fields into one row per column."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), *[F.col(f"{n}__{i}").alias(n) for n in names])
                for i, c in enumerate(columns)
            ]
        )
    ).alias("_r")
    return one_row.select(rows).select("_r.*")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, n_null)``: SQL NULLs per column, all columns in one aggregate."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_null__{i}") for i, c in enumerate(cols)])
    return _long(agg, cols, ["n_null"])


def null_profile_by(df: DataFrame, group: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(group, column, n_rows, n_null)``: rows and NULLs per column within each group."""
    cols = [c for c in (columns or df.columns) if c != group]
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_null__{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_null__{i}").alias("n_null")) for i, c in enumerate(cols)])
    ).alias("_r")
    return agg.select(group, F.col("_n").alias("n_rows"), rows).select(group, "_r.column", "n_rows", "_r.n_null")


def column_max(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, max_value)``: greatest non-NULL text in binary (code-point) order."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.max(F.col(c).cast("string")).alias(f"max_value__{i}") for i, c in enumerate(cols)])
    return _long(agg, cols, ["max_value"])


def column_mean(df: DataFrame, columns: Sequence[str], scale: int = 1) -> DataFrame:
    """``(column, n_values, mean, mean_<scale>dp)`` over the values whose text parses as a number."""
    cols = list(columns)
    rounded = f"mean_{scale}dp"
    exprs: list[Column] = []
    for i, c in enumerate(cols):
        x = parse_number(c)
        exprs += [F.count(x).alias(f"n_values__{i}"), F.avg(x).alias(f"mean__{i}")]
    agg = df.agg(*exprs)
    return _long(agg, cols, ["n_values", "mean"]).withColumn(rounded, F.round("mean", scale))


def value_counts(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """``(value, n)``: rows per exact value of ``column``; NULL is its own group."""
    return df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def value_counts_sorted(df: DataFrame, column: str) -> DataFrame:
    """``(position, value, n)``: rarest first, ties by value with NULL first; positions from 1."""
    counts = value_counts(df, column)
    ranked = positions(counts, [F.col("n").asc(), F.col("value").asc_nulls_first()])
    return ranked.select(F.col("position").cast("int"), "value", "n")


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n)`` for many columns in one grouped count; NULL is a value."""
    return _pairs(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def most_frequent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, value, n)``: the non-NULL value held by most rows, ties to the smallest text.

    Counts are grouped by ``(column, value)`` across the cluster, so a column
    with millions of distinct values (an identifier) never sits in one task; the
    final pick per column is a ``min_by`` over the partial results.
    """
    cols = list(columns or df.columns)
    counts = category_profile(df, cols).where(F.col("value").isNotNull())
    best = counts.groupBy("column").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("value"),
        F.max("n").alias("n"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return every.join(F.broadcast(best), "column", "left").select(
        "column", "value", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def unparsable_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n)``: non-NULL texts that do not parse as numbers, with counts."""
    pairs = _pairs(df, columns)
    bad = pairs.where(F.col("value").isNotNull() & ~is_number("value"))
    return bad.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
