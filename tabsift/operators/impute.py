"""Missing-value imputation with per-column strategies, fitted in one pass.

Strategies:

* ``max``  - greatest non-NULL text in code-point order (not the most common value);
* ``mode`` - most frequent non-NULL text, ties to the smallest text;
* ``mean`` - mean of the values whose text parses as a number, rounded to
  ``scale`` decimals with halves away from zero; NULL and unparsable text are
  both missing, and the column becomes numeric.

:func:`fill_value_table` computes every column's fill in one query: sums,
counts and missing cells of all columns come from one global aggregate and
the text maxima from another (partial aggregation on every partition, one row
per partition shuffled; the results are unpivoted and joined by column name); modes come
from counts grouped by ``(column, value)`` over the mode columns only. A column with no usable value keeps its NULLs instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.numbers import parse_number

STRATEGIES = ("max", "mode", "mean")


def fill_value_table(df: DataFrame, strategies: Mapping[str, str], scale: int = 1) -> DataFrame:
    """``(column, strategy, fill_value, n_missing)``, one row per column in ``strategies``.

    ``fill_value`` is text; a mean is written with ``scale`` fractional digits.
    ``n_missing`` counts the cells the fill will replace.
    """
    for c, s in strategies.items():
        if s not in STRATEGIES:
            raise ValueError(f"unknown strategy {s!r} for {c!r}")
    cols = list(strategies)
    # Fixed-width aggregates (sums, counts, missing cells) stay in a code-generated hash
    # aggregate; string maxima need variable-width buffers, so they get their own aggregate.
    numeric = []
    for i, c in enumerate(cols):
        s = strategies[c]
        num = parse_number(c) if s == "mean" else None
        missing = num.isNull() if s == "mean" else F.col(c).isNull()
        numeric.append(F.count_if(missing).alias(f"missing_{i}"))
        if s == "mean":
            numeric += [F.sum(num).alias(f"total_{i}"), F.count(num).alias(f"n_num_{i}")]
    totals = df.agg(*numeric)
    per_column = totals.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(strategies[c]).alias("strategy"),
                    (F.try_divide(F.col(f"total_{i}"), F.col(f"n_num_{i}")) if strategies[c] == "mean"
                     else F.lit(None).cast("double")).alias("mean"),
                    F.col(f"missing_{i}").alias("n_missing"),
                )
                for i, c in enumerate(cols)
            ])
        ).alias("_c")
    ).select("_c.*")
    max_cols = [c for c in cols if strategies[c] == "max"]
    if max_cols:
        maxima = df.agg(*[F.max(F.col(c).cast("string")).alias(f"text_{i}") for i, c in enumerate(max_cols)])
        maxima = maxima.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"text_{i}").alias("max_text"))
                                for i, c in enumerate(max_cols)])).alias("_m")
        ).select("_m.*")
        per_column = per_column.join(F.broadcast(maxima), "column", "left")
    else:
        per_column = per_column.withColumn("max_text", F.lit(None).cast("string"))
    mode_cols = [c for c in cols if strategies[c] == "mode"]
    if mode_cols:
        per_column = per_column.join(F.broadcast(_modes(df, mode_cols)), "column", "left")
    else:
        per_column = per_column.withColumn("mode_text", F.lit(None).cast("string"))
    mean_text = F.round("mean", scale).try_cast(f"decimal(38,{scale})").cast("string")
    fill = (
        F.when(F.col("strategy") == "max", F.col("max_text"))
        .when(F.col("strategy") == "mode", F.col("mode_text"))
        .otherwise(mean_text)
    )
    return per_column.select("column", "strategy", fill.alias("fill_value"), F.col("n_missing").cast("long"))


def _modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, mode_text)``: most frequent non-NULL text, ties to the smallest.

    Counts are grouped by ``(column, value)`` across the cluster (combined
    map-side), so a column with many distinct values never sits in one task.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("_p")
    ).select("_p.column", "_p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode_text"))


@dataclass
class Imputation:
    """Fitted fill values; :meth:`transform` applies them as literals (constant-folded, codegen'd)."""

    strategies: dict[str, str]
    fills: dict[str, str | None]
    n_missing: dict[str, int] = field(default_factory=dict)

    def fills_cell(self, column: str) -> Column:
        """Whether :meth:`transform` replaces a row's value in ``column``; never where there is nothing to fill with."""
        if self.fills.get(column) is None:
            return F.lit(False)
        return (parse_number(column) if self.strategies[column] == "mean" else F.col(column)).isNull()

    def transform(self, df: DataFrame, numeric_type: str = "float") -> DataFrame:
        """Fill NULLs; ``mean`` columns become ``numeric_type`` with unparsable text filled too.

        Columns that ``df`` doesn't have are passed over.
        """
        out = {}
        for c, s in self.strategies.items():
            if c not in df.columns:
                continue
            fill = self.fills.get(c)
            if s == "mean":
                value = parse_number(c, numeric_type)
                out[c] = value if fill is None else F.coalesce(value, F.lit(fill).cast(numeric_type))
            elif fill is not None:
                out[c] = F.coalesce(F.col(c), F.lit(fill))
        return df.withColumns(out)


def fit_imputation(df: DataFrame, strategies: Mapping[str, str], scale: int = 1) -> Imputation:
    """Compute fill values in one job; only one small row per column reaches the driver."""
    return imputation_from_table(fill_value_table(df, strategies, scale))


def imputation_from_table(table: DataFrame) -> Imputation:
    """Build an :class:`Imputation` from a ``(column, strategy, fill_value, n_missing)`` table."""
    rows = table.collect()
    strategies = {r["column"]: r["strategy"] for r in rows}
    return Imputation(
        strategies=strategies,
        fills={r["column"]: r["fill_value"] for r in rows},
        n_missing={r["column"]: r["n_missing"] for r in rows},
    )


def impute(df: DataFrame, strategies: Mapping[str, str], scale: int = 1, numeric_type: str = "float") -> DataFrame:
    """Fit on ``df`` and fill ``df`` in one call."""
    return fit_imputation(df, strategies, scale).transform(df, numeric_type)
