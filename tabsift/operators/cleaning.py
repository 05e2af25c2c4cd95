"""Row filters, projections and casts used by the cleaning recipe.

All but :func:`different_rows` are narrow transformations (no shuffle) and stay
inside whole-stage codegen; filters on stored columns reach the Parquet scan as pushed filters.
Only SQL NULL counts as missing here: ``' '``, ``'NA'`` and unparsable
numbers are values until a numeric cast turns them into NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import resolve_name, resolve_names
from tabsift.functions.numbers import parse_number


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in the requested order, resolved against the table ignoring case."""
    return df.select(*resolve_names(df, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove ``names`` (resolved ignoring case); rows are kept, not merged."""
    return df.drop(*resolve_names(df, names))


def drop_unlabeled(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose label is not NULL."""
    return df.where(F.col(resolve_name(df, label)).isNotNull())


def drop_missing(df: DataFrame, how: str = "any", columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where ``any`` or ``all`` of ``columns`` (default: every column) are NULL."""
    cols = list(columns or df.columns)
    nulls = [F.col(c).isNull() for c in cols]
    if how == "any":
        keep = ~_any(nulls)
    elif how == "all":
        keep = ~_all(nulls)
    else:
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    return df.where(keep)


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def different_rows(df: DataFrame) -> DataFrame:
    """Each different row once; NULLs are equal.

    Same as ``dropDuplicates()``, but grouped by one struct instead of many
    columns, which spares Spark hashing every text once more.
    """
    rows = df.groupBy(F.struct(*df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return rows.select("_row.*")


def cast_numeric(df: DataFrame, columns: Sequence[str], dtype: str = "float") -> DataFrame:
    """Replace text ``columns`` by their numeric value; unparsable text becomes NULL, never an error."""
    cols = resolve_names(df, columns)
    return df.withColumns({c: parse_number(c, dtype) for c in cols})


def filter_below(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Keep rows whose ``column``, read as a number, is strictly below ``bound``.

    NULL and unparsable text go; the bound itself goes; negatives and ``'1.0'`` stay.
    """
    c = resolve_name(df, column)
    return df.where(parse_number(c) < F.lit(float(bound)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of each named column by its constant; other values are unchanged."""
    resolved = {resolve_name(df, k): v for k, v in values.items()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in resolved.items()})
