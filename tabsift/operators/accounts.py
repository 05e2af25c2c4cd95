"""Rows of one account: recovering its missing values, and finding accounts that are held twice.

Rows belong to one account when their identifiers are equal as text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_same_key(df: DataFrame, key: str) -> DataFrame:
    """Replace a NULL by the one value that other rows with the same ``key`` hold in that column.

    It stays NULL where they hold none or several, so a placeholder that many
    accounts share fills nothing unless they all agree. Rows with a NULL key are
    unchanged. Only rows with a gap are joined; the others stay where they are.
    """
    columns = [c for c in df.columns if c != key]
    if not columns:
        return df
    gap = F.col(key).isNotNull() & reduce(or_, [F.col(c).isNull() for c in columns])
    only = {c: f"_only_{i}" for i, c in enumerate(columns)}
    known = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(name) for c, name in only.items()])
    known = known.where(reduce(or_, [F.col(name).isNotNull() for name in only.values()]))
    filled = df.where(gap).join(known, F.col(key) == F.col("_key"), "left").select(
        *[F.coalesce(c, only[c]).alias(c) if c in only else c for c in df.columns])
    return df.where(~gap).unionByName(filled)


def same_under_other_keys(df: DataFrame, key: str) -> DataFrame:
    """Groups of rows equal in all columns but ``key`` (NULLs equal) that hold at least two different keys.

    One row per group: the shared columns, ``customer_ids`` (its different keys in
    code-point order, NULL left out) and ``n_rows``. Keys are combined map-side, so
    a row repeated very often counts once in the shuffle.
    """
    shared = [c for c in df.columns if c != key]
    groups = df.groupBy(*shared).agg(F.collect_set(key).alias("_keys"), F.count(F.lit(1)).alias("n_rows"))
    return groups.where(F.size("_keys") > 1).select(*shared, F.sort_array("_keys").alias("customer_ids"), "n_rows")
