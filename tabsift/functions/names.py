"""Resolving requested column names against a table without regard to case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def resolve_name(df: DataFrame, name: str) -> str:
    """The table's spelling of ``name``: an exact match first, else the one case-insensitive match."""
    if name in df.columns:
        return name
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) != 1:
        raise KeyError(f"column {name!r} matches {matches or 'nothing'} in {df.columns}")
    return matches[0]


def resolve_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [resolve_name(df, n) for n in names]
