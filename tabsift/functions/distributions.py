"""Tail probabilities of test statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_tail(x: float, dof: int) -> float:
    """The probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``x``; 1 for ``dof`` 0.

    For whole degrees of freedom the tail is a finite sum of positive terms,
    so even very small probabilities are exact to the last few digits.
    """
    if dof <= 0 or x <= 0:
        return 1.0
    y, half = x / 2, dof % 2 / 2
    tail = math.erfc(math.sqrt(y)) if half else 0.0
    n_terms = dof // 2
    if not n_terms:
        return tail
    steps = math.log(y) - np.log(np.arange(1, n_terms) + half)
    logs = half * math.log(y) - y - math.lgamma(1 + half) + np.concatenate([[0.0], np.cumsum(steps)])
    return min(1.0, tail + float(np.exp(logs).sum()))


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """:func:`chi_square_tail` of two columns, for tables with one row per test."""

    @F.pandas_udf("double")
    def tail(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(x, int(d)) for x, d in zip(statistics, dofs)], dtype="float64")

    return tail(F.col(statistic), F.col(dof))
