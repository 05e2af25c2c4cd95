"""Association between features and a binary label.

* :func:`chi_square` - Pearson's independence test, one test per whole column
  (its exact values against the label) or per one-hot slot (indicator of one
  index value against the label). One grouped count of all columns' values by
  label holds every contingency table, so a column may have any number of
  values; dof is ``(observed feature values - 1) x (observed label values - 1)``,
  a single-valued side gives dof 0, statistic 0 and p-value 1.
* :func:`pearson` - Pearson correlation of every ordered column pair, from
  ``regr_sxx/syy/sxy`` aggregates (pairwise NULL skipping, stable one-pass
  updates) or, for many NULL-free columns, one ``Correlation.corr`` pass. A
  constant column or fewer than two rows gives NULL. Only the k x k matrix
  reaches the driver.
* :func:`label_rates` - per category value, rows and share with the rarer label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.distributions import chi_square_p_value
from tabsift.operators.encoding import FrequencyIndex, frequency_index, to_vector
from tabsift.operators.profile import _pairs
from tabsift.session import materialize


def rarer_label(df: DataFrame, label: str) -> str | None:
    """The label value held by the fewest rows, ties to the later text (a distributed top-1)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").asc(), F.col(label).desc()).limit(1).collect()
    return top[0][label] if top else None


def chi_square(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    per_slot: bool = False,
    index: FrequencyIndex | None = None,
) -> DataFrame:
    """Chi-square tests of ``columns`` against ``label``.

    Returns ``(feature, slot, value, statistic, dof, p_value)``; ``slot`` and
    ``value`` are NULL for whole-column tests. Rows without a value or a label
    are left out of that column's test. ``index`` saves ranking the values of a
    per-slot test again.
    """
    spark = df.sparkSession
    counts = materialize(_pairs(df, columns, extra=[F.col(label).cast("string").alias("_label")]).where(
        F.col("value").isNotNull()).groupBy("column", "value", "_label").agg(F.count(F.lit(1)).alias("n")), "contingency")
    cells = counts.where(F.col("_label").isNotNull()).withColumn(
        "in_value", F.sum("n").over(Window.partitionBy("column", "value")))
    with_label = cells.groupBy("column", "_label").agg(F.sum("n").alias("in_label"))
    whole = with_label.groupBy("column").agg(F.sum("in_label").alias("total"), (F.count(F.lit(1)) - 1).alias("label_dof"))
    cells = cells.join(with_label, ["column", "_label"]).join(F.broadcast(whole), "column")
    expected = F.col("in_value") * F.col("in_label") / F.col("total")
    gap = F.pow(F.col("n") - expected, F.lit(2))
    if per_slot:
        index = index or frequency_index(counts.groupBy("column", "value").agg(F.sum("n").alias("n")), columns)
        last = spark.createDataFrame([(c, index.sizes[c] - 1.0) for c in columns], "column string, last double")
        slots = index.dictionary.join(F.broadcast(last), "column").where(F.col("idx") < F.col("last"))
        others = F.col("total") - F.col("in_value")
        # Labels that never meet the value add what was expected of them, on both sides of the indicator.
        unmet = F.any_value("total") - F.sum("in_label")
        sums = cells.groupBy("column", "value").agg(
            (F.sum(F.try_divide(gap * F.col("total"), expected * others)) +
             F.try_divide(unmet * F.any_value("in_value"), F.any_value(others))).alias("statistic"),
            F.when(F.any_value(others) > 0, F.any_value("label_dof")).alias("dof"))
        tests = slots.join(sums, ["column", "value"], "left").select(
            F.col("column").alias("feature"), F.col("idx").cast("int").alias("slot"), "value", "statistic", "dof")
    else:
        values = cells.groupBy("column", "value").agg(F.sum(gap / expected).alias("gaps"), F.sum(expected).alias("met"))
        sums = values.groupBy("column").agg(F.sum("gaps").alias("gaps"), F.sum("met").alias("met"), F.count(F.lit(1)).alias("k"))
        every = spark.createDataFrame([(c,) for c in columns], "column string")
        tests = every.join(F.broadcast(sums.join(whole, "column")), "column", "left").select(
            F.col("column").alias("feature"), F.lit(None).cast("int").alias("slot"), F.lit(None).cast("string").alias("value"),
            (F.col("gaps") + F.greatest(F.col("total") - F.col("met"), F.lit(0.0))).alias("statistic"),
            ((F.col("k") - 1) * F.col("label_dof")).alias("dof"))
    dof = F.coalesce("dof", F.lit(0)).cast("int")
    tests = tests.withColumns({"statistic": F.when(dof > 0, F.col("statistic")).otherwise(0.0), "dof": dof})
    return tests.withColumn("p_value", chi_square_p_value("statistic", "dof"))


def pearson(df: DataFrame, columns: Sequence[str], triangle: bool = False) -> DataFrame:
    """``(col_a, col_b, r)`` for all ordered pairs, or only ``col_a`` after ``col_b`` with ``triangle``.

    Few columns: one aggregate of ``regr_*`` per pair. Many columns without
    NULLs (checked by one count): ``pyspark.ml.stat.Correlation`` builds the
    whole matrix in one pass. Many columns with NULLs: pairwise ``regr_*``
    aggregates in chunks, so no single aggregate grows with the square of the
    column count.
    """
    cols = list(columns)
    spark = df.sparkSession
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if len(cols) <= SMALL_MATRIX:
        matrix = _pairwise(x, cols)
    else:
        facts = x.agg(F.count(F.lit(1)).alias("n"), *[
            F.struct(F.count(c), F.min(c) == F.max(c)).alias(f"_c{i}") for i, c in enumerate(cols)]).first()
        if any(facts[f"_c{i}"][0] < facts["n"] for i in range(len(cols))):
            matrix = _pairwise(x, cols)
        elif facts["n"] < 2:
            matrix = {}
        else:
            constant = {i for i in range(len(cols)) if facts[f"_c{i}"][1]}
            matrix = {ij: None if constant & {*ij} else r for ij, r in _gramian(x, cols).items()}
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if triangle and not i > j:
                continue
            rows.append((a, b, matrix.get((max(i, j), min(i, j)))))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


# Up to this many columns, one aggregate job computes every pair.
SMALL_MATRIX = 6
# Pairs per aggregate job when NULLs force pairwise statistics.
PAIRS_PER_JOB = 20


def _pairwise(x: DataFrame, cols: Sequence[str]) -> dict[tuple[int, int], float | None]:
    """r per pair (i >= j) over rows where both values are present; NULL when undefined."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1)]
    out: dict[tuple[int, int], float | None] = {}
    for start in range(0, len(pairs), PAIRS_PER_JOB):
        chunk = pairs[start:start + PAIRS_PER_JOB]
        exprs = []
        for i, j in chunk:
            a, b = F.col(cols[i]), F.col(cols[j])
            if i == j:
                sxx = F.regr_sxx(a, a)
                exprs.append(F.try_divide(sxx, sxx).alias(f"r_{i}_{j}"))
            else:
                r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
                exprs.append(r.alias(f"r_{i}_{j}"))
        row = x.agg(*exprs).collect()[0]
        out.update({(i, j): row[f"r_{i}_{j}"] for i, j in chunk})
    return out


def _gramian(x: DataFrame, cols: Sequence[str]) -> dict[tuple[int, int], float | None]:
    """r per pair from one ``Correlation.corr`` pass; NaN (constant column, < 2 rows) becomes NULL."""
    vectors = x.select(to_vector(F.array(*[F.col(c) for c in cols])).alias("v"))
    m = Correlation.corr(vectors, "v", "pearson").collect()[0][0].toArray()
    out: dict[tuple[int, int], float | None] = {}
    for i in range(len(cols)):
        for j in range(i + 1):
            v = float(m[i][j])
            out[(i, j)] = None if math.isnan(v) else v
    return out


def label_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """``(column, value, positive_label, n, n_positive, rate)``; positive is the rarer label."""
    positive = rarer_label(df, label)
    pairs = _pairs(df, columns, extra=[label])
    is_pos = F.col(label) == F.lit(positive)
    return pairs.groupBy("column", "value").agg(
        F.lit(positive).alias("positive_label"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(is_pos, F.lit(False))).alias("n_positive"),
    ).withColumn("rate", F.col("n_positive") / F.col("n"))
