"""Splitting, logistic regression and area under the ROC curve.

* :func:`keyed_split` - an unstratified random split where each row's side
  depends only on its values and the seed (a 64-bit hash of the row), so it
  is the same for any partitioning or row order, unlike ``randomSplit``.
* :func:`fit_logistic` / :func:`predict` - logistic regression by the Newton steps
  of :mod:`tabsift.operators.logistic`; with more than two labels or very many
  features by ``pyspark.ml`` (L-BFGS with distributed gradient aggregation).
* :func:`auc_from_predictions` - area under the ROC curve of a 0/1 prediction,
  i.e. balanced accuracy (TPR + TNR) / 2, from one conditional aggregate.
* :func:`auc_exact` - exact ROC area of a real score with ties counted half:
  ``sum over scores of pos(s) * (neg below s + neg(s) / 2) / (P * N)``. Scores
  are grouped (hot scores combine map-side), then the "negatives below" come
  from distributed running totals, never a single-partition window.
* :func:`auc_binned` - the same sum over at most ``bins`` approximate-quantile
  score bins (``approxQuantile`` + ``Bucketizer``), ties within a bin counted half.
"""

from __future__ import annotations

import warnings

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.operators.encoding import to_vector
from tabsift.operators.logistic import LogisticModel, fit_models
from tabsift.operators.ordering import running_totals

HASH_RANGE = 1 << 40
#: With more features than this, their second derivatives are too many to add up.
NEWTON_FEATURES = 1_000


def split_fraction(columns: Sequence[str], seed: int) -> Column:
    """A uniform-looking number in [0, 1) from the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(HASH_RANGE)).cast("double") / float(HASH_RANGE)


def keyed_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 250, names: Sequence[str] = ("train", "test"),
    column: str = "split", key: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``column`` naming each row's part; parts have about ``weights`` shares."""
    total = float(sum(weights))
    u = split_fraction(list(key or df.columns), seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        part = F.when(u < F.lit(bound), F.lit(name)).otherwise(part)
    return df.withColumn(column, part)


def fit_logistic(
    df: DataFrame, features: str = "features", label: str = "LabelInd", weight: str | None = None,
    tol: float = 1e-4, maxIter: int = 100,
) -> LogisticModel | LogisticRegressionModel:
    """Unregularised logistic regression with intercept on an ``array<double>`` or vector column.

    A row counts as often as its ``weight`` says, or once. ``df`` is read once a
    step, about ten times, so it should be written or cached.
    """
    rows = df.select(_as_array(df, features).alias("_features"), F.col(label).cast("double").alias("_label"),
                     (F.col(weight) if weight else F.lit(1)).cast("double").alias("_weight"))
    width, top = rows.agg(F.max(F.size("_features")), F.max("_label")).first()
    if width is not None and (width > NEWTON_FEATURES or top > 1):
        return _fit_by_gradients(rows)
    return fit_models(rows, [(0.0, 0)], width or 0, tol, maxIter)[0]


def _fit_by_gradients(rows: DataFrame) -> LogisticRegressionModel:
    settings = dict(maxIter=500, regParam=0.0, elasticNetParam=0.0, tol=1e-10, fitIntercept=True, standardization=True, threshold=0.5)
    vectors = rows.withColumn("_features", to_vector("_features"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", **settings).fit(vectors)
    if model.hasSummary and model.summary.totalIterations >= settings["maxIter"]:
        warnings.warn(f"the fit stopped at its limit of {settings['maxIter']} iterations", stacklevel=3)
    return model


def predict(model: LogisticModel | LogisticRegressionModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Add class-1 ``probability`` and 0/1 ``prediction`` (probability above the threshold)."""
    if isinstance(model, LogisticModel):
        scored, threshold = df, model.threshold
        prob = model.probability(_as_array(df, features))
    else:
        threshold = model.getThreshold()
        scored = model.transform(df.withColumn("_features", _as_vector(df, features)))
        prob = vector_to_array(F.col(model.getProbabilityCol())).getItem(1)
    return scored.select(*df.columns, prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))


def _as_array(df: DataFrame, features: str) -> Column:
    return F.col(features) if dict(df.dtypes)[features].startswith("array") else vector_to_array(features)


def _as_vector(df: DataFrame, features: str) -> Column:
    dtype = dict(df.dtypes)[features]
    return to_vector(features) if dtype.startswith("array") else F.col(features)


def _rate(label: str, prediction: str, side: float) -> Column:
    """The share of the rows of one class that are predicted as such; NULL without any."""
    own = F.col(label) == side
    return F.try_divide(F.count_if(own & (F.col(prediction) == side)).cast("double"), F.count_if(own))


def auc_of(label: str, prediction: str) -> Column:
    """Aggregate: (true positive rate + true negative rate) / 2 of 0/1 predictions, NULL if one class is missing."""
    return (_rate(label, prediction, 1.0) + _rate(label, prediction, 0.0)) / 2


def auc_from_predictions(df: DataFrame, label: str = "LabelInd", prediction: str = "prediction") -> DataFrame:
    """One row ``(n_positive, n_negative, tpr, tnr, auc)`` of a 0/1 prediction; empty rates are NULL."""
    return df.agg(
        F.count_if(F.col(label) == 1.0).alias("n_positive"), F.count_if(F.col(label) == 0.0).alias("n_negative"),
        _rate(label, prediction, 1.0).alias("tpr"), _rate(label, prediction, 0.0).alias("tnr"),
        auc_of(label, prediction).alias("auc"))


def _auc_from_groups(groups: DataFrame, order: str) -> DataFrame:
    """``groups`` has one row per ordered score key with ``pos`` and ``neg`` counts."""
    below = running_totals(groups, [order], ["neg"], prefix="below_")
    stats = below.agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / 2.0)).alias("_wins"),
    )
    p = F.coalesce(F.col("n_positive"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("n_negative"), F.lit(0)).cast("long")
    auc = F.when((p > 0) & (n > 0), F.col("_wins") / (p.cast("double") * n.cast("double")))
    return stats.select(p.alias("n_positive"), n.alias("n_negative"), auc.alias("auc"))


def _counts_by(df: DataFrame, key: Column, label: str) -> DataFrame:
    y = F.col(label)
    return df.where(key.isNotNull() & y.isNotNull()).groupBy(key.alias("_score")).agg(
        F.count_if(y == 1.0).cast("long").alias("pos"), F.count_if(y == 0.0).cast("long").alias("neg")
    )


def auc_exact(df: DataFrame, label: str = "LabelInd", score: str | Column = "probability") -> DataFrame:
    """One row ``(n_positive, n_negative, auc)``: exact ROC area, ties half; NULL with one class."""
    s = F.col(score) if isinstance(score, str) else score
    return _auc_from_groups(_counts_by(df, s.cast("double"), label), "_score")


def auc_binned(
    df: DataFrame, label: str = "LabelInd", score: str | Column = "probability", bins: int = 1000,
    relative_error: float = 1e-4,
) -> DataFrame:
    """One row ``(n_positive, n_negative, auc)`` from at most ``bins`` quantile bins of the score."""
    s = F.col(score) if isinstance(score, str) else score
    scored = df.select(s.cast("double").alias("_s"), F.col(label)).where(F.col("_s").isNotNull())
    probs = [i / bins for i in range(1, bins)]
    cuts = scored.approxQuantile("_s", probs, relative_error)
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin", handleInvalid="keep").transform(scored)
    return _auc_from_groups(_counts_by(binned, F.col("_bin"), label), "_score")
