"""The churn model in use: fitted on all cleaned rows, it scores rows that cleaning leaves out.

Rows to score may lack values, hold outliers or carry values that no cleaned
row has, and they may be repeated. They get the fills and the dictionaries of
the cleaned table, so nothing of theirs influences the model, and none is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.operators.encoding import Encoder
from tabsift.operators.impute import Imputation
from tabsift.operators.logistic import LogisticModel
from tabsift.operators.modeling import auc_of, fit_logistic, predict
from tabsift.operators.records import first_deliveries
from tabsift.plans import cleaning as recipe
from tabsift.plans import study
from tabsift.plans.spec import ColumnRoles
from tabsift.session import materialize


@dataclass
class ChurnModel:
    """Fills, dictionaries and coefficients of the cleaned table; ``labels`` are its labels, the rarer one last."""

    fills: Imputation
    encoder: Encoder
    model: LogisticModel | LogisticRegressionModel
    labels: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` as they are with ``probability`` of the rarer label and the ``predicted_label``.

        A missing value, or a measure that is no number, gets the cleaned
        table's fill; a value unknown to the model counts as the column's most
        frequent one. Only the model's own columns matter, not the identifier.
        """
        inputs = [*self.encoder.categories, *self.encoder.numeric]
        prepared = self.fills.transform(rows.select(F.struct(*rows.columns).alias("_row"), *inputs))
        scored = predict(self.model, self.encoder.transform(prepared, unseen_as_commonest=True))
        label = F.when(F.col("prediction") == 1.0, self.labels[-1]).otherwise(self.labels[0])
        return scored.select("_row.*", "probability", label.alias("predicted_label"))


def fit_churn_model(raw: DataFrame, roles: ColumnRoles) -> ChurnModel:
    """Fit the model without a penalty on every row of the cleaned table, to the largest likelihood."""
    stages = recipe.cleaning_stages(raw, roles)
    encoder = study.cleaned_encoder(stages.cleaned, roles)
    encoded = materialize(encoder.transform(stages.cleaned).select("features", study.LABEL_INDEX), "encoded")
    model = fit_logistic(encoded, "features", study.LABEL_INDEX)
    return ChurnModel(stages.fills, encoder, model, encoder.index.values(roles.label))


def score_unlabelled(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Every row without a label, with the model's probability and predicted label in its place."""
    return fit_churn_model(raw, roles).score(raw.where(F.col(roles.label).isNull()).drop(roles.label))


def quality_by_month(model: ChurnModel, files: DataFrame, records: DataFrame, label: str) -> DataFrame:
    """``(month, n_rows, n_positive, observed_rate, predicted_rate, auc)`` of labelled records by month of export.

    ``records`` are parsed lines with their ``file_id``. Only first deliveries
    count, and only records whose label is one of the model's two. Months are
    those of UTC, and ``auc`` is NULL where a month has one label only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / 86_400_000_000).cast("int"))
    months = first_deliveries(files).select("file_id", F.trunc(day, "month").alias("month"))
    scored = model.score(records.where(F.col(label).isin(model.labels))).join(months, "file_id")
    rarer = model.labels[-1]
    return scored.select(
        "month", "probability", (F.col(label) == rarer).cast("double").alias("actual"),
        (F.col("predicted_label") == rarer).cast("double").alias("predicted"),
    ).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("actual") == 1.0).alias("n_positive"),
        F.avg("actual").alias("observed_rate"), F.avg("probability").alias("predicted_rate"),
        auc_of("actual", "predicted").alias("auc"))
