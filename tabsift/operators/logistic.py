"""Logistic regression by Newton steps, one model or many in the same passes over the rows.

A step needs the sums of gradients and second derivatives over all rows, which
are as small as the number of features squared. Tasks add them up with numpy and
Spark adds up the tasks, so no row leaves its partition. Newton steps reach the
largest likelihood in about ten passes, however alike the features are, where
methods that only use gradients take hundreds; and models that share their rows,
such as the folds and penalties of a cross-validation, share each pass.

Where rows don't determine the coefficients (features that always add up, for
instance), the smallest ones in units of standard deviation are taken.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eigenvalues below this share of the largest count as zero: the rows say nothing in that direction.
FLAT = 1e-11
#: Rows that a task works on at a time, few enough for the processor's cache.
BLOCK = 512


@dataclass
class LogisticModel:
    """Intercept and coefficients, and the probability above which class 1 is predicted."""

    intercept: float
    coefficients: DenseVector
    threshold: float = 0.5

    def probability(self, features: Column) -> Column:
        """The probability of class 1 of an ``array<double>`` of features."""
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients]).cast("array<double>")
        products = F.zip_with(features, weights, lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(float(self.intercept)), lambda total, x: total + x)
        return 1.0 / (1.0 + F.exp(-margin))

    def prediction(self, features: Column) -> Column:
        """1.0 where the probability is above the threshold, else 0.0."""
        return (self.probability(features) > self.threshold).cast("double")


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features after a leading 1, labels, and one column a weight, of a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            columns = batch.slice(start, BLOCK).columns
            x = np.ones((len(columns[0]), width + 1))
            x[:, 1:] = columns[0].flatten().to_numpy(zero_copy_only=False).reshape(len(x), width)
            y, *weights = [c.to_numpy(zero_copy_only=False) for c in columns[1:]]
            yield x, y, np.column_stack(weights)


def _add_up(rows: DataFrame, width: int, shape: tuple[int, ...], add) -> np.ndarray:
    """The sum over all rows of what ``add(sums, x, y, weights)`` adds to an array of zeros for each batch."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for x, y, weights in _blocks(batches, width):
            add(sums, x, y, weights)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    parts = rows.mapInArrow(task, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    sums = parts.treeReduce(np.add).reshape(shape)
    if not np.isfinite(sums).all():
        raise ValueError("a label, weight or feature is missing or no finite number")
    return sums


def _moments(sums: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> None:
    """For each weight, the products of all features, and in the last column those with the label."""
    for own, w in zip(sums, weights.T):
        own += x.T @ (np.column_stack([x, y]) * w[:, None])


def _derivatives(shift: np.ndarray, scale: np.ndarray, betas: np.ndarray, places: Sequence[int]):
    """Adds up, for each model, second derivatives, then in two more columns the gradient and the loss."""

    def add(sums: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> None:
        x = (x - shift) / scale
        margins = x @ betas.T
        tails = np.exp(-np.abs(margins))
        p = np.where(margins >= 0, 1.0, tails) / (1.0 + tails)
        losses = np.log1p(tails) + np.maximum(margins, 0.0) - y[:, None] * margins
        for i, place in enumerate(places):
            w = weights[:, place]
            sums[i, :, :-2] += x.T @ (x * (w * p[:, i] * (1.0 - p[:, i]))[:, None])
            sums[i, :, -2] += x.T @ (w * (p[:, i] - y))
            sums[i, 0, -1] += w @ losses[:, i]

    return add


class _Search:
    """The way of one model to the smallest loss."""

    def __init__(self, moments: np.ndarray, penalty: float, shift: np.ndarray, scale: np.ndarray):
        n, positive = moments[0, 0], moments[0, -1]
        mean, square = moments[0, :-1] / n, np.diag(moments) / n
        variance = square - mean**2
        self.free = variance > 1e-13 * square
        self.free[0] = True
        self.penalties = np.where(self.free, penalty * n * variance * n / max(n - 1, 1) / scale**2, 0.0)
        self.penalties[0] = 0.0
        self.beta, self.loss, self.step = np.zeros(len(mean)), np.inf, np.zeros(len(mean))
        self.done = positive in (0, n)
        if self.done:
            self.beta[0] = np.inf if positive else -np.inf
            return
        # At equal probabilities all derivatives follow from the moments.
        rate = positive / n
        self.beta[0] = np.log(rate / (1 - rate))
        move = np.diag(1 / scale)
        move[0] -= shift / scale
        products = move.T @ moments[:, :-1] @ move
        self._aim(rate * (1 - rate) * products, rate * products[:, 0] - move.T @ moments[:, -1])

    @property
    def place(self) -> np.ndarray:
        return self.beta + self.step

    def _aim(self, second: np.ndarray, gradient: np.ndarray) -> float:
        """Set the next step, and return by how much it should lower the loss."""
        second = np.where(np.outer(self.free, self.free), second, 0.0) + np.diag(self.penalties)
        gradient = np.where(self.free, gradient + self.penalties * self.beta, 0.0)
        values, vectors = np.linalg.eigh(second)
        vectors = vectors[:, values > FLAT * values[-1]]
        along = (vectors.T @ gradient) / values[values > FLAT * values[-1]]
        self.step = -vectors @ along
        return -(gradient @ self.step) / 2

    def go_on(self, sums: np.ndarray, tol: float) -> None:
        """Take the step whose derivatives ``sums`` has, or half of it if it went too far."""
        loss = sums[0, -1] + self.penalties @ self.place**2 / 2
        if loss > self.loss + 1e-9 * abs(self.loss):
            self.step = self.step / 2
            return
        self.beta, self.loss = self.place, loss
        if self._aim(sums[:, :-2], sums[:, -2]) <= tol:
            self.beta, self.done = self.place, True


def fit_models(
    rows: DataFrame, fits: Sequence[tuple[float, int]], width: int, tol: float = 1e-4, max_steps: int = 100,
) -> list[LogisticModel]:
    """One model for each ``(penalty, weight)`` of ``fits``, each pass over the rows serving all of them.

    ``rows`` has the features (``array<double>`` of ``width``), the label (0 or 1)
    and then the weights, of which a fit names one by its number. A model
    minimises mean log loss + penalty / 2 * the sum of squared coefficients of
    features scaled to unit standard deviation. It is done when a step gains less
    than ``tol`` in log-likelihood, which is a hundredth of the coefficients'
    standard errors.
    """
    moments = _add_up(rows, width, (len(rows.columns) - 2, width + 1, width + 2), _moments)
    if not all(moments[w, 0, 0] > 0 for _, w in fits):
        raise ValueError("there are no rows to fit a model on")
    first = moments[fits[0][1]]
    shift, square = first[0, :-1] / first[0, 0], np.diag(first) / first[0, 0]
    variance = square - shift**2
    scale = np.sqrt(np.where(variance > 1e-13 * square, variance, 1.0))
    shift[0], scale[0] = 0.0, 1.0
    searches = [_Search(moments[w], penalty, shift, scale) for penalty, w in fits]
    for _ in range(max_steps):
        active = [i for i, s in enumerate(searches) if not s.done]
        if not active:
            break
        add = _derivatives(shift, scale, np.array([searches[i].place for i in active]), [fits[i][1] for i in active])
        for i, sums in zip(active, _add_up(rows, width, (len(active), width + 1, width + 3), add)):
            searches[i].go_on(sums, tol)
    else:
        warnings.warn(f"the fit stopped at its limit of {max_steps} steps", stacklevel=2)
    found = [s.beta / scale for s in searches]
    return [LogisticModel(float(b[0] - b[1:] @ shift[1:]), DenseVector(b[1:])) for b in found]
