"""Full-precision ridge logistic regression for small feature sets, using Newton's method.

MLlib converges to only about seven digits. Here each pass aggregates the loss, gradient and
Hessian. Only these sums are collected to the driver, and their size depends only on the number of
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_MAX_PASSES = 100
_LOSS_TOLERANCE = 1e-12
# Convergence is quadratic, so the remaining error is roughly the square of the last step.
_STEP_TOLERANCE = 1e-6


def fit_regression(
    examples: DataFrame, num_features: int, penalty: float
) -> list[float]:
    """Fit and return ``num_features`` coefficients followed by the unpenalised intercept.

    Minimises the mean logistic loss plus ``penalty / 2`` times the squared L2 norm of the
    coefficients. ``examples`` must be stored or materialised, with ``features`` and ``label``
    columns and both classes (0 and 1) present.
    """
    l2_penalty = np.append(np.full(num_features, penalty), 0.0)
    weights = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _mean_derivatives(examples, weights)
        loss += l2_penalty @ weights**2 / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step = step / 2
            weights = weights + step
        else:
            best_loss = loss
            step = np.linalg.lstsq(
                hessian + np.diag(l2_penalty), gradient + l2_penalty * weights
            )[0]
            weights = weights - step
        if np.abs(step).max() <= _STEP_TOLERANCE:
            return weights.tolist()
    raise RuntimeError(
        f"the regression did not settle in {_MAX_PASSES} passes; raise the penalty"
    )


def _mean_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    dim = len(weights)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(batch.num_rows, dim - 1)
            )
            x = np.column_stack([features, np.ones(len(features))])
            logits = x @ weights
            labels = batch["label"].to_numpy()
            softplus = np.logaddexp(0, logits)
            probs = np.exp(logits - softplus)
            hessian = (x.T * (probs * (1 - probs))) @ x
            loss = (softplus - labels * logits).sum()
            sums = [len(x), loss, (probs - labels) @ x, hessian.ravel()]
            yield pa.record_batch({"sums": [np.hstack(sums)]})

    batch_sums = examples.select("label", "features").mapInArrow(
        sum_batches, "sums array<double>"
    )
    sums = (
        batch_sums.agg(Summarizer.sum(array_to_vector(col("sums"))))
        .first()[0]
        .toArray()
    )
    (loss,), gradient, hessian = np.split(sums[1:] / sums[0], [1, dim + 1])
    return loss, gradient, hessian.reshape(dim, dim)
