"""Per-partition aggregates for a Newton step over multiple logistic regression models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbside.functions.vectors import as_matrix
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)


def with_intercept(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a design matrix with a trailing column of ones for the intercept."""
    return np.column_stack([as_matrix(vectors), np.ones(len(vectors))])


def loss_derivatives(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the log loss, gradient and Hessian over a partition for each row of ``coefficients``.

    The sums are flattened and yielded as one batch of ``entry`` (index) and ``value`` columns.
    """
    num_models, dim = coefficients.shape
    sums = np.zeros((num_models, 1 + dim + dim**2))
    for batch in filter(len, batches):
        features = with_intercept(batch["features"])
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        for i, margins in enumerate(coefficients @ features.T):
            softplus = np.logaddexp(0, margins)
            probabilities = np.exp(margins - softplus)
            loss = weights @ (softplus - labels * margins)
            gradient = (weights * (probabilities - labels)) @ features
            hessian = (
                features.T * (weights * probabilities * (1 - probabilities))
            ) @ features
            sums[i] += np.concatenate([[loss], gradient, hessian.ravel()])
    yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})
