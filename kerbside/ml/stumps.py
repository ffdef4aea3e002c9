"""Gradient-boosted decision stumps, trained for many parameter sets in one data pass per round.

An ensemble of stumps is linear in the split indicators ``feature <= threshold``. Each round
therefore needs only the residual sum per split, which tasks compute for all parameter sets in one
matrix product. The loss, gain and threshold selection match MLlib's gradient-boosted classifier.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbside.functions.draws import random_fraction
from kerbside.functions.vectors import as_matrix, as_vectors
from kerbside.shipping import register_module_by_value
from kerbside.workspace import checkpoint_dataframe

register_module_by_value(__name__)

BINS = 32

# Approximate sample size for computing candidate thresholds. Split selection uses all rows.
THRESHOLD_SAMPLE_ROWS = 10_000

_TESTS_PER_BLOCK = 250_000

# Candidate split thresholds for each feature.
SplitThresholds = Sequence[np.ndarray]


def compute_weighted_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values: all if few, otherwise those at weighted quantiles."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= BINS:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum()
    selected_indices = []
    for i in range(len(midpoints)):
        target = (len(selected_indices) + 1) * cumulative_weights[-1] / BINS
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            selected_indices.append(i)
    return midpoints[selected_indices]


def _compute_split_thresholds(df: DataFrame, seed: int) -> SplitThresholds:
    is_sampled = (
        random_fraction(["id"], "cuts", seed) < THRESHOLD_SAMPLE_ROWS / df.count()
    )
    sample = df.filter(is_sampled).select("features", "weight").toArrow()
    weights = sample["weight"].to_numpy()
    return [
        compute_weighted_thresholds(values, weights)
        for values in as_matrix(sample["features"]).T
    ]


def _evaluate_splits(
    vectors: pa.Array, cuts: SplitThresholds
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's row slice and split indicators. The first indicator is the intercept."""
    feature_indices = np.repeat(
        np.arange(len(cuts)), [len(feature_cuts) for feature_cuts in cuts]
    )
    split_features = np.append(0, feature_indices)
    thresholds = np.concatenate([[np.inf], *cuts])
    matrix = as_matrix(vectors)
    block_size = _TESTS_PER_BLOCK // len(thresholds) + 1
    for start in range(0, len(matrix), block_size):
        block = slice(start, start + block_size)
        yield block, matrix[block, split_features] <= thresholds


def _packed(
    batches: Iterator[pa.RecordBatch], cuts: SplitThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        signs = 2.0 * batch["label"].to_numpy() - 1
        weights = batch["weight"].to_numpy()
        for block, indicators in _evaluate_splits(batch["features"], cuts):
            bits = np.packbits(indicators)
            arrays = {"passed": bits, "signs": signs[block], "weights": weights[block]}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )


def _compute_split_stats(block: Row, coefficients: np.ndarray) -> np.ndarray:
    """Return each split's left-side weight, followed by its residual sum per parameter set."""
    signs, weights = (
        np.frombuffer(block[name])[:, None] for name in ("signs", "weights")
    )
    bits = np.frombuffer(block["passed"], np.uint8)
    indicators = (
        np.unpackbits(bits, count=len(signs) * len(coefficients)).reshape(
            len(signs), -1
        )
        * 1.0
    )
    residuals = 2 * (signs - np.tanh(indicators @ coefficients))
    return indicators.T @ np.hstack([weights, weights * residuals])


class StumpParams(NamedTuple):
    """Learning rate (applied after the first stump), minimum leaf weight and minimum split gain."""

    learning_rate: float
    min_leaf_weight: float
    min_total_gain: float


def _find_best_stump(
    weights: np.ndarray, residuals: np.ndarray, params: StumpParams
) -> np.ndarray:
    """Return the coefficients of the stump that most reduces the residual variance."""
    stump = np.zeros(len(weights))
    right_weights = weights[0] - weights
    min_child_weights = np.minimum(weights, right_weights)
    splits = np.flatnonzero(
        (min_child_weights > 0) & (min_child_weights >= params.min_leaf_weight)
    )
    left = residuals[splits] / weights[splits]
    right = (residuals[0] - residuals[splits]) / right_weights[splits]
    gains = weights[splits] * right_weights[splits] / weights[0] * (left - right) ** 2
    if len(splits) and gains.max() >= params.min_total_gain:
        best = gains.argmax()
        stump[0], stump[splits[best]] = right[best], left[best] - right[best]
    else:
        stump[0] = residuals[0] / weights[0]
    return stump


def fit_boosted_margins(
    df: DataFrame, settings: Sequence[StumpParams], num_rounds: int, seed: int
) -> Column:
    """Train on ``df`` and return a column of margins for dense ``features``, one per parameter set.

    ``df`` must have the columns ``id``, ``label`` (0 or 1), ``features`` and ``weight``.
    """
    cuts = _compute_split_thresholds(df, seed)
    schema = "passed binary, signs binary, weights binary"
    blocks = checkpoint_dataframe(
        df.mapInArrow(partial(_packed, cuts=cuts), schema)
    ).rdd
    coefficients = np.zeros((1 + sum(map(len, cuts)), len(settings)))
    for round_index in range(num_rounds):
        stats = blocks.map(
            partial(_compute_split_stats, coefficients=coefficients)
        ).reduce(operator.add)
        for i, params in enumerate(settings):
            # The first stump is fitted to the -1/+1 labels, which are half the initial residuals.
            scale, rate = (1.0, params.learning_rate) if round_index else (0.5, 1.0)
            coefficients[:, i] += rate * _find_best_stump(
                stats[:, 0], scale * stats[:, i + 1], params
            )

    @F.arrow_udf("array<double>")
    def predict_margins(vectors: pa.Array) -> pa.Array:
        block_margins = [
            indicators @ coefficients
            for _, indicators in _evaluate_splits(vectors, cuts)
        ]
        return as_vectors(np.vstack(block_margins))

    return predict_margins("features")
