"""L2-regularised logistic regression.

The objective is half the sum of squared coefficients plus ``c`` times the weighted sum of
log losses. The intercept is not penalised, and features are not standardised.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.sparse_vectors import get_vector_format
from kerbside.functions.vectors import as_vectors
from kerbside.ml.newton import loss_derivatives, with_intercept
from kerbside.ml.stages import Stage
from kerbside.ml.training import ConstantModel, Learner, TrainingSet, with_probabilities

MAX_NEWTON_STEPS = 100
STEP_TOLERANCE = 1e-6


@dataclass(eq=False)
class LogisticModel(Stage):
    """Fitted logistic regression model with one coefficient per feature and an intercept."""

    coefficients: Sequence[float]
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dot_product = get_vector_format(dataset).dot(
            F.col("features"), self.coefficients
        )
        probability = 1 / (1 + F.exp(-dot_product - self.intercept))
        score = F.col("score")
        return with_probabilities(
            dataset.withColumn("score", probability), F.array(1 - score, score)
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression fitted to convergence by MLlib; ``c`` is inverse regularisation strength.

    If a class is missing from the training data, the objective has no minimum and scores are null.
    """

    c: float = 1.0

    def __post_init__(self):
        if self.c <= 0:
            raise ValueError("c must be above 0")

    def _untrained(self, training: TrainingSet) -> Stage:
        return ConstantModel([None, None])

    def family(self, training: TrainingSet) -> Hashable:
        """Return the joint training key: on dense two-class data, all ``c`` values share passes."""
        return Logistic if len(training.sizes) == 2 and not training.is_sparse else self

    @staticmethod
    def predict_together(
        learners: Sequence["Logistic"], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        return predict_along_path(
            df, fit_regularization_path(training, [learner.c for learner in learners])
        )

    def _train(self, training: TrainingSet) -> LogisticModel:
        if not training.width:
            neg_weight, pos_weight = (
                training.sizes[label] * training.weights[label] for label in (0, 1)
            )
            return LogisticModel([], math.log(pos_weight / neg_weight))
        model = LogisticRegression(
            regParam=1 / (self.c * training.total_weight),
            standardization=False,
            weightCol="weight",
            maxIter=1000,
            tol=1e-13,
        ).fit(training.for_mllib(training.distinct_rows))
        return LogisticModel(model.coefficients.toArray().tolist(), model.intercept)


def _aggregate_derivatives(df: DataFrame, coefficients: np.ndarray) -> list[np.ndarray]:
    """Compute each model's loss, gradient and Hessian in a single pass over ``df``."""
    num_models, dim = coefficients.shape
    totals = (
        df.mapInArrow(
            partial(loss_derivatives, coefficients=coefficients),
            "entry bigint, value double",
        )
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = totals.sort_by("entry")["value"].to_numpy().reshape(num_models, -1)
    return [
        sums[:, 0],
        sums[:, 1 : 1 + dim],
        sums[:, 1 + dim :].reshape(num_models, dim, dim),
    ]


def fit_regularization_path(
    training: TrainingSet, c_values: Sequence[float]
) -> np.ndarray:
    """Fit :class:`Logistic` for each of ``c_values``; return coefficient rows, intercept last.

    MLlib needs dozens of passes over the data per value. Newton's method needs about six, shared
    across all values. The Hessian grows quadratically with the number of features, so this is
    best suited to low-dimensional data.
    """
    is_penalised = np.append(np.ones(training.width), 0.0)
    penalties = is_penalised / np.asarray(c_values, dtype=float)[:, None]
    coefficients = np.zeros_like(penalties)
    steps = np.zeros_like(penalties)
    best_objectives = np.full(len(c_values), np.inf)
    for _ in range(MAX_NEWTON_STEPS):
        candidates = coefficients - steps
        losses, gradients, hessians = _aggregate_derivatives(
            training.distinct_rows, candidates
        )
        objectives = losses + (penalties * candidates**2).sum(axis=1) / 2
        for i, penalty in enumerate(penalties):
            if objectives[i] > best_objectives[i] * (1 + 1e-12):
                steps[i] /= 2
                continue
            coefficients[i], best_objectives[i] = candidates[i], objectives[i]
            penalised_gradient = gradients[i] + penalty * candidates[i]
            steps[i] = np.linalg.solve(
                hessians[i] + np.diag(penalty), penalised_gradient
            )
        if np.abs(steps).max() < STEP_TOLERANCE:
            return coefficients - steps
    raise RuntimeError(
        f"logistic regression did not converge in {MAX_NEWTON_STEPS} steps"
    )


def predict_along_path(df: DataFrame, path: np.ndarray) -> DataFrame:
    """Return each row once per model in ``path``, with its ``trial`` index and ``prediction``."""

    @F.arrow_udf("array<int>")
    def predict(features: pa.Array) -> pa.Array:
        return as_vectors((with_intercept(features) @ path.T > 0).astype(np.int32))

    return df.select(
        "*", F.posexplode(predict("features")).alias("trial", "prediction")
    )
