"""Small synthetic datasets whose labels are known functions of the features."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbside.ml.classifier import ClassificationProblem
from kerbside.ml.feature_sets import FeatureSet
from kerbside.sources.tables import create_summary_table

FEATURES = FeatureSet(quantities=("x", "y", "noise"))
SLOPE_PROBLEM = ClassificationProblem(FEATURES, ["case_id"], "slope")
RING_PROBLEM = ClassificationProblem(FEATURES, ["case_id"], "ring")


def generate_synthetic_rows(spark: SparkSession, n_rows: int = 1_200) -> DataFrame:
    """Generate train and test rows with two binary labels.

    ``slope`` is 1 where ``x`` plus Gaussian noise exceeds a threshold, and ``ring`` is 1 where
    (x, y) is near the centre of the unit square.
    """
    rng = np.random.default_rng(11)
    records = [
        (
            case_id,
            "test" if case_id % 4 == 0 else "train",
            x,
            y,
            noise,
            ("red", "green", "blue", None, "red")[case_id % 5],
            int(x + rng.normal(0, 0.1) > 0.75),
            int((x - 0.5) ** 2 + (y - 0.5) ** 2 < 0.09),
        )
        for case_id, (x, y, noise) in enumerate(rng.random((n_rows, 3)).tolist())
    ]
    schema = """case_id bigint, split string, x double, y double, noise double, colour string,
        slope int, ring int"""
    return create_summary_table(spark, records, schema)


def generate_ordinal_points(
    spark: SparkSession, classes: int = 2, n_rows: int = 3_000
) -> DataFrame:
    """Generate labelled points with two ordinal and two binary features.

    Many feature vectors are duplicates. The label tends to increase with the first feature.
    """
    rng = np.random.default_rng(5)
    features = rng.integers((25, 9, 2, 2), size=(n_rows, 4)) / (24, 8, 1, 1)
    latent_scores = features @ (1, 0.5, 0.3, -0.1) + rng.normal(0, 0.3, n_rows)
    labels = np.searchsorted((1.0, 1.4)[: classes - 1], latent_scores)
    records = zip(range(n_rows), labels.tolist(), features.tolist(), strict=True)
    return create_summary_table(
        spark, records, "id bigint, label int, features array<double>"
    )
