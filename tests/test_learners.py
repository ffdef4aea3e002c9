"""Test training and scoring of each learner on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from kerbside.ml.balancing import CLASS_WEIGHTS, OVERSAMPLING, UNBALANCED
from kerbside.ml.classifier import Classifier, ClassificationProblem
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.logistic import Logistic, fit_regularization_path
from kerbside.ml.training import TrainingSet
from kerbside.ml.tree_nodes import leaf_counts
from kerbside.ml.trees import BoostedTrees, Forest
from kerbside.ml.validation import Fold
from kerbside.plans.matrices import GRIEVOUS, split_by_year, load_study_rows
from tests.helpers import to_pandas, roc_auc, rows, settings
from tests.planted import RING_PROBLEM, SLOPE_PROBLEM, generate_synthetic_rows


@pytest.fixture(scope="module")
def table(spark):
    return generate_synthetic_rows(spark)


@pytest.fixture(scope="module")
def slope(table):
    return Fold.of(SLOPE_PROBLEM, table, CLASS_WEIGHTS)


@pytest.fixture(scope="module")
def ring(table):
    return Fold.of(RING_PROBLEM, table, CLASS_WEIGHTS)


def _compute_test_auc(fold, learner) -> float:
    predictions = to_pandas(learner.train(fold.training).transform(fold.split("test")))
    return roc_auc(predictions["label"], predictions["score"])


def test_tree_scoring_rejects_null_features(slope):
    model = Forest(trees=1).train(slope.training)
    null_features_df = slope.points.withColumn(
        "features", F.expr("array(0.5d, NULL, 0.5d)")
    )
    with pytest.raises(Exception, match="impute or drop"):
        model.transform(null_features_df).collect()


@pytest.mark.parametrize("allowed", [2, 12, 25])
def test_forests_approach_but_never_exceed_max_leaves(ring, allowed):
    model = Forest(trees=30, max_depth=None, max_leaves=allowed).train(ring.training)
    leaves_per_tree = leaf_counts(model.ensemble)
    assert min(leaves_per_tree) > 1 and 0.7 * allowed <= max(leaves_per_tree) <= allowed


def test_min_leaf_weight_and_min_split_reduce_leaf_count_in_deep_trees(
    spark, medium_dir
):
    study_df = split_by_year(load_study_rows(spark, medium_dir, GRIEVOUS))
    training = Fold.of(GRIEVOUS, study_df, CLASS_WEIGHTS).training

    def count_leaves(learner) -> int:
        return leaf_counts(learner.train(training).ensemble)[0]

    boosted_counts = [
        count_leaves(BoostedTrees(1, max_depth=15, min_leaf_weight=w))
        for w in (0, 3, 8)
    ]
    forest_counts = [
        count_leaves(Forest(1, max_depth=15, min_split=size)) for size in (2, 6, 14)
    ]
    assert (
        boosted_counts[0] > boosted_counts[1] > boosted_counts[2]
        and forest_counts[0] > forest_counts[1] > forest_counts[2]
    )


def test_root_split_requires_min_gain(spark):
    points = spark.range(2_000).selectExpr(
        "id",
        "int(id div 2 % 10 < 4 + id % 2 * 2) AS label",
        "array(double(id % 2)) AS features",
    )
    training = TrainingSet.of(points, classes=2, width=1)
    root_gain = 2_000 * (np.log(2) + 0.4 * np.log(0.4) + 0.6 * np.log(0.6))

    def count_leaves(gain_fraction: float) -> list[int]:
        learner = BoostedTrees(2, min_gain=gain_fraction * root_gain)
        return leaf_counts(learner.train(training).ensemble)

    assert (count_leaves(0.97), count_leaves(1.03)) == ([1, 2], [1, 1])
    assert (count_leaves(0.97 / 4)[0], count_leaves(1.03 / 4)[0]) == (2, 1)


@pytest.mark.parametrize(
    "learner", [Forest(3, max_depth=4), BoostedTrees(4, max_depth=3)], ids=str
)
def test_tree_scores_are_independent_of_parallelism(spark, monkeypatch, learner):
    table = generate_synthetic_rows(spark, 24_000)

    def compute_scores(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with settings(spark, {"spark.sql.shuffle.partitions": str(parallelism)}):
            fold = Fold.of(SLOPE_PROBLEM, table.repartition(parallelism), CLASS_WEIGHTS)
            model = learner.train(fold.training)
            return rows(model.transform(fold.points).select("case_id", "score"))

    assert compute_scores(2) == compute_scores(5)


def test_large_min_leaf_weight_prevents_boosting_splits(slope):
    model = BoostedTrees(trees=2, min_leaf_weight=10_000).train(slope.training)
    assert model.ensemble.totalNumNodes == 2


def test_both_logistic_solvers_converge_to_optimum(slope):
    training_pdf = to_pandas(slope.training.rows)
    design_matrix = np.column_stack(
        [np.stack(training_pdf["features"]), np.ones(len(training_pdf))]
    )
    c_values = [0.0001, 0.2, 500.0]
    for c, coefficients in zip(
        c_values, fit_regularization_path(slope.training, c_values), strict=True
    ):
        residuals = training_pdf["weight"] * (
            1 / (1 + np.exp(-design_matrix @ coefficients)) - training_pdf["label"]
        )
        assert (
            np.abs(
                residuals @ design_matrix + np.append(coefficients[:-1], 0) / c
            ).max()
            < 1e-7
        )
        model = Logistic(c).train(slope.training)
        assert [*model.coefficients, model.intercept] == pytest.approx(
            coefficients, rel=1e-5, abs=1e-5
        )


def test_unlabelled_rows_are_scored_but_excluded_from_training(table):
    partly_labelled_df = table.withColumn(
        "slope", F.when(F.col("split") == "train", F.col("slope"))
    )
    fitted = Classifier(SLOPE_PROBLEM, Logistic()).fit(partly_labelled_df)
    fitted_on_labelled = Classifier(SLOPE_PROBLEM, Logistic()).fit(
        partly_labelled_df.dropna(subset="slope")
    )
    assert fitted.model.coefficients == fitted_on_labelled.model.coefficients
    assert (
        fitted.transform(partly_labelled_df).dropna(subset="score").count()
        == table.count()
    )


def test_fit_rejects_reserved_column_names(table):
    with pytest.raises(ValueError, match="rename"):
        Classifier(SLOPE_PROBLEM, Logistic()).fit(table.withColumn("id", F.lit(1)))


def test_training_set_is_independent_of_test_rows_and_row_order(table):
    features = FeatureSet(
        quantities=("x", "y"), target_encoded=("colour",), impute=True
    )
    problem = ClassificationProblem(features, ["case_id"], "slope")
    overrides = {"x": F.lit(99.0), "colour": F.lit("red"), "slope": F.lit(1)}
    modified_test_df = table.where("split = 'test'").withColumns(overrides)
    shuffled_df = modified_test_df.union(table.where("split = 'train'")).repartition(7)
    original_fold, modified_fold = (
        Fold.of(problem, df, OVERSAMPLING) for df in (table, shuffled_df)
    )
    assert (
        original_fold.training.rows.collect() == modified_fold.training.rows.collect()
    )
    assert (
        original_fold.rebalanced(UNBALANCED).training.sizes
        == original_fold.training.real_sizes
    )
