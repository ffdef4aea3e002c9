"""Tests for boosted trees: scores, split limits, early-stopping validation and parallel fits."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from kerbside.ml.balancing import OVERSAMPLING, POSITIVE_WEIGHT
from kerbside.ml.training import ConstantModel
from kerbside.ml.tree_nodes import load_node_table
from kerbside.ml.trees import BoostedTrees
from kerbside.ml.validation import Fold, cross_validate
from tests.helpers import to_pandas, rows
from tests.planted import SLOPE_PROBLEM, generate_synthetic_rows

AGGRESSIVE_BOOSTER = BoostedTrees(
    trees=8, learning_rate=0.8, max_depth=4, feature_share=0.7
)


@pytest.fixture(scope="module")
def table(spark):
    return generate_synthetic_rows(spark).replace("test", "validation", "split")


@pytest.fixture(scope="module")
def fold(table) -> Fold:
    return Fold.of(SLOPE_PROBLEM, table, POSITIVE_WEIGHT)


@pytest.fixture(scope="module")
def eager(fold):
    return AGGRESSIVE_BOOSTER.train(fold.training)


def test_validation_rows_are_weighted_instead_of_oversampled(fold):
    training = fold.rebalanced(OVERSAMPLING).training
    assert training.validation_rows.count() == 300
    weights = rows(training.validation_rows.select("label", "weight").distinct())
    assert weights == [(0, 1.0), (1, training.real_sizes[0] / training.real_sizes[1])]


def test_early_stopping_requires_validation_rows(spark):
    training = Fold.of(
        SLOPE_PROBLEM, generate_synthetic_rows(spark), POSITIVE_WEIGHT
    ).training
    with pytest.raises(ValueError, match="validation"):
        BoostedTrees(stop_tolerance=0.01).train(training)


def test_min_gain_is_enforced_below_the_root(spark, fold):
    def compute_split_gains(min_gain: float) -> np.ndarray:
        model = BoostedTrees(3, max_depth=5, min_gain=min_gain).train(fold.training)
        splits = to_pandas(
            load_node_table(spark, model.ensemble).where("leftChild >= 0 AND id > 0")
        )
        return (splits["gain"] * splits["impurityStats"].str[0] / 8).to_numpy()

    assert compute_split_gains(0).min() < 1 <= compute_split_gains(1).min()


STUMPS = [
    BoostedTrees(6, learning_rate=1.0, max_depth=1),
    BoostedTrees(6, learning_rate=0.2, max_depth=1, min_leaf_weight=500),
    BoostedTrees(6, max_depth=1, min_gain=30),
    BoostedTrees(6, max_depth=1, min_gain=10_000),
]


def test_batched_stumps_match_individual_fits(fold):
    batch_predictions = to_pandas(
        BoostedTrees.predict_together(STUMPS, fold.training, fold.points)
    )
    for trial, learner in enumerate(STUMPS):
        expected = to_pandas(
            learner.train(fold.training).transform(fold.points)
        ).sort_values("case_id")
        actual = batch_predictions[batch_predictions["trial"] == trial].sort_values(
            "case_id"
        )
        assert actual["score"].tolist() == pytest.approx(
            expected["score"].tolist(), abs=1e-10
        )
        assert actual["prediction"].tolist() == expected["prediction"].tolist()


def test_cross_validation_does_not_fit_stumps_individually(fold, monkeypatch):
    monkeypatch.setattr(BoostedTrees, "_train", None)
    counts = to_pandas(cross_validate([fold], STUMPS, ["train"]))
    assert counts.groupby("trial")["cases"].sum().tolist() == [900] * len(STUMPS)


def test_fits_on_few_distinct_rows_run_concurrently(fold, monkeypatch):
    start_barrier = threading.Barrier(4, timeout=60)

    def fake_train(learner, training):
        start_barrier.wait()
        return ConstantModel(training.shares)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(BoostedTrees, "_train", fake_train)
    large_fold = replace(fold, training=replace(fold.training, row_count=5_000_000))
    learners = [BoostedTrees(max_depth=depth) for depth in (2, 3, 4, 5)]
    assert set(
        to_pandas(cross_validate([large_fold], learners, ["train"]))["trial"]
    ) == {0, 1, 2, 3}


def test_validation_partition_count_depends_only_on_row_count(fold):
    repartitioned = replace(
        fold.training, held_out=fold.training.held_out.repartition(9)
    )
    assert repartitioned.validation_rows.rdd.getNumPartitions() == 1
