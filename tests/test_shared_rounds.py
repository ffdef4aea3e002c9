"""Tests that boosted models trained in shared rounds match models trained individually."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from kerbside.functions.vectors import as_vectors
from kerbside.ml import binned_boosting, growth, training, trees
from kerbside.ml.balancing import POSITIVE_WEIGHT
from kerbside.ml.binning import BinnedRows, Bins
from kerbside.ml.trees import BoostedTrees
from kerbside.ml.validation import (
    TRAIN_TEST_SPLITS,
    Fold,
    cross_validate,
    prepare_folds,
)
from tests.helpers import rows
from tests.planted import SLOPE_PROBLEM, generate_synthetic_rows

SHALLOW_BOOSTER = BoostedTrees(3, learning_rate=0.2, max_depth=2, row_share=0.8)
DEEP_BOOSTER = BoostedTrees(2, max_depth=7, min_leaf_weight=8.0, feature_share=0.7)


@pytest.fixture(scope="module")
def folds(spark) -> list[Fold]:
    df = generate_synthetic_rows(spark).selectExpr("*", "int(case_id % 2) AS fold")
    return prepare_folds(SLOPE_PROBLEM, df, POSITIVE_WEIGHT, 2)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Lower the size thresholds so a fold's 600 training rows span several blocks."""
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 450)


def test_cross_validation_shares_rounds_and_matches_individual_fits(folds, monkeypatch):
    rounds = []
    learners = [SHALLOW_BOOSTER, DEEP_BOOSTER]

    def grown_tree_spy(blocks, tree_index, *args):
        rounds.append(tree_index)
        return growth.grown_tree(blocks, tree_index, *args)

    monkeypatch.setattr(binned_boosting, "grown_tree", grown_tree_spy)
    cv_results = cross_validate(folds, learners)
    assert rounds == [0, 1, 2]
    for fold, trial in [(0, 1), (1, 0)]:
        expected = folds[fold].counts(
            learners[trial].train(folds[fold].training), TRAIN_TEST_SPLITS
        )
        actual = cv_results.filter(f"fold = {fold} AND trial = {trial}").select(
            *expected.columns
        )
        assert rows(actual) == rows(expected)


def test_shared_rounds_produce_same_trees_as_individual_fits(folds):
    fits = [
        (DEEP_BOOSTER, folds[0].training),
        (replace(DEEP_BOOSTER, trees=1, seed=7), folds[1].training),
    ]
    for (learner, train_data), model in zip(
        fits, BoostedTrees.train_together(fits), strict=True
    ):
        assert sorted(model.trees.collect()) == sorted(
            learner.train(train_data).trees.collect()
        )


def test_boosting_cleans_up_round_checkpoints(spark, folds, monkeypatch):
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_CHECKPOINT", 1)
    BinnedRows.of(folds[0].training, SHALLOW_BOOSTER.seed)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    SHALLOW_BOOSTER.train(folds[0].training)
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_binned_splits_match_thresholds_on_raw_vectors():
    bins = Bins(
        [np.linspace(0.02, 0.98, 31).tolist(), [], *[[0.5]] * 7, *[[0.25, 0.75]] * 5]
    )
    vectors = np.random.default_rng(1).random((500, len(bins.cuts)))
    codes = bins.columns(bins.coded(as_vectors(vectors)))
    for split, threshold in enumerate(np.concatenate(bins.cuts), start=1):
        assert (
            bins.outcomes_of_test(codes, split)
            == (vectors[:, bins.feature[split]] > threshold)
        ).all()
