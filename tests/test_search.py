"""Tests for cross-validation and hyperparameter search."""

import random

import numpy as np
import pytest

from kerbside.ml import search
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.logistic import Logistic
from kerbside.ml.search_space import propose_points, point_to_params
from kerbside.ml.validation import Study, cross_validate
from kerbside.plans.grievous_models import SVM_SPACE
from tests.helpers import to_pandas, rows
from tests.planted import SLOPE_PROBLEM, generate_synthetic_rows


@pytest.fixture(scope="module")
def study(spark):
    return Study.of(
        SLOPE_PROBLEM, generate_synthetic_rows(spark), CLASS_WEIGHTS, folds=3
    )


def test_grid_sampling_returns_distinct_points_and_exhausts_small_grids():
    grid = {"a": [1, 2, 3], "b": ["x", None]}
    assert len({tuple(point.values()) for point in search.sample_grid(grid, 4)}) == 4
    assert len({tuple(point.values()) for point in search.sample_grid(grid, 99)}) == 6
    assert search.evenly_spaced(20, 100, 5) == [20, 40, 60, 80, 100]
    assert search.evenly_spaced(0.1, 0.3, 50) == pytest.approx(
        np.linspace(0.1, 0.3, 50)
    )


def test_folds_partition_training_rows_and_are_fitted_independently(study):
    test_rows = [
        row
        for fold in study.folds
        for row in rows(fold.split("test").select("case_id"))
    ]
    assert sorted(test_rows) == rows(study.holdout.split("train").select("case_id"))
    for fold in study.folds:
        train_features = np.stack(to_pandas(fold.split("train"))["features"])
        assert (train_features.min(axis=0) == 0).all() and (
            train_features.max(axis=0) == 1
        ).all()


def test_regularization_path_scores_match_separate_fits(study):
    learners = [Logistic(0.001), Logistic(5.0)]
    path_scores = cross_validate(study.folds, learners)
    for trial, learner in enumerate(learners):
        expected = cross_validate(study.folds, [learner]).drop("trial")
        assert rows(
            path_scores.where(path_scores.trial == trial).drop("trial")
        ) == rows(expected)


def test_proposals_skip_inactive_params_and_favour_low_loss_values():
    def compute_loss(point: dict) -> float:
        params = point_to_params(SVM_SPACE, point)
        return 9 if params["degree"] is None else abs(params["degree"] - 7)

    rng, points = random.Random(1), []
    for batch in (1, 2, 3, 4):
        points += propose_points(
            SVM_SPACE, sorted(points, key=compute_loss), batch, 30, rng
        )
    param_sets = [point_to_params(SVM_SPACE, point) for point in points]
    assert all(
        (p["kernel"] == "polynomial") == (p["degree"] is not None) for p in param_sets
    )
    first, *_, last = np.reshape(
        [compute_loss(point) <= 1 for point in points], (4, 30)
    ).mean(axis=1)
    assert first < 0.3 and last > 0.6
