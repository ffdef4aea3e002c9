"""Tests that forests exceeding the model memory limit match a single MLlib model with the same trees."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from kerbside.ml import trees
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.forest_size import BYTES_PER_LEAF
from kerbside.ml.tree_nodes import joined, leaf_counts, prune_ensemble
from kerbside.ml.trees import (
    PrunedForest,
    StoredForest,
    TreeModel,
    rank_feature_importances,
)
from kerbside.ml.validation import Fold
from tests.helpers import to_pandas
from tests.planted import SLOPE_PROBLEM, generate_synthetic_rows

PRUNED_FOREST = PrunedForest(3, max_leaves=4)
LEAVES_IN_MEMORY = 45


@pytest.fixture(scope="module")
def fold(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            trees, "model_memory", lambda _: LEAVES_IN_MEMORY * BYTES_PER_LEAF
        )
        yield Fold.of(SLOPE_PROBLEM, generate_synthetic_rows(spark, 400), CLASS_WEIGHTS)


@pytest.fixture(scope="module")
def model(fold) -> StoredForest:
    return PRUNED_FOREST.whole.train(fold.training)


@pytest.fixture(scope="module")
def whole(model) -> TreeModel:
    return TreeModel.of(joined(model.batches).load(RandomForestClassificationModel))


def scores(predictions) -> np.ndarray:
    return (
        to_pandas(predictions.select("case_id", "score"))
        .sort_values("case_id")
        .to_numpy()
    )


def test_forest_exceeding_memory_limit_is_complete_and_survives_save_and_load(
    fold, model, whole, tmp_path
):
    leaves_per_tree = leaf_counts(whole.ensemble)
    assert len(leaves_per_tree) == 3 and sum(leaves_per_tree) > LEAVES_IN_MEMORY
    model.save(str(tmp_path / "model"))
    duplicated_df = fold.points.union(fold.points)
    actual = scores(StoredForest.load(str(tmp_path / "model")).transform(duplicated_df))
    assert actual == pytest.approx(scores(whole.transform(duplicated_df)), abs=1e-11)


def test_feature_importances_include_all_batches(fold, model, whole):
    actual, expected = (
        rank_feature_importances(forest, fold.feature_names)
        for forest in (model, whole)
    )
    assert actual == [
        (name, pytest.approx(importance), rank) for name, importance, rank in expected
    ]


def test_pruning_stored_forest_matches_pruning_single_model(spark, fold, whole):
    pruned = TreeModel.of(prune_ensemble(spark, whole.ensemble, PRUNED_FOREST.pruning))
    learners = [PRUNED_FOREST, replace(PRUNED_FOREST, max_leaves=None, max_depth=None)]
    trials_df = PrunedForest.predict_together(learners, fold.training, fold.points)
    refit_df = PRUNED_FOREST.train(fold.training).transform(fold.points)
    pairs = [
        (trials_df.where("trial = 0"), pruned),
        (trials_df.where("trial = 1"), whole),
        (refit_df, pruned),
    ]
    for actual, reference_model in pairs:
        assert scores(actual) == pytest.approx(
            scores(reference_model.transform(fold.points)), abs=1e-11
        )
