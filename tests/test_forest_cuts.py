"""Compare forests pruned from a single fit with trees trained or pruned individually."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.fit_log import FitLog
from kerbside.ml.forest_size import ForestTooLargeError
from kerbside.ml.pruning import TreePruner, Splits
from kerbside.ml.search import best_trial, random_search
from kerbside.ml.tree_nodes import load_node_table
from kerbside.ml.trees import Forest, PrunedForest
from kerbside.ml.validation import HARD_AUC, Fold, cross_validate
from kerbside.plans.reports import read_best_learner, write_best_learner
from kerbside.sources.outputs import Outputs
from tests.helpers import to_pandas
from tests.planted import SLOPE_PROBLEM, generate_synthetic_rows

PARAM_GRID = {
    "max_features": (1, 3, None),
    "min_split": (2, 30, 200),
    "max_depth": (1, 4, None),
    "max_leaves": (3, 12, None),
}


@pytest.fixture(scope="module")
def fold(spark) -> Fold:
    return Fold.of(SLOPE_PROBLEM, generate_synthetic_rows(spark), CLASS_WEIGHTS)


def generate_random_tree(seed: int) -> dict[int, dict]:
    """Generate tree nodes in pre-order, using few distinct gains so that ties are common."""
    rng, nodes = np.random.default_rng(seed), {}

    def build_subtree(row_count: int, depth: int) -> int:
        node_id = len(nodes)
        node = {
            "id": node_id,
            "rawCount": row_count,
            "impurityStats": [1.0],
            "depth": depth,
        }
        nodes[node_id] = node | {"gain": int(rng.integers(1, 6)), "leftChild": -1}
        if row_count > 1 and rng.random() < 0.85:
            left_count = int(rng.integers(1, row_count))
            nodes[node_id]["leftChild"] = build_subtree(left_count, depth + 1)
            nodes[node_id]["rightChild"] = build_subtree(
                row_count - left_count, depth + 1
            )
        return node_id

    build_subtree(60, 0)
    return nodes


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10_000),
    st.builds(
        TreePruner,
        max_leaves=st.none() | st.integers(1, 20),
        max_depth=st.none() | st.integers(0, 8),
        min_split=st.integers(2, 30),
        min_total_gain=st.integers(0, 3),
    ),
)
def test_pruning_matches_best_first_growth_for_any_limits(seed, pruner):
    nodes, leaves = generate_random_tree(seed), [0]

    def can_split(node: dict) -> bool:
        meets_thresholds = (
            node["rawCount"] >= pruner.min_split
            and node["gain"] >= pruner.min_total_gain
        )
        return (
            node["leftChild"] >= 0
            and node["depth"] != pruner.max_depth
            and meets_thresholds
        )

    def get_leaf_ids(node_id: int) -> list[int]:
        node = nodes[node_id]
        if node["leftChild"] < 0:
            return [node_id]
        return get_leaf_ids(node["leftChild"]) + get_leaf_ids(node["rightChild"])

    while len(leaves) != pruner.max_leaves:
        if not (
            candidates := [
                nodes[node_id]
                for node_id in sorted(leaves)
                if can_split(nodes[node_id])
            ]
        ):
            break
        best = max(candidates, key=lambda node: node["gain"])
        leaves = [*set(leaves) - {best["id"]}, best["leftChild"], best["rightChild"]]
    expected = [leaf for leaf in sorted(leaves) for _ in get_leaf_ids(leaf)]
    assert (
        pruner.destinations(Splits.of(nodes), np.array(get_leaf_ids(0))).tolist()
        == expected
    )


def test_min_split_applies_to_parent_not_children(spark, fold):
    model = PrunedForest(5, max_depth=None, min_split=40).train(fold.training)
    nodes = to_pandas(load_node_table(spark, model.ensemble))
    is_leaf = nodes["leftChild"] < 0
    assert (
        nodes.loc[~is_leaf, "rawCount"].min() >= 40
        and nodes.loc[is_leaf, "rawCount"].min() < 20
    )


def test_search_trains_one_forest_per_family_and_can_be_extended(fold, monkeypatch):
    grow_calls, original_grow = [], Forest._grow
    monkeypatch.setattr(
        Forest,
        "_grow",
        lambda *args: grow_calls.append(args[0]) or original_grow(*args),
    )
    trials = random_search([fold], PrunedForest(5), PARAM_GRID, 81, HARD_AUC)
    assert len(trials) == 81 and len(grow_calls) == 2
    assert len({trial.scores["train"] for trial in trials}) > 10

    best = best_trial(trials)
    refit_counts = fold.counts(
        best.learner.train(fold.training), ["train", "test"]
    ).collect()
    assert sorted(map(tuple, refit_counts)) == sorted(best.fits[0].counts)

    log = FitLog()
    random_search([fold], PrunedForest(5), PARAM_GRID, 2, HARD_AUC, log=log)
    extended_trials = random_search(
        [fold], PrunedForest(5), PARAM_GRID, 81, HARD_AUC, log=log
    )
    assert [trial.scores for trial in extended_trials] == [
        trial.scores for trial in trials
    ]


def test_pruned_forests_trained_on_one_class_predict_that_class(spark):
    single_class_fold = Fold.of(
        SLOPE_PROBLEM,
        generate_synthetic_rows(spark, 60).where("slope = 0"),
        CLASS_WEIGHTS,
    )
    counts = to_pandas(
        cross_validate(
            [single_class_fold], [PrunedForest(3), PrunedForest(3, min_split=9)]
        )
    )
    assert set(counts["trial"]) == {0, 1} and set(counts["prediction"]) == {0}


def test_oversized_unpruned_forest_error_suggests_grown_leaves(fold):
    oversized_forest = PrunedForest(500, max_leaves=4, max_model_mb=8)
    with pytest.raises(
        ForestTooLargeError, match="give grown_leaves a value of 8 or less"
    ):
        oversized_forest.train(fold.training)
    assert (
        replace(oversized_forest, grown_leaves=8).model_bytes(fold.training)
        <= 8 * 2**20
    )


def test_pruned_forest_round_trips_as_best_learner(spark, tmp_path):
    best_learner = PrunedForest(7, min_split=18, grown_leaves=500)
    write_best_learner(Outputs(spark, "search", str(tmp_path)), best_learner)
    assert read_best_learner(spark, str(tmp_path), Forest) == (best_learner, None)
