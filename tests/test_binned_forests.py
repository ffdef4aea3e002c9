"""Compare forests trained on aggregated, binned rows with MLlib forests on the same data."""

from dataclasses import replace

import numpy as np
import pytest

from kerbside.ml import growth, training, tree_table, trees
from kerbside.ml.balancing import CLASS_WEIGHTS, OVERSAMPLING
from kerbside.ml.training import TrainingSet
from kerbside.ml.tree_table import TreeTable
from kerbside.ml.trees import Forest, rank_feature_importances
from tests.helpers import to_pandas
from tests.planted import generate_ordinal_points

FEATURE_NAMES = ["grade", "other_grade", "flag", "other_flag"]
SINGLE_TREE = Forest(1, max_depth=9, min_split=80, max_features="all", bootstrap=False)
RANDOM_FOREST = Forest(5, max_depth=None, min_split=10, max_features=3)


@pytest.fixture(scope="module")
def cases(spark) -> TrainingSet:
    return TrainingSet.of(
        generate_ordinal_points(spark, classes=3), 3, 4, CLASS_WEIGHTS, continuous=2
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that forces the multi-block path for 3,000 rows and disables MLlib."""

    def force_binned_training() -> None:
        monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
        monkeypatch.setattr(trees, "RandomForestClassifier", None)
        monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 700)
        monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 800)

    return force_binned_training


def chances(model, training_set: TrainingSet) -> np.ndarray:
    return np.stack(
        to_pandas(model.transform(training_set.cases)).sort_values("id")[
            "probabilities"
        ]
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_depth": 2}, {"min_split": 300, "max_leaves": 10}]
)
def test_tree_without_sampling_matches_mllib(cases, as_if_large, limits):
    expected = replace(SINGLE_TREE, **limits).train(cases)
    as_if_large()
    actual = replace(SINGLE_TREE, **limits).train(cases)
    assert chances(actual, cases) == pytest.approx(chances(expected, cases), abs=1e-12)
    importances = [
        (name, pytest.approx(x), rank)
        for name, x, rank in rank_feature_importances(expected, FEATURE_NAMES)
    ]
    assert rank_feature_importances(actual, FEATURE_NAMES) == importances


def test_binning_of_oversampled_rows_matches_mllib(cases, as_if_large):
    oversampled = TrainingSet.of(
        cases.cases.drop("weight"), 3, 4, OVERSAMPLING, continuous=2
    )
    oversampled = replace(oversampled, cases=oversampled.rows)
    tree = replace(SINGLE_TREE, max_depth=4)
    expected = chances(tree.train(oversampled), cases)
    as_if_large()
    assert chances(tree.train(oversampled), cases) == pytest.approx(expected, abs=1e-12)


def test_trees_are_distinct_and_reach_max_leaves(cases, as_if_large):
    as_if_large()
    trees_pdf = to_pandas(replace(RANDOM_FOREST, max_leaves=8).train(cases).trees)
    assert (
        sorted(trees_pdf["tree"]) == list(range(5))
        and trees_pdf["leaves"].map(bytes).nunique() == 5
    )
    assert {len(np.frombuffer(leaves)) for leaves in trees_pdf["leaves"]} == {
        8 * cases.classes
    }


def test_predictions_are_independent_of_batch_and_part_size(
    cases, as_if_large, monkeypatch, tmp_path
):
    as_if_large()
    expected = chances(RANDOM_FOREST.train(cases), cases)
    monkeypatch.setattr(trees, "TREES_PER_BATCH", 2)
    RANDOM_FOREST.train(cases).save(str(tmp_path / "model"))
    loaded_model = TreeTable.load(str(tmp_path / "model"))
    monkeypatch.setattr(
        tree_table, "PART_BYTES", to_pandas(loaded_model.trees)["size"].sum() // 2
    )
    assert chances(loaded_model, cases) == pytest.approx(expected, abs=1e-12)
    assert expected.sum(axis=1) == pytest.approx(1)


def test_shuffle_row_limit_shrinks_batches_without_changing_predictions(
    cases, as_if_large, monkeypatch
):
    as_if_large()
    expected = chances(RANDOM_FOREST.train(cases), cases)
    batches = []

    def forest_trees_spy(rows, batch, *args):
        batches.append(batch)
        return growth.forest_trees(rows, batch, *args)

    monkeypatch.setattr(trees, "forest_trees", forest_trees_spy)
    monkeypatch.setattr(trees, "MAX_SHUFFLED_ROWS", 1_000)
    assert chances(RANDOM_FOREST.train(cases), cases).tolist() == expected.tolist()
    assert sorted(batches) == [[0, 1], [2, 3], [4]]
