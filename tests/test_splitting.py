"""Tests for the NumPy tree routines on binned rows, using plain loops as the reference."""

import numpy as np
import pytest

from kerbside.functions.vectors import as_vectors
from kerbside.ml import splitting
from kerbside.ml.binning import Bins
from kerbside.ml.splitting import SplitCriterion, grow_subtree

BINS = Bins([np.linspace(0.02, 0.98, 31).tolist()] * 2 + [[0.25, 0.75]] * 5)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    return np.random.default_rng(2).random((600, len(BINS.cuts)))


@pytest.fixture(scope="module")
def sample(vectors) -> splitting.Sample:
    labels = np.random.default_rng(3).integers(2, size=len(vectors))
    return (
        BINS.columns(BINS.coded(as_vectors(vectors))),
        labels,
        np.ones((1, len(vectors))),
    )


@pytest.mark.parametrize(("depth", "leaf_rows"), [(1, 400), (1, 1), (4, 1), (30, 1)])
def test_precomputed_split_outcomes_route_rows_to_correct_leaves(
    vectors, sample, depth, leaf_rows
):
    criterion = SplitCriterion(BINS, depth, 3, 0.0, leaf_rows, class_weights=(1.0, 1.0))
    tree = grow_subtree(sample, 0, criterion, np.random.default_rng(4))
    thresholds = np.concatenate([[np.inf], *BINS.cuts])

    def find_leaf(vector: np.ndarray, node: int = 0) -> int:
        while split := tree.test[node]:
            node = tree.left[node] + (vector[BINS.feature[split]] > thresholds[split])
        return node

    actual = splitting.find_leaves_from_outcomes(
        BINS.all_outcomes(sample[0]), tree.test, tree.left
    )
    assert actual.tolist() == list(map(find_leaf, vectors))


def test_evaluates_only_valid_splits_and_selects_highest_gain(sample, monkeypatch):
    criterion = SplitCriterion(
        BINS, 5, len(BINS.cuts), 0.0, 200, class_weights=(1.0, 3.0)
    )
    rows = np.arange(600)
    sums = criterion.sums(sample, rows, 0 * rows, 1)

    def weighted_gini(class_counts: np.ndarray) -> float:
        weights = class_counts * criterion.class_weights
        return weights.sum() - weights @ weights / weights.sum()

    totals = sums[:, 0, 0]
    gains = {
        split: weighted_gini(totals)
        - weighted_gini(left_counts)
        - weighted_gini(totals - left_counts)
        for split, left_counts in enumerate(sums[:, 0].T)
        if 200 <= left_counts.sum() <= 400
    }
    input_sizes = []
    original = SplitCriterion._weighed
    monkeypatch.setattr(
        SplitCriterion,
        "_weighed",
        lambda self, x: input_sizes.append(x[0].size) or original(self, x),
    )
    (split,), (gain,) = criterion.best(sums, np.random.default_rng(0))
    assert (split, gain) == (
        max(gains, key=gains.get),
        pytest.approx(max(gains.values())),
    )
    assert max(input_sizes) == len(gains)
