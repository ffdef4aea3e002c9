"""Tests for gradient boosting on binned, aggregated rows against MLlib on the same data."""

from dataclasses import replace

import numpy as np
import pytest

from kerbside.ml import binned_boosting, binning, growth, training, trees
from kerbside.ml.balancing import POSITIVE_WEIGHT
from kerbside.ml.binning import BinnedRows
from kerbside.ml.training import TrainingSet
from kerbside.ml.trees import BoostedTrees
from tests.helpers import to_pandas
from tests.planted import generate_ordinal_points

SHALLOW_BOOSTER = BoostedTrees(4, max_depth=2)
DEEP_BOOSTER = BoostedTrees(3, max_depth=7, min_leaf_weight=40.5, min_gain=0.5)


@pytest.fixture(scope="module")
def cases(spark) -> TrainingSet:
    return TrainingSet.of(
        generate_ordinal_points(spark), 2, 4, POSITIVE_WEIGHT, continuous=2
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a callable that disables MLlib and lowers limits so 3,000 rows span several blocks."""

    def apply_patches() -> None:
        monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
        monkeypatch.setattr(trees, "GBTClassifier", None)
        monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 700)
        monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 800)
        monkeypatch.setattr(binned_boosting, "ROUNDS_PER_CHECKPOINT", 2)

    return apply_patches


def scores(scored_df) -> np.ndarray:
    return to_pandas(scored_df).sort_values("id")["score"].to_numpy()


@pytest.mark.parametrize(
    "learner", [SHALLOW_BOOSTER, DEEP_BOOSTER], ids=["shallow", "deep"]
)
def test_boosting_without_subsampling_matches_mllib(cases, as_if_large, learner):
    mllib_model = learner.train(cases)
    as_if_large()
    binned_model = learner.train(cases)
    model_scores = [
        scores(model.transform(cases.cases)) for model in (binned_model, mllib_model)
    ]
    assert model_scores[0] == pytest.approx(model_scores[1], abs=1e-9)
    assert binned_model.importances == pytest.approx(
        mllib_model.ensemble.featureImportances.toArray()
    )


def test_rows_are_subsampled_once_per_round(spark, cases, as_if_large, monkeypatch):
    as_if_large()
    sample_calls = spark.sparkContext.accumulator(0)
    make_rng = growth._chance

    class CountingGenerator(np.random.Generator):
        def binomial(self, *args):
            sample_calls.add(1)
            return np.random.Generator.binomial(self, *args)

    monkeypatch.setattr(
        growth, "_chance", lambda *key: CountingGenerator(make_rng(*key).bit_generator)
    )
    learner = BoostedTrees(2, max_depth=3, row_share=0.6)
    learner.train(cases)
    assert sample_calls.value == 2 * BinnedRows.of(cases, learner.seed).tasks


def test_node_masks_match_tree_traversal(cases, as_if_large, monkeypatch):
    as_if_large()
    learner = replace(DEEP_BOOSTER, trees=1, row_share=0.7)
    monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 300)
    with monkeypatch.context() as patch:
        patch.setattr(growth, "_MAX_MASKED_NODES", 0)
        expected = learner.train(cases).trees.collect()
    monkeypatch.setattr(growth, "leaves_reached", None)
    assert learner.train(cases).trees.collect() == expected


def test_each_pass_aggregates_only_one_sibling_per_pair(
    spark, cases, as_if_large, monkeypatch
):
    learner = BoostedTrees(1, max_depth=3)
    expected = scores(learner.train(cases).transform(cases.cases))
    as_if_large()
    node_count = spark.sparkContext.accumulator(0)
    original_front_sums = growth._front_sums

    def spy_front_sums(block, **kwargs):
        ((_, sizes),) = sums = original_front_sums(block, **kwargs)
        node_count.add(len(sizes) if block[0] == 0 else 0)
        return sums

    monkeypatch.setattr(growth, "_front_sums", spy_front_sums)
    assert scores(learner.train(cases).transform(cases.cases)) == pytest.approx(
        expected, abs=1e-9
    )
    assert node_count.value == 1 + 1 + 2


def test_many_blocks_use_one_partition_per_core_and_produce_same_trees(
    spark, cases, as_if_large, monkeypatch
):
    as_if_large()
    expected = SHALLOW_BOOSTER.train(cases).trees.collect()
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = set()

    def spy_grown_tree(blocks, *args):
        partition_counts.add(blocks.getNumPartitions())
        return growth.grown_tree(blocks, *args)

    monkeypatch.setattr(binned_boosting, "grown_tree", spy_grown_tree)
    monkeypatch.setattr(binning, "task_count", lambda *_: 3 * parallelism)
    assert sorted(SHALLOW_BOOSTER.train(replace(cases)).trees.collect()) == sorted(
        expected
    )
    assert partition_counts == {parallelism}
