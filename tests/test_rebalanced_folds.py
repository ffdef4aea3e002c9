"""Tests for sharing data scans across folds and across a forest's tree batches."""

from dataclasses import replace

import numpy as np
import pytest

from kerbside.domain import ENGINE_CAPACITY
from kerbside.ml import growth, training, trees
from kerbside.ml.balancing import CLASS_WEIGHTS, BalancingStrategy
from kerbside.ml.binning import BinnedRows
from kerbside.ml.classifier import ClassificationProblem
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.imputation import MedianImputer
from kerbside.ml.training import TrainingSet
from kerbside.ml.tree_table import TreeTable
from kerbside.ml.validation import (
    TRAIN_TEST_SPLITS,
    Fold,
    cross_validate,
    prepare_folds,
)
from tests.helpers import rows
from tests.planted import (
    SLOPE_PROBLEM,
    generate_ordinal_points,
    generate_synthetic_rows,
)


def test_folds_share_value_counts_without_leakage(spark, monkeypatch):
    folds_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS case_id",
        "nullif(int(id % 3), 2) AS fold",
        "get(array('Car', 'Pedal cycle', 'Electric motorcycle'), int(id % 4)) AS vehicle_type",
        "if(id % 5 = 0, NULL, double(id % 11 + 7 * (id % 3))) AS age_of_casualty",
        "if(id % 7 = 0 OR id % 4 = 2, NULL, double(id % 12)) AS age_of_driver",
        f"if(id % 11 = 0, NULL, double(900 + id % 13 * (1 + id % 3))) AS {ENGINE_CAPACITY}",
        "int(id % 2) AS hurt",
    )
    numeric_cols = ("age_of_casualty", "age_of_driver", ENGINE_CAPACITY)
    features = FeatureSet(numeric_cols, one_hot=("vehicle_type",), impute=True)
    problem = ClassificationProblem(features, ["case_id"], "hurt")
    split_df = folds_df.selectExpr("*", "if(fold = 1, 'test', 'train') AS split")
    standalone_fold = Fold.of(problem, split_df, CLASS_WEIGHTS)
    monkeypatch.setattr(MedianImputer, "_fit", None)
    first, second = prepare_folds(problem, folds_df, CLASS_WEIGHTS, 2)
    assert rows(second.points) == rows(standalone_fold.points)
    assert rows(first.points.drop("split")) != rows(second.points.drop("split"))


def test_resampled_fold_deduplicates_binned_points_before_scoring(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    undersampling = BalancingStrategy(sizes=lambda sizes: {0: sizes[0] // 2})
    fold = Fold.of(
        replace(SLOPE_PROBLEM, features=FeatureSet(("x",))),
        generate_synthetic_rows(spark),
        undersampling,
    )
    forest = trees.Forest(2, max_depth=3)
    row_counts = []
    original_transform = TreeTable._transform
    expected = fold.counts(forest.train(fold.training), TRAIN_TEST_SPLITS)

    def transform_spy(model, points):
        row_counts.append(points.count())
        return original_transform(model, points)

    monkeypatch.setattr(TreeTable, "_transform", transform_spy)
    assert rows(cross_validate([fold], [forest]).select(*expected.columns)) == rows(
        expected
    )
    assert len(row_counts) == 1 and row_counts[0] <= 32 * 2 * len(TRAIN_TEST_SPLITS)


def test_small_batches_share_scans_and_bootstrap_each_tree_once(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(trees, "MAX_SHUFFLED_ROWS", 1_000)
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 700)
    monkeypatch.setattr(growth, "MAX_BRANCH_ROWS", 800)
    poisson_calls = spark.sparkContext.accumulator(0)
    group_sizes = []
    create_rng = growth._chance
    original_tops = growth._tops

    class CountingGenerator(np.random.Generator):
        def poisson(self, *args):
            poisson_calls.add(1)
            return np.random.Generator.poisson(self, *args)

    def tops_spy(blocks, group, *args):
        group_sizes.append(len(group))
        return original_tops(blocks, group, *args)

    monkeypatch.setattr(
        growth,
        "_chance",
        lambda *key: CountingGenerator(create_rng(*key).bit_generator),
    )
    monkeypatch.setattr(growth, "_tops", tops_spy)
    training_set = TrainingSet.of(
        generate_ordinal_points(spark), 2, 4, CLASS_WEIGHTS, continuous=2
    )
    forest = trees.Forest(4, max_depth=8)
    assert forest.train(training_set).trees.count() == 4
    assert (
        group_sizes == [4]
        and poisson_calls.value == 4 * BinnedRows.of(training_set, forest.seed).tasks
    )
