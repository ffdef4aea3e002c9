"""Tests for compact fold storage and row deduplication during training and scoring."""

import os
from dataclasses import replace
from urllib.parse import urlparse

import pytest

from kerbside.ml import encoding, imputation, trees, validation
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.classifier import ClassificationProblem, to_feature_points
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.tree_table import TreeTable
from kerbside.ml.validation import TRAIN_TEST_SPLITS, Fold, cross_validate
from kerbside.operators.metrics import ranking_metrics

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def cases(spark):
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS case_id",
        "CASE id % 7 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split",
        "double(id % 5) AS age",
        "int(id % 2) AS is_dark",
        "nullif(string(id % 131), '9') AS area",
        "string(id % 3) AS road",
        "int(id % 5 + id % 3 + pmod(hash(id), 4) > 5) AS hurt",
    )


@pytest.mark.parametrize(
    "features",
    [
        FeatureSet(
            ("age",), logged=("age",), flags=("is_dark",), one_hot=("area", "road")
        ),
        FeatureSet(one_hot=("road",)),
        FeatureSet(("age",), one_hot=("area",), dense_levels=10),
        FeatureSet(),
    ],
    ids=["wide", "indicators", "sparse", "none"],
)
def test_fold_storage_is_compact_and_lossless(cases, features):
    fold = Fold.of(
        ClassificationProblem(features, ["case_id"], "hurt"), cases, CLASS_WEIGHTS
    )
    dfs = (fold.points, to_feature_points(cases, fold.preprocessor, ["case_id"]))
    actual, expected = (
        sorted(df.select("case_id", "id", "features").collect()) for df in dfs
    )
    assert actual == expected
    total_bytes = sum(
        os.path.getsize(urlparse(uri).path) for uri in fold.points.inputFiles()
    )
    assert 0 < total_bytes < 20 * NUM_ROWS


@pytest.fixture
def fold(cases, monkeypatch) -> Fold:
    """Return a fold of 15 heavily duplicated vectors, forced onto the large-data code path."""
    monkeypatch.setattr(validation, "ROWS_PER_CHEAP_TASK", 0)
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    problem = ClassificationProblem(
        FeatureSet(("age",), one_hot=("road",)), ["case_id"], "hurt"
    )
    return Fold.of(problem, cases, CLASS_WEIGHTS)


def track_scored_row_counts(model_cls: type, monkeypatch) -> list[int]:
    row_counts = []
    original_transform = model_cls._transform

    def transform_spy(self, dataset):
        row_counts.append(dataset.count())
        return original_transform(self, dataset)

    monkeypatch.setattr(model_cls, "_transform", transform_spy)
    return row_counts


def assert_scores_distinct_points(
    fold: Fold, learner, model_cls: type, monkeypatch
) -> None:
    expected = fold.counts(
        learner.train(replace(fold.training, tally=None)), TRAIN_TEST_SPLITS
    )
    row_counts = track_scored_row_counts(model_cls, monkeypatch)
    actual = cross_validate([fold], [learner]).select(*expected.columns)
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert row_counts == [
        fold.split(*TRAIN_TEST_SPLITS).drop("case_id", "id").distinct().count()
    ]


def test_forest_deduplicates_points_before_binning_and_scoring(fold, monkeypatch):
    assert_scores_distinct_points(
        fold, trees.Forest(3, max_depth=3), TreeTable, monkeypatch
    )
    actual = fold.training.distinct_rows
    expected = replace(fold.training, tally=None).distinct_rows
    assert actual.collect() == expected.collect()
    assert fold.training.tallied.count() == actual.count()


def test_ranking_metrics_on_count_weighted_points_match_full_data(fold):
    def compute_metrics(points, *args):
        scored = points.withColumn("score", points["features"][0])
        return [
            tuple(row)
            for row in sorted(ranking_metrics(scored, ["split"], *args).collect())
        ]

    expected = [
        pytest.approx(row, abs=1e-12)
        for row in compute_metrics(fold.split(*TRAIN_TEST_SPLITS))
    ]
    assert compute_metrics(fold.tally.of(*TRAIN_TEST_SPLITS), "copies") == expected


def test_folds_share_level_counts_without_leakage(cases, monkeypatch):
    folds_df = cases.selectExpr("*", "nullif(int(case_id % 131 % 3), 2) AS fold").drop(
        "split"
    )
    problem = ClassificationProblem(
        FeatureSet(one_hot=("area", "road"), impute=True), ["case_id"], "hurt"
    )
    split_df = folds_df.selectExpr("*", "if(fold = 1, 'test', 'train') AS split")
    standalone_fold = Fold.of(problem, split_df, CLASS_WEIGHTS)
    monkeypatch.setattr(encoding, "level_counts", None)
    monkeypatch.setattr(imputation, "level_counts", None)
    first, second = validation.prepare_folds(problem, folds_df, CLASS_WEIGHTS, 2)
    assert first.feature_names != second.feature_names == standalone_fold.feature_names
    assert sorted(second.points.collect()) == sorted(standalone_fold.points.collect())


def test_large_forest_deduplicates_binned_points_before_scoring(cases, monkeypatch):
    monkeypatch.setattr(trees, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(validation, "MANY_TREES", 3)
    unique_ages_df = cases.withColumn("age", cases["age"] + cases["case_id"] / NUM_ROWS)
    fold = Fold.of(
        ClassificationProblem(FeatureSet(("age",)), ["case_id"], "hurt"),
        unique_ages_df,
        CLASS_WEIGHTS,
    )
    forest = trees.Forest(3, max_depth=4)
    expected = fold.counts(forest.train(fold.training), TRAIN_TEST_SPLITS)
    row_counts = track_scored_row_counts(TreeTable, monkeypatch)
    actual = cross_validate([fold], [forest]).select(*expected.columns)
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert len(row_counts) == 1 and row_counts[0] <= 32 * 2 * len(TRAIN_TEST_SPLITS)
