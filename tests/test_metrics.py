"""Test metrics against manually computed values, and approximate AUC against exact AUC."""

import pytest
from pyspark.sql import functions as F

from kerbside.functions.numeric import exceeds_threshold
from kerbside.operators import metrics
from kerbside.sources.tables import create_summary_table
from tests.helpers import (
    assert_same_rows,
    rows,
    settings,
)


@pytest.fixture(scope="module")
def scored(spark):
    values = [(1, 0.9), (0, 0.8), (1, 0.75), (0, 0.75), (0, 0.1)]
    df = create_summary_table(spark, values, "label int, score double")
    return df.withColumn("prediction", exceeds_threshold(F.col("score"), 0.75))


def test_binary_and_macro_averaged_metrics(scored):
    counts = metrics.confusion_counts(scored)
    assert_same_rows(
        rows(metrics.binary_metrics(counts)), [(1, 1, 1, 2, 0.5, 0.5, 0.5, 7 / 12)]
    )
    assert_same_rows(
        rows(metrics.macro_averages(counts)), [(5, 0.6, 7 / 12, 7 / 12, 7 / 12)]
    )


def test_ranking_metrics_and_precision_recall_curve(scored):
    assert_same_rows(rows(metrics.ranking_metrics(scored)), [(2, 3, 0.75, 0.75)])
    expected = [
        (0.9, 1, 0, 1.0, 0.5),
        (0.8, 1, 1, 0.5, 0.5),
        (0.75, 2, 2, 0.5, 1.0),
        (0.1, 2, 3, 0.4, 1.0),
    ]
    assert_same_rows(rows(metrics.precision_recall_points(scored)), expected)


def test_metrics_without_positives(scored):
    negatives_df = scored.filter("score = 0.1")
    counts = metrics.confusion_counts(negatives_df)
    assert rows(metrics.binary_metrics(counts)) == [(0, 0, 0, 1, 0.0, 0.0, 0.0, None)]
    assert rows(metrics.ranking_metrics(negatives_df)) == [(0, 1, None, 0.0)]
    confusion_matrix = metrics.complete_confusion_matrix(counts, [0, 1])
    assert rows(confusion_matrix) == [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_approx_auc_is_exact_when_scores_fall_in_one_bin(spark):
    df = spark.range(200).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'spread' END AS model",
        "int(id >= 150) AS label",
        "CASE WHEN id % 2 = 0 THEN id / 200 ELSE 0.501 + id * 1e-9 END AS score",
    )
    estimates = metrics.approx_auc(df, ["model"], tolerance=0.01)
    assert rows(estimates) == [(None, 25, 75, 1.0), ("spread", 25, 75, 1.0)]
