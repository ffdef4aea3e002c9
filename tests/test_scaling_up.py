"""Tests for the query plan properties that determine scalability on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from kerbside.catalog import JOBS
from kerbside.operators import skew
from kerbside.operators.counterparts import (
    list_counterpart_candidates,
    pair_with_counterpart,
)
from kerbside.operators.joins import left_join_one_to_many, skew_join
from kerbside.operators.ranking import with_group_positions
from tests.helpers import NO_COALESCE_CONF, executed_plan, rows, settings

# Disable auto-broadcast and lower AQE thresholds so a few megabytes trigger skew splitting.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    **NO_COALESCE_CONF,
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_SCALE_CONF):
        key_expr = "IF(id div 2 % 3 = 0, -1, id div 2) AS key"
        yield spark.range(0, 120_000, 1, 16).selectExpr(
            "id", key_expr, "md5(string(id)) AS payload"
        )


def _get_max_partition_fraction(df) -> float:
    sizes = (
        df.select(F.spark_partition_id().alias("task")).toArrow()["task"].value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_skew_join_splits_hot_key_when_plain_join_does_not(skewed):
    totals = skewed.groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed.join(totals, "key"))
    assert "skew=true" in executed_plan(skew_join(skewed, totals, ["key"], "left"))


def test_one_to_many_join_splits_hot_key(skewed):
    parents = skewed.select("key").distinct()
    assert "skew=true" in executed_plan(left_join_one_to_many(parents, skewed, ["key"]))


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    assert (
        _get_max_partition_fraction(
            with_group_positions(skewed, ["key"], ["id"]).filter("position >= 0")
        )
        < 0.15
    )


def test_counterpart_pairing_spreads_large_collision_across_partitions(skewed):
    extract = skewed.selectExpr(
        "string(key) AS accident_index",
        "id AS vehicle_reference",
        "IF(id % 2 = 0, id, NULL) AS casualty_reference",
        "2 AS number_of_vehicles",
        "IF(id % 2 = 0, 'Pedal cycle', 'Car') AS vehicle_type",
    )
    paired = pair_with_counterpart(extract, [])
    assert _get_max_partition_fraction(paired) < 0.15
    hot_key_counts = (
        paired.filter("accident_index = '-1'").groupBy("counterpart_reference").count()
    )
    assert (paired.count(), rows(hot_key_counts)) == (60_000, [(1, 20_000)])


def test_candidate_pairs_of_large_collision_are_spread_across_partitions(spark):
    extract = spark.range(4_000).selectExpr(
        "string(id div 4000) AS accident_index",
        "id AS vehicle_reference",
        "IF(id % 2 = 0, id, NULL) AS casualty_reference",
        "4000 AS number_of_vehicles",
        "IF(id % 2 = 0, 'Pedal cycle', 'Car') AS vehicle_type",
    )
    partition_ids = list_counterpart_candidates(extract).select(
        F.spark_partition_id().alias("task")
    )
    pair_counts = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(pair_counts) == 7_998_000 and max(pair_counts) < sum(pair_counts) / 8


def test_hot_key_routing_sends_each_row_to_exactly_one_plan(skewed, monkeypatch):
    def count_rows_by_plan() -> list[tuple]:
        tables = [skewed.replace(1, None, "key")]
        routed = skew.HotKeys.of(tables, "key").route(
            tables,
            ordinary=lambda df: df.select(F.lit("ordinary").alias("plan")),
            hot=lambda df: df.select(F.lit("hot").alias("plan")),
        )
        return rows(routed.groupBy("plan").count())

    assert count_rows_by_plan() == [("hot", 40_000), ("ordinary", 80_000)]
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 0)
    assert count_rows_by_plan() == [("hot", 120_000)]


def test_casualty_table_shuffles_each_side_once_and_prunes_unused_columns(
    spark, tiny_dir
):
    plan = executed_plan(JOBS["clean_casualty_table"](spark, tiny_dir).select("season"))
    assert len(re.findall(r"\bExchange ", plan)) == 2
    assert "site_note" not in plan and "road_type" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_file_schemas",
        "counterpart_candidates",
        "casualty_surrogate_ids",
        "modelling_table_all",
        "multi_casualty_shapes",
        "class_conditional_histograms",
        "one_hot_encode_cases",
        "target_encode_areas",
        "stratified_folds",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_dir, name
):
    plan = executed_plan(JOBS[name](spark, tiny_dir))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name",
    ["holdout_split", "undersample_classes", "impute_grouped_medians", "class_weights"],
)
def test_fitted_transforms_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in executed_plan(JOBS[name](spark, tiny_dir))
