"""Equi-joins that stay distributed across the cluster when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles
    and no later step relies on the join's partitioning. This fails in the most common case, where
    one side was just aggregated to one row per key. Adding the key's hash to the join keys gives
    the join its own partitioning. Inner joins can split either side, other joins only the left.
    A side that is under Spark's broadcast threshold is still broadcast.
    """
    cast_keys = [
        F.col(name).try_cast(left_df.schema[name].dataType.simpleString())
        for name in on
    ]
    return (
        left_df.withColumn(_KEY_HASH, F.xxhash64(*on))
        .join(
            right_df.withColumn(_KEY_HASH, F.xxhash64(*cast_keys)),
            [_KEY_HASH, *on],
            how,
        )
        .drop(_KEY_HASH)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``. Either side may be skewed."""
    return skew_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def left_join_one_to_many(
    parent_df: DataFrame, child_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``parent_df``, which has one row per non-null key, to its rows in ``child_df``.

    Spark cannot split skewed partitions on the right of a left join. Instead, each unmatched parent
    gets a placeholder child that is null except for the join keys, and an inner join is used.
    """
    unmatched_keys_df = parent_df.select(*on).join(
        child_df.select(*on).distinct(), list(on), "left_anti"
    )
    return skew_join(
        parent_df, child_df.unionByName(unmatched_keys_df, allowMissingColumns=True), on
    )


def find_cardinality_violations(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    relationship: str = "one-to-many",
) -> DataFrame:
    """Return matched join keys that violate a ``one-to-many`` or ``one-to-one`` relationship."""
    if relationship not in ("one-to-many", "one-to-one"):
        raise ValueError(f"unknown relationship {relationship!r}")
    is_violation = F.col("left_rows") > 1
    if relationship == "one-to-one":
        is_violation |= F.col("right_rows") > 1
    return (
        left_df.groupBy(*on)
        .agg(F.count("*").alias("left_rows"))
        .join(right_df.groupBy(*on).agg(F.count("*").alias("right_rows")), list(on))
        .filter(is_violation)
    )
