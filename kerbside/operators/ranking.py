"""Skew-resistant ranking and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.workspace import checkpoint_dataframe, materialize_to_parquet

Order = Sequence[str | Column]

_RUN_COLUMN = "_run"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit to each input partition before the shuffle, so a skewed group shuffles
    at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, group_cols, order_by, 1).drop("place")


def _range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows and tag each with its *run*: one group's rows in one partition.

    Partitions are roughly equal in size. Their boundaries are sampled, so the result must be
    checkpointed before it is read twice.
    """
    run_key = F.struct(F.spark_partition_id().alias("_range"), *group_cols)
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        _RUN_COLUMN, run_key
    )


def _run_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over all runs and the preceding runs of a group, given one row per run."""
    run_key = F.col(_RUN_COLUMN)
    group_window = Window.partitionBy(run_key.withField("_range", F.lit(0)))
    return group_window, group_window.orderBy(run_key["_range"]).rowsBetween(
        Window.unboundedPreceding, -1
    )


def with_group_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    ``order_by`` must be unique within a group. Rows are shuffled once into range partitions, then
    sorted and numbered locally. Each run is offset by the row count of its group's preceding runs.
    """
    sorted_df = _range_partition_and_sort(
        df, group_cols, order_by
    ).sortWithinPartitions(*group_cols, *order_by)
    indexed_df = checkpoint_dataframe(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    group_window, preceding_window = _run_windows()
    offsets_df = (
        indexed_df.groupBy(_RUN_COLUMN)
        .agg(F.count("*").alias("length"), F.min("_serial").alias("start"))
        .select(
            _RUN_COLUMN,
            (
                F.coalesce(F.sum("length").over(preceding_window), F.lit(0))
                - F.col("start")
            ).alias("_shift"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return indexed_df.join(
        materialize_to_parquet(offsets_df), _RUN_COLUMN, "left"
    ).select(*df.columns, position, "group_size")


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add a running total (``<col>_so_far``) and group total (``<col>_total``) per value column.

    Running totals include the current row, and ``order_by`` must be unique within a group. A large
    group is summed in multiple runs, each offset by the sum of the preceding runs.
    """
    partitioned_df = checkpoint_dataframe(
        _range_partition_and_sort(df, group_cols, order_by)
    )
    run_window = Window.partitionBy(_RUN_COLUMN)
    cumulative_window = run_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sum_exprs = []
    for name in value_cols:
        running_total = F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(name).over(
            cumulative_window
        )
        total = F.coalesce(f"_all_{name}", F.sum(name).over(run_window))
        sum_exprs += [
            running_total.alias(f"{name}_so_far"),
            total.alias(f"{name}_total"),
        ]
    return partitioned_df.join(
        F.broadcast(_compute_run_offsets(partitioned_df, value_cols)),
        _RUN_COLUMN,
        "left",
    ).select(*df.columns, *sum_exprs)


def _compute_run_offsets(
    partitioned_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute each run's starting offsets and group totals, for groups that span partitions.

    Only a partition's first and last groups can extend into another partition. The result thus has
    at most two rows per shuffle partition, regardless of group count, and is safe to broadcast.
    """
    group_window, preceding_window = _run_windows()
    return (
        partitioned_df.groupBy(_RUN_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            _RUN_COLUMN,
            F.count("*").over(group_window).alias("_runs"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"_all_{name}")
                for name in value_cols
            ],
        )
        .filter(F.col("_runs") > 1)
    )
