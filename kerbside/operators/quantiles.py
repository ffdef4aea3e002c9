"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.ranking import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each group's ``value_count`` and a linearly interpolated quantile per probability.

    Nulls are ignored, and an all-null group has null quantiles. Spark's ``percentile`` holds all
    of a group's distinct values in one task. To avoid that, this counts each distinct value and
    uses running totals to locate the quantile positions. ``weight_col`` optionally names a column
    of frequency weights.
    """
    non_null_count = (
        F.sum(F.col(value_col).isNotNull().cast("int") * df[weight_col])
        if weight_col
        else F.count(value_col)
    )
    counts = df.groupBy(*by, value_col).agg(non_null_count.alias("copies"))
    cumulative_df = with_running_totals(counts, by, [value_col], ["copies"])
    end = F.col("copies_so_far")
    total = F.col("copies_total")

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (position >= end - F.col("copies")) & (position < end), F.col(value_col)
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (total - 1) * float(probability)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        interpolated = lower + F.max(position - F.floor(position)) * (upper - lower)
        return F.when(lower == upper, lower).otherwise(interpolated)

    return cumulative_df.groupBy(*by).agg(
        F.coalesce(F.max(total), F.lit(0)).alias("value_count"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact ``value_count`` and approximate quantiles per group and ``feature``.

    Features that are entirely null in a group are omitted for that group. Runs in a single pass
    and shuffles only bounded-size sketches.
    """
    summaries = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("value_count"),
            F.percentile_approx(
                feature, list(probabilities.values()), round(1 / rank_error)
            ).alias("estimates"),
        )
        for feature in features
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("estimates")[i] for i, name in enumerate(probabilities)}
        )
        .drop("estimates")
    )
