"""Data profiling across multiple columns.

Columns are unpivoted and aggregated together, so the number of passes does not grow with the
number of columns. Only the two missing-value profiles recognise missing-value markers; normalise
the input before using the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.missing import is_missing
from kerbside.operators.cleaning import normalize_missing
from kerbside.operators.columns import numeric_features, text_features, union_by_name
from kerbside.operators.joins import skew_join
from kerbside.operators.quantiles import QUARTILES, exact_quantiles
from kerbside.workspace import checkpoint_dataframe

# 2^14 registers give distinct counts with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def levels(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``level`` columns, retaining ``id_cols``."""
    return df.unpivot(list(id_cols), list(features), "feature", "level")


def level_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``cases`` for each non-null level of each feature, per group."""
    return (
        levels(df, features, by)
        .filter(F.col("level").isNotNull())
        .groupBy("feature", *by, "level")
        .agg(F.count("*").alias("cases"))
    )


def level_shares(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`level_counts` with each level's ``share`` of its feature, per non-null group.

    Totals use a join rather than a window because feature cardinality is unbounded.
    """
    join_keys = ["feature", *by]
    counts = checkpoint_dataframe(level_counts(df, features, by))
    totals = counts.groupBy(*join_keys).agg(F.sum("cases").alias("total"))
    return skew_join(counts, totals, join_keys).select(
        *counts.columns, (F.col("cases") / F.col("total")).alias("share")
    )


def shares_by_class(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    class_cols: Mapping[str, str | int],
) -> DataFrame:
    """Pivot level shares by class; ``class_cols`` maps output column names to class labels."""
    return (
        level_shares(df, features, [label_col])
        .groupBy("feature", "level")
        .agg(
            *[
                F.max(F.when(F.col(label_col) == value, F.col("share"))).alias(name)
                for name, value in class_cols.items()
            ]
        )
    )


def class_balance(
    df: DataFrame, label_col: str, area_col: str, area_scope: str
) -> DataFrame:
    """Compute each class's ``cases``, ``total`` and ``share`` per area and overall (``all``)."""
    scope = F.when(F.grouping(area_col) == 1, "all").otherwise(area_scope)
    total = F.sum("cases").over(Window.partitionBy("scope", area_col))
    return (
        df.groupingSets([[area_col, label_col], [label_col]], area_col, label_col)
        .agg(scope.alias("scope"), F.count("*").alias("cases"))
        .select("scope", area_col, label_col, "cases", total.alias("total"))
        .withColumn("share", F.col("cases") / F.col("total"))
    )


def _unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    long_df = df.unpivot(list(id_cols), list(features), "feature", "value")
    return long_df.withColumn("value", F.col("value").cast("double")).dropna(
        subset="value"
    )


def histograms(
    df: DataFrame, features: Sequence[str], label_col: str, bins: int
) -> DataFrame:
    """Compute each class's ``cases`` and ``share`` per bin; all classes share a feature's bins.

    The ranges are broadcast because there is only one row per feature.
    """
    long_df = _unpivot_numeric_features(df, features, [label_col])
    range_per_feature = long_df.groupBy("feature").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    # The epsilon prevents a value on a bin edge from being rounded into the previous bin.
    position = (
        F.coalesce(F.try_divide(bins * (F.col("value") - low), span), F.lit(0.0)) + 1e-9
    )
    counts = (
        long_df.join(F.broadcast(range_per_feature), "feature")
        .withColumn("bin_no", F.least(F.floor(position), F.lit(bins - 1)).cast("int"))
        .groupBy("feature", label_col, "bin_no", "low", "span")
        .agg(F.count("*").alias("cases"))
    )
    return counts.select(
        "feature",
        label_col,
        "bin_no",
        F.round(low + F.col("bin_no") * span / bins, 9).alias("bin_start"),
        "cases",
        (
            F.col("cases")
            / F.sum("cases").over(Window.partitionBy("feature", label_col))
        ).alias("share"),
    )


def spreads(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Compute each numeric feature's ``cases``, minimum, maximum and exact quartiles per class."""
    probabilities = {"smallest": 0.0, **QUARTILES, "largest": 1.0}
    long_df = _unpivot_numeric_features(df, features, [label_col])
    summary = exact_quantiles(long_df, ["feature", label_col], "value", probabilities)
    return summary.withColumnRenamed("value_count", "cases")


def feature_report(df: DataFrame, label_col: str) -> DataFrame:
    """Combine categorical level shares and numeric summary statistics in one long-format table."""
    features_df = df.drop(label_col)
    reports = []
    if categorical_cols := text_features(features_df):
        reports.append(level_shares(df, categorical_cols, [label_col]))
    if numeric_cols := numeric_features(features_df):
        reports.append(spreads(df, numeric_cols, label_col))
    return union_by_name(reports)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Compute exact missing and distinct counts for incomplete columns, ranked by fewest missing.

    Columns of the same type are aggregated together, so each is read once without casting.
    """
    normalized_df = normalize_missing(df)
    names_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        names_by_type.setdefault(data_type, []).append(name)
    value_counts = union_by_name(
        levels(normalized_df, names)
        .groupBy(F.col("feature").alias("column_name"), "level")
        .agg(F.count("*").alias("rows"), F.col("level").isNull().alias("is_gap"))
        .select("column_name", F.lit(data_type).alias("data_type"), "is_gap", "rows")
        for data_type, names in names_by_type.items()
    )
    missing_count = F.sum(F.when(F.col("is_gap"), F.col("rows")))
    column_stats = value_counts.groupBy("column_name", "data_type").agg(
        F.count_if(~F.col("is_gap")).alias("distinct_count"),
        missing_count.alias("missing_count"),
        (100 * missing_count / F.sum("rows")).alias("missing_percent"),
    )
    # An unpartitioned window is safe here because there is only one row per column.
    rank = F.row_number().over(Window.orderBy("missing_count", "column_name"))
    return column_stats.filter(F.col("missing_count") > 0).withColumn("place", rank)


def approx_profile_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact row and missing counts and approximate distinct counts per group and column."""
    is_present = {name: ~is_missing(df.schema[name]) for name in columns}
    hashed_df = df.select(
        *by,
        *[F.when(is_present[name], F.xxhash64(name)).alias(name) for name in columns],
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("known_count"),
            F.hll_sketch_agg(name, SKETCH_PRECISION).alias("sketch"),
        )
        for name in columns
    ]
    return (
        hashed_df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select(*by, "row_count", F.inline("profiles"))
        .select(
            *by,
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("known_count")).alias("missing_count"),
            F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
        )
    )
