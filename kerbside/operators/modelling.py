"""Build model input tables from the cleaned casualty table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.domain import (
    CAR,
    CYCLE_ENGINE_RATIO,
    ENGINE_CAPACITY,
    FIRST_HOLDOUT_YEAR,
    LOG_ENGINE_CAPACITY,
)
from kerbside.functions.flags import risk_flags
from kerbside.functions.numeric import log_feature
from kerbside.functions.parsing import hour_of
from kerbside.functions.severity import fatality, grievous
from kerbside.functions.vehicles import is_pedal_cycle, proxy_vehicle_type
from kerbside.operators.cleaning import complete_cases
from kerbside.operators.columns import numeric_features, text_features
from kerbside.operators.lookups import LevelLookup
from kerbside.operators.quantiles import exact_quantiles
from kerbside.workspace import materialize_to_parquet

# The grouping column used to compute each numeric feature's medians.
MEDIAN_GROUPS = {
    "age_of_casualty": "towing_and_articulation",
    "age_of_driver": "vehicle_type",
    ENGINE_CAPACITY: "vehicle_type",
}

MedianGroups = Mapping[str, str | None]


def is_training_year() -> Column:
    """Return whether the row is from a training year; later years are held out."""
    return F.col("accident_year") < FIRST_HOLDOUT_YEAR


def with_labels_and_flags(casualties: DataFrame) -> DataFrame:
    """Add ``fatality``, ``grievous``, ``accident_hour`` and the risk flags."""
    labelled_df = casualties.withColumns(
        {
            "fatality": fatality(),
            "grievous": grievous(),
            "accident_hour": hour_of(F.col("accident_time")),
        }
    )
    return labelled_df.withColumns(risk_flags(F.col("accident_hour")))


def median_group_key(feature: str, group_col: str | None) -> Column:
    """Return the grouping key for ``feature`` medians. Engine capacity uses proxy vehicle type."""
    if group_col is None:
        return F.lit(None).cast("string")
    use_proxy = (feature, group_col) == (ENGINE_CAPACITY, "vehicle_type")
    return proxy_vehicle_type(F.col(group_col)) if use_proxy else F.col(group_col)


def grouped_medians(
    df: DataFrame, groups: MedianGroups, weight_col: str | None = None
) -> DataFrame:
    """Compute each feature's exact median per ``group_level`` and overall (null ``group_level``).

    All features and groups share one pass over ``df``. Only nulls are treated as missing.
    ``weight_col`` optionally names a column of frequency weights.
    """

    def build_entry(feature: str, group_col: str | None) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            median_group_key(feature, group_col).alias("group_level"),
            F.lit(group_col is None).alias("is_overall"),
            F.col(feature).cast("double").alias("value"),
        )

    overall_entries = [build_entry(feature, None) for feature in groups]
    group_entries = [
        build_entry(feature, group_col)
        for feature, group_col in groups.items()
        if group_col
    ]
    # A null placeholder per feature guarantees an overall row even if ``df`` is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(groups)))
    )
    long_df = (
        df.select(
            F.inline(F.array(*overall_entries, *group_entries)),
            *([weight_col] if weight_col else [])
        )
        .filter(F.col("is_overall") | F.col("group_level").isNotNull())
        .unionByName(placeholders.toDF("feature"), allowMissingColumns=True)
    )
    by = ["feature", "group_level"]
    return exact_quantiles(long_df, by, "value", {"median_value": 0.5}, weight_col)


def build_median_lookup(
    df: DataFrame, groups: MedianGroups, weight_col: str | None = None
) -> LevelLookup:
    """Build a :class:`LevelLookup` from :func:`grouped_medians`."""
    medians = grouped_medians(df, groups, weight_col)
    return LevelLookup.of(medians, "feature", "group_level", "median_value")


def cycle_engine_size(
    medians: LevelLookup, ratio: float = CYCLE_ENGINE_RATIO
) -> float | None:
    """Estimate the engine capacity equivalent to a cyclist's power.

    Multiplies the car median by ``ratio``, falling back to the median across all vehicles.
    """
    median_capacity = medians.value(ENGINE_CAPACITY, CAR)
    if median_capacity is None:
        median_capacity = medians.value(ENGINE_CAPACITY, None)
    return None if median_capacity is None else ratio * median_capacity


def with_cycle_engines(df: DataFrame, cycle_capacity: float | None) -> DataFrame:
    """Set the engine capacity of every pedal cycle, overwriting any recorded value."""
    capacity = F.when(is_pedal_cycle(), F.lit(cycle_capacity).cast("double")).otherwise(
        F.col(ENGINE_CAPACITY)
    )
    return df.withColumn(ENGINE_CAPACITY, capacity)


def build_complete_case_table(df: DataFrame) -> DataFrame:
    """Return complete cases, with engine capacity imputed for cycles and log capacity added.

    Rows missing a categorical value are dropped first and do not affect the median capacity. Rows
    missing a numeric value are dropped last, so cycles are not excluded for having no engine.
    """
    filtered_df = materialize_to_parquet(
        complete_cases(df, text_features(df, exclude=()))
    )
    capacity = cycle_engine_size(
        build_median_lookup(
            filtered_df, {ENGINE_CAPACITY: MEDIAN_GROUPS[ENGINE_CAPACITY]}
        )
    )
    imputed_df = with_cycle_engines(filtered_df, capacity).withColumn(
        LOG_ENGINE_CAPACITY, log_feature(F.col(ENGINE_CAPACITY))
    )
    return complete_cases(imputed_df, numeric_features(imputed_df, exclude=()))
