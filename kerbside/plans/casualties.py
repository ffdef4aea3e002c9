"""Jobs that transform the extract into tables with one row per injured cyclist."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import (
    CASUALTY_KEY,
    COORDINATES,
    LOG_ENGINE_CAPACITY,
    NUMERIC_FEATURES,
)
from kerbside.functions.flags import RISK_FLAGS
from kerbside.functions.severity import fatality, is_labelled
from kerbside.operators.cleaning import clean_casualties, truncate_labels
from kerbside.operators.counterparts import (
    list_counterpart_candidates,
    build_casualty_table,
    assign_surrogate_ids,
)
from kerbside.operators.modelling import (
    build_complete_case_table,
    with_labels_and_flags,
)
from kerbside.operators.profiling import feature_report
from kerbside.operators.quantiles import QUARTILES
from kerbside.sources.tables import read_table

CLEAN_STRING_COLUMNS = (
    "accident_time",
    "time_period",
    "season",
    "speed_limit",
    "day_of_week",
    "first_road_class",
    "road_type",
    "junction_detail",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "urban_or_rural_area",
    "casualty_severity",
    "sex_of_casualty",
    "casualty_home_area_type",
    "casualty_imd_decile",
    "vehicle_subtype",
    "vehicle_type",
    "towing_and_articulation",
    "vehicle_manoeuvre",
    "vehicle_location_restricted_lane",
    "junction_location",
    "first_point_of_impact",
    "vehicle_left_hand_drive",
    "propulsion_code",
    "sex_of_driver",
    "driver_imd_decile",
    "driver_home_area_type",
)
_ALWAYS_EXCLUDED = {"vehicle_left_hand_drive", "driver_home_area_type"}
_EXCLUDED_FROM_MODEL = {*_ALWAYS_EXCLUDED, "vehicle_location_restricted_lane"}
_EXCLUDED_FROM_REPORT = {*_ALWAYS_EXCLUDED, "accident_time", "casualty_severity"}
MODEL_STRING_COLUMNS = tuple(
    name for name in CLEAN_STRING_COLUMNS if name not in _EXCLUDED_FROM_MODEL
)
REPORT_STRING_COLUMNS = tuple(
    name for name in CLEAN_STRING_COLUMNS if name not in _EXCLUDED_FROM_REPORT
)

REPORT_LABEL_LENGTH = 20


def counterpart_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every injured cyclist with each candidate counterpart record."""
    return list_counterpart_candidates(read_table(spark, data_dir, "cycle_extract"))


def casualty_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each injured cyclist a unique zero-based surrogate ID, in key order."""
    return assign_surrogate_ids(read_table(spark, data_dir, "cycle_extract"))


def cyclist_casualty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per injured cyclist, paired with the most dangerous other vehicle."""
    return build_casualty_table(read_table(spark, data_dir, "cycle_extract"))


def clean_casualty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base casualty table for all studies, typed and with missing values as null."""
    return clean_casualties(cyclist_casualty_table(spark, data_dir)).select(
        *CASUALTY_KEY,
        "accident_year",
        *COORDINATES,
        *NUMERIC_FEATURES,
        *CLEAN_STRING_COLUMNS,
    )


def modelling_table_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all casualties, complete or not, with both binary labels and the ten risk flags."""
    return with_labels_and_flags(clean_casualty_table(spark, data_dir)).select(
        *CASUALTY_KEY,
        "accident_year",
        "fatality",
        "grievous",
        *NUMERIC_FEATURES,
        *MODEL_STRING_COLUMNS,
        "accident_hour",
        *RISK_FLAGS,
    )


def modelling_table_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete cases, imputing engine capacity for cycles and adding log engine capacity."""
    id_cols = [*CASUALTY_KEY, "accident_year"]
    labelled_df = clean_casualty_table(spark, data_dir).filter(is_labelled())
    complete_df = build_complete_case_table(
        labelled_df.select(*id_cols, *NUMERIC_FEATURES, *MODEL_STRING_COLUMNS)
    )
    return with_labels_and_flags(complete_df).select(
        *id_cols,
        "fatality",
        *NUMERIC_FEATURES,
        LOG_ENGINE_CAPACITY,
        *MODEL_STRING_COLUMNS,
        "accident_hour",
        *RISK_FLAGS,
    )


def fatality_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature of the complete cases against fatality, in long format.

    Categorical features report each level's share per class, with labels truncated to fit a chart
    axis. Numeric features report their minimum, maximum and quartiles per class.
    """
    labelled_df = clean_casualty_table(spark, data_dir).filter(is_labelled())
    features_df = labelled_df.select(
        fatality().alias("fatality"), *NUMERIC_FEATURES, *REPORT_STRING_COLUMNS
    )
    truncated_df = truncate_labels(
        build_complete_case_table(features_df),
        REPORT_STRING_COLUMNS,
        REPORT_LABEL_LENGTH,
    )
    return feature_report(truncated_df, "fatality").select(
        "feature",
        "fatality",
        "level",
        "cases",
        "share",
        "smallest",
        *QUARTILES,
        "largest",
    )
