"""Normalize missing values, cast column types and drop unused columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.domain import CASUALTY_KEY, NUMERIC_FEATURES
from kerbside.functions.literals import quote_identifier
from kerbside.functions.missing import is_missing, known_value
from kerbside.functions.parsing import parse_as
from kerbside.functions.vehicles import is_pedal_cycle

# Columns of the casualty table that no study uses.
UNUSED_COLUMNS = (
    "counterpart_reference",
    "lsoa_of_casualty",
    "lsoa_of_driver",
    "age_band_of_casualty",
    "age_band_of_driver",
    "special_conditions_at_site",
    "carriageway_hazards",
    "skidding_and_overturning",
    "hit_object_in_carriageway",
    "hit_object_off_carriageway",
    "journey_purpose_of_driver",
    "vehicle_leaving_carriageway",
    "age_of_vehicle",
)

# Category levels for values that are not applicable, as opposed to unknown.
NO_PROPULSION = "Undefined"
NO_JUNCTION_CONTROL = "Not at or within 20 metres of junction"

MAX_MISSING_SHARE = 0.3


def normalize_missing(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace missing values with null in all columns except those in ``keep``."""
    return df.withColumns(
        {
            field.name: known_value(field)
            for field in df.schema
            if field.name not in keep
        }
    )


def retype_features(df: DataFrame) -> DataFrame:
    """Parse ages and engine sizes as doubles, and cast the speed limit to a categorical string."""
    cast_exprs = {
        name: parse_as(F.col(name), "double")
        for name, data_type in df.dtypes
        if name in NUMERIC_FEATURES and data_type == "string"
    }
    if "speed_limit" in df.columns:
        cast_exprs["speed_limit"] = F.col("speed_limit").cast("string")
    return df.withColumns(cast_exprs)


def fill_structural_defaults(df: DataFrame) -> DataFrame:
    """Set not-applicable levels for pedal cycle propulsion and null junction control."""
    defaults = {}
    if {"propulsion_code", "vehicle_type"} <= set(df.columns):
        propulsion = F.col("propulsion_code")
        defaults["propulsion_code"] = F.when(is_pedal_cycle(), NO_PROPULSION).otherwise(
            propulsion
        )
    if "junction_control" in df.columns:
        defaults["junction_control"] = F.coalesce(
            "junction_control", F.lit(NO_JUNCTION_CONTROL)
        )
    return df.withColumns(defaults)


def clean_casualties(df: DataFrame) -> DataFrame:
    """Clean the casualty columns present in ``df`` without dropping any rows.

    In the result, only null means missing and ``Undefined`` is a valid propulsion level for pedal
    cycles, so it must not be normalized again.
    """
    typed_df = retype_features(df.drop(*UNUSED_COLUMNS))
    return fill_structural_defaults(normalize_missing(typed_df, keep=CASUALTY_KEY))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of a normalized table that have no nulls in ``columns``.

    Unlike ``dropna``, this builds one predicate per column, which Spark can push down past a join.
    """
    return df.filter(
        " AND ".join(
            ["true", *(f"{quote_identifier(name)} IS NOT NULL" for name in columns)]
        )
    )


def require_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job as soon as a null is read from one of ``columns``.

    The check is part of the query plan, so it needs no extra scan and also works on streams.
    """
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} is missing after imputation"))
            for name in columns
        }
    )


def dense_columns(df: DataFrame, max_missing: float = MAX_MISSING_SHARE) -> list[str]:
    """Return the columns whose fraction of missing values is strictly below ``max_missing``."""
    row_count, *non_missing_counts = df.agg(
        F.count("*"), *[F.count(known_value(f)) for f in df.schema]
    ).first()
    return [
        name
        for name, non_missing_count in zip(df.columns, non_missing_counts, strict=True)
        if (row_count - non_missing_count) / max(row_count, 1) < max_missing
    ]


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value, whether or not ``df`` has been normalized."""
    return df.filter(
        reduce(and_, (known_value(field).isNotNull() for field in df.schema))
    )


def with_missing_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``gaps`` column with the sorted names of the ``columns`` missing in each row."""
    missing_names = [
        F.when(is_missing(df.schema[name]), name).otherwise("")
        for name in sorted(columns)
    ]
    return df.withColumn("gaps", F.array_remove(F.array(*missing_names), ""))


def truncate_labels(df: DataFrame, columns: Sequence[str], length: int) -> DataFrame:
    """Truncate ``columns`` to ``length`` characters for display. Distinct labels may merge."""
    return df.withColumns({name: F.substring(name, 1, length) for name in columns})
