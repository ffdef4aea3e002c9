"""Reconcile the vehicle register with reissued records from files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.domain import VEHICLE_COLUMNS, VEHICLE_KEY
from kerbside.functions.parsing import parse_as
from kerbside.operators.ranking import first_per_group

RECORD_COLUMNS = (*VEHICLE_KEY, "accident_year", *VEHICLE_COLUMNS)

# Data types of the stored register's numeric columns; all other columns are strings.
NUMERIC_TYPES = {
    "vehicle_reference": "bigint",
    "accident_year": "int",
    "engine_capacity_cc": "double",
    "age_of_driver": "double",
    "age_of_vehicle": "bigint",
}

_TRAILING_ZEROS_PATTERN = r"\.?0+$"


def _cast_to_stored_types(df: DataFrame) -> DataFrame:
    """Cast the record columns to the register's schema, regardless of their source."""
    source_types = dict(df.dtypes)
    target_types = {name: NUMERIC_TYPES.get(name, "string") for name in RECORD_COLUMNS}
    return df.withColumns(
        {
            name: (
                parse_as(F.col(name), dtype)
                if source_types[name] == "string"
                else F.col(name).try_cast(dtype)
            )
            for name, dtype in target_types.items()
            if source_types[name] != dtype
        }
    )


def get_register_records(vehicles_df: DataFrame) -> DataFrame:
    """Return one typed record per vehicle in the register, without decoding coded values."""
    return _cast_to_stored_types(vehicles_df.select(*RECORD_COLUMNS).distinct())


def get_latest_reissues(
    file_records_df: DataFrame, year: int | None = None
) -> DataFrame:
    """Return each vehicle's latest record by file name and line, within ``year`` if given."""
    records_df = _cast_to_stored_types(file_records_df).dropna(subset=list(VEHICLE_KEY))
    if year is not None:
        records_df = records_df.filter(F.col("accident_year") == year)
    latest_first = [F.desc("file_name"), F.desc("line_no")]
    return first_per_group(records_df, VEHICLE_KEY, latest_first).select(
        *RECORD_COLUMNS
    )


def with_year_replaced(
    records_df: DataFrame, replacements_df: DataFrame, year: int
) -> DataFrame:
    """Drop all records for ``year``, then upsert ``replacements_df`` by vehicle key.

    The ``origin`` column gives each row's source: ``register`` or ``file``.
    """
    other_years_df = records_df.filter(F.col("accident_year") != year)
    return (
        other_years_df.join(replacements_df, list(VEHICLE_KEY), "left_anti")
        .withColumn("origin", F.lit("register"))
        .unionByName(
            replacements_df.withColumn("origin", F.lit("file")),
            allowMissingColumns=True,
        )
    )


def substitute_register_year(
    vehicles_df: DataFrame, replacements_df: DataFrame, year: int
) -> DataFrame:
    """Return the register's typed records with ``year`` replaced by ``replacements_df``."""
    return with_year_replaced(get_register_records(vehicles_df), replacements_df, year)


def classify_merge_outcomes(
    existing_df: DataFrame, changes_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Classify each incoming vehicle as ``inserted``, ``updated`` or ``confirmed`` (unchanged)."""
    old_values_df = existing_df.select(
        *VEHICLE_KEY, F.struct(*compare_cols).alias("old")
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.struct(*compare_cols), "confirmed")
        .otherwise("updated")
    )
    joined_df = changes_df.join(old_values_df, list(VEHICLE_KEY), "left")
    return joined_df.select(*VEHICLE_KEY, outcome.alias("outcome"))


def format_measurements_as_strings(records_df: DataFrame) -> DataFrame:
    """Format numeric measurements as strings, omitting the fractional part of whole numbers."""
    string_exprs = {
        name: F.regexp_replace(
            F.col(name).try_cast("decimal(38, 15)").cast("string"),
            _TRAILING_ZEROS_PATTERN,
            "",
        )
        for name in NUMERIC_TYPES
        if name in VEHICLE_COLUMNS
    }
    return records_df.withColumns(string_exprs)
