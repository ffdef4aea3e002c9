"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kerbside.domain import (
    CASUALTY_CATEGORIES,
    CASUALTY_COLUMNS,
    MAIN_WEATHER,
    SITE_CATEGORIES,
    VEHICLE_CATEGORIES,
    VEHICLE_COLUMNS,
    WEATHER_MEASURES,
)
from kerbside.functions.parsing import parse_as, parse_scientific
from kerbside.operators.columns import normalize_column_names
from kerbside.sources.csv_files import read_csv
from kerbside.sources.paths import exists

# Maps the short column names in published CSV files to their canonical names.
CSV_ALIASES = {
    "date": "accident_date",
    "date_x": "accident_date_x",
    "time": "accident_time",
}


def _build_columns_ddl(names: Iterable[str], data_type: str = "string") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "accidents": f"""
        accident_index string, accident_year int, district_code string,
        location_easting string, location_northing string, longitude string, latitude string,
        accident_date string, accident_time string, number_of_vehicles int, speed_limit int,
        {_build_columns_ddl(SITE_CATEGORIES)}, site_note string, received_at timestamp_ntz""",
    "vehicles": f"""
        accident_index string, vehicle_reference bigint, accident_year int,
        {_build_columns_ddl(VEHICLE_COLUMNS)}, received_at timestamp_ntz""",
    "casualties": f"""
        accident_index string, casualty_reference bigint, vehicle_reference bigint,
        accident_year int, {_build_columns_ddl(CASUALTY_COLUMNS)}, received_at timestamp_ntz""",
    "vehicle_file_lines": "file_name string, line_no bigint, line_text string",
    "code_labels": "entry_no bigint, variable_name string, code_value string, code_label string",
    "variable_types": """
        entry_no bigint, register_name string, variable_name string, type_name string""",
    "weather_hours": f"""
        cell_y bigint, cell_x bigint, reading_date date, reading_hour int,
        {_build_columns_ddl(WEATHER_MEASURES, "double")}""",
    "cycle_extract": f"""
        accident_index string, vehicle_reference bigint, casualty_reference bigint,
        accident_year int, district_code string, longitude_x double, latitude_x double,
        accident_date_x string, accident_time string, number_of_vehicles int, speed_limit int,
        {_build_columns_ddl(SITE_CATEGORIES)}, {_build_columns_ddl(MAIN_WEATHER, "double")}, site_note string,
        {_build_columns_ddl(VEHICLE_COLUMNS)}, {_build_columns_ddl(CASUALTY_COLUMNS)}""",
    "cyclist_cases": f"""
        case_id bigint, accident_year int, district_code string, longitude double, latitude double,
        accident_date date, accident_time string, speed_limit string, {_build_columns_ddl(SITE_CATEGORIES)},
        {_build_columns_ddl(MAIN_WEATHER, "double")}, {_build_columns_ddl(VEHICLE_CATEGORIES)}, engine_capacity_cc double,
        age_of_driver double, age_of_vehicle double, lsoa_of_driver string,
        {_build_columns_ddl(CASUALTY_CATEGORIES)}, age_of_casualty double, lsoa_of_casualty string""",
    "traffic_counts": """
        count_point_id bigint, count_date date, count_hour int, direction_of_travel string,
        latitude double, longitude double, pedal_cycles int, motor_vehicles int""",
    "model_scores": """
        score_id bigint, model_name string, actual_severity string, predicted_severity string,
        fatal_score double, scored_at timestamp_ntz""",
    "search_trials": """
        trial_id bigint, search_id bigint, learner string, metric string,
        params array<struct<param_name: string, param_value: string>>,
        mean_train double, mean_test double""",
}


def column_names(table_name: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the file or directory ``<name>.parquet``, or else ``<name>.csv``.

    CSV columns are matched by canonical name and parsed strictly. A column missing from the CSV
    raises an error only when a job reads it.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, csv_path) and not exists(spark, parquet_path):
        raw_df = normalize_column_names(read_csv(spark, csv_path)).withColumnsRenamed(
            CSV_ALIASES
        )
        schema = StructType.fromDDL(SCHEMAS[name])
        return raw_df.select(
            *[
                _parse_column(raw_df, field, csv_path).alias(field.name)
                for field in schema
            ]
        )
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)


def _parse_column(raw_df: DataFrame, field: StructField, path: str) -> Column:
    data_type = field.dataType.simpleString()
    value = F.col(field.name)
    if field.name not in raw_df.columns:
        return F.raise_error(f"{path} has no column {field.name}").cast(data_type)
    if data_type.startswith("array"):
        return F.from_json(value, data_type)
    return (
        parse_scientific(value) if data_type == "double" else parse_as(value, data_type)
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from results already on the driver, such as one row per trial.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
