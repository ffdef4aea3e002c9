"""Jobs that ingest the CSV files reissued to correct the faulty 2020 vehicle records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import STUDY_YEARS, VEHICLE_COLUMNS, VEHICLE_KEY
from kerbside.operators import reissues
from kerbside.sources.file_lines import (
    get_accepted_records,
    parse_file_schemas,
    parse_lines,
    get_rejected_lines,
)
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import read_table
from kerbside.sources.versioned import VersionedTable
from kerbside.sources.yearly import YearlyTables
from kerbside.workspace import materialize_to_parquet

FAULTY_YEAR = 2020
CLERICAL_COLUMNS = ("was_checked", "checked_on", "keyed_at", "clerk_note")
COMPARED_COLUMNS = (
    "accident_year",
    "vehicle_type",
    "propulsion_code",
    "engine_capacity_cc",
    "age_of_driver",
)


def _read_lines_and_types(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("vehicle_file_lines", "variable_types")
    ]


def read_reissued_vehicles(
    spark: SparkSession, data_dir: str, year: int | None
) -> DataFrame:
    """Return the latest reissued record per vehicle, filtered to ``year`` unless it is None."""
    parsed_df = parse_lines(
        *_read_lines_and_types(spark, data_dir), reissues.RECORD_COLUMNS
    )
    return materialize_to_parquet(
        reissues.get_latest_reissues(
            get_accepted_records(materialize_to_parquet(parsed_df)), year
        )
    )


def vehicle_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's columns with their canonical names and Spark types."""
    return parse_file_schemas(*_read_lines_and_types(spark, data_dir))


def read_vehicle_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read files with differing headers into one typed table.

    Writes malformed lines to ``quarantine`` with their file name, line number and rejection reason.
    """
    columns = (*reissues.RECORD_COLUMNS, *CLERICAL_COLUMNS)
    parsed_df = materialize_to_parquet(
        parse_lines(*_read_lines_and_types(spark, data_dir), columns)
    )
    Outputs(spark, "read_vehicle_files", output_dir).table(
        "quarantine", get_rejected_lines(parsed_df)
    )
    return get_accepted_records(parsed_df)


def load_vehicle_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """Load the vehicles for ``years``, replacing the faulty year with its reissued records.

    Writes the ``vehicles`` table and returns its rows for these years. Rerunning with the same
    ``output_dir`` atomically overwrites these years and leaves the others unchanged.
    """
    vehicles_df = reissues.substitute_register_year(
        read_table(spark, data_dir, "vehicles"),
        read_reissued_vehicles(spark, data_dir, FAULTY_YEAR),
        FAULTY_YEAR,
    )
    store = YearlyTables(
        spark, Outputs(spark, "load_vehicle_years", output_dir).path("vehicles")
    )
    columns = [*VEHICLE_KEY, "accident_year", "origin", *VEHICLE_COLUMNS]
    store.load({"vehicles": vehicles_df.select(*columns)}, years)
    return store.read("vehicles", years)


def upsert_reissued_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reissued records into the stored register and return each vehicle's ``outcome``.

    The ``vehicles`` table is initialized from the register if it does not exist in ``output_dir``.
    """
    table_path = Outputs(spark, "upsert_reissued_vehicles", output_dir).path("vehicles")
    table = VersionedTable(spark, table_path, VEHICLE_KEY)
    if not table.exists():
        table.replace(
            reissues.get_register_records(read_table(spark, data_dir, "vehicles"))
        )
    updates_df = read_reissued_vehicles(spark, data_dir, year=None)
    outcomes_df = reissues.classify_merge_outcomes(
        table.read(), updates_df, COMPARED_COLUMNS
    )
    table.upsert(updates_df)
    return (
        table.read()
        .select(*VEHICLE_KEY, *COMPARED_COLUMNS)
        .join(outcomes_df, list(VEHICLE_KEY), "left")
        .fillna({"outcome": "untouched"})
    )
