"""Jobs on year-partitioned tables: loading the registers and incrementally refreshing the extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.domain import (
    COLLISION_KEY,
    COORDINATES,
    ENGINE_CAPACITY,
    STUDY_YEARS,
    VEHICLE_KEY,
)
from kerbside.functions.parsing import parse_as
from kerbside.operators import reissues
from kerbside.operators.columns import union_by_name
from kerbside.operators.joins import skew_join, filter_by_keys
from kerbside.plans.registers import REGISTERS, cycle_extract_of
from kerbside.plans.vehicle_files import FAULTY_YEAR, read_reissued_vehicles
from kerbside.sources.csv_files import write_csv
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import read_table
from kerbside.sources.versioned import Versions
from kerbside.sources.yearly import YearlyTables, read_csv_years
from kerbside.workspace import materialize_to_parquet

RECORD_KEY = (*VEHICLE_KEY, "casualty_reference")
LISTED_COLUMNS = (
    *("register_name", *RECORD_KEY, "accident_year", "origin", "district_code"),
    *(
        "location_easting",
        "location_northing",
        *COORDINATES,
        "accident_date",
        "accident_time",
    ),
    *(
        "number_of_vehicles",
        "speed_limit",
        "weather_conditions",
        "site_note",
        "vehicle_type",
    ),
    *(
        "propulsion_code",
        ENGINE_CAPACITY,
        "age_of_driver",
        "age_of_vehicle",
        "lsoa_of_driver",
    ),
    *("casualty_severity", "age_of_casualty", "lsoa_of_casualty"),
)

# Decoding can turn a number into a label, so the extract also stores numeric copies of these two.
_NUMBERS = {f"{name}_value": name for name in (ENGINE_CAPACITY, "age_of_driver")}
_COMPARED_COLUMNS = (
    "accident_year",
    "vehicle_type",
    "propulsion_code",
    *_NUMBERS,
    "casualty_severity",
)


def _export_years(
    spark: SparkSession, data_dir: str, folder: str, years: Sequence[int]
) -> None:
    def export_partition(partition: tuple[str, int]) -> None:
        register, year = partition
        year_df = read_table(spark, data_dir, register).filter(
            F.col("accident_year") == year
        )
        write_csv(year_df, f"{folder}/{register}-{year}.csv")

    run_concurrently(
        spark,
        export_partition,
        [(register, year) for register in REGISTERS for year in years],
    )


def load_register_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
    faulty_year: int | None = FAULTY_YEAR,
) -> DataFrame:
    """Load yearly CSV files into three typed registers and return the union of their records.

    ``csv_dir`` contains a ``<register>-<year>.csv`` file or directory per register and year. If it
    is omitted, the input registers are first exported to ``csv`` in that layout. Column types come
    from the variable dictionary, a missing key column raises an error, and the vehicles for
    ``faulty_year`` are read from the reissued files.

    Writes the three tables to ``registers``. Rerunning with the same ``output_dir`` atomically
    overwrites ``years`` across all three and leaves the other years unchanged.
    """
    outputs = Outputs(spark, "load_register_years", output_dir)
    csv_dir = csv_dir or Versions(spark, outputs.path("csv")).publish(
        lambda folder: _export_years(spark, data_dir, folder, years)
    )
    variable_types = read_table(spark, data_dir, "variable_types")

    def read_typed_register(register: str) -> DataFrame:
        key_columns = REGISTERS[register][0]
        path_template = f"{csv_dir}/{register}-{{year}}.csv"
        required_columns = [*key_columns, "accident_year"]
        df = read_csv_years(
            spark, path_template, variable_types, years, required=required_columns
        )
        df = df.distinct().withColumn("origin", F.lit("register"))
        if register == "vehicles" and faulty_year is not None:
            reissued_df = read_reissued_vehicles(spark, data_dir, faulty_year)
            df = reissues.with_year_replaced(df, reissued_df, faulty_year)
        return df

    store = YearlyTables(spark, outputs.path("registers"))
    store.load(
        dict(
            zip(
                REGISTERS,
                run_concurrently(spark, read_typed_register, REGISTERS),
                strict=True,
            )
        ),
        years,
    )
    register_dfs = (
        store.read(name, years).withColumn("register_name", F.lit(name))
        for name in REGISTERS
    )
    return union_by_name(register_dfs).select(*LISTED_COLUMNS)


def _build_extract_with_numeric_columns(
    spark: SparkSession, data_dir: str, vehicles: DataFrame
) -> DataFrame:
    numeric_columns = {
        numeric_name: F.nullif(parse_as(F.col(source_name), "double"), F.lit(-1.0))
        for numeric_name, source_name in _NUMBERS.items()
    }
    return cycle_extract_of(
        spark,
        data_dir,
        vehicles.withColumns(numeric_columns),
        "inner",
        list(numeric_columns),
    )


def _collect_years(df: DataFrame) -> list[int]:
    return [year for (year,) in df.select("accident_year").distinct().collect()]


def _classify_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each record's latest compared values and change ``outcome``."""
    old, new = F.col("old"), F.col("new")
    combined_df = union_by_name(
        df.select(*RECORD_KEY, F.struct(*_COMPARED_COLUMNS).alias(snapshot_name))
        for snapshot_name, df in (("old", before_df), ("new", after_df))
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        combined_df.groupBy(*RECORD_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select(
            *RECORD_KEY, F.coalesce(new, old).alias("last"), outcome.alias("outcome")
        )
        .select(*RECORD_KEY, "last.*", "outcome")
    )


def refresh_cycle_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
    faulty_year: int = FAULTY_YEAR,
) -> DataFrame:
    """Apply reissued vehicle records to the stored extract and return each row's ``outcome``.

    Years missing from the ``cycle_extract`` table in ``output_dir`` are backfilled from the
    registers. The final table covers the vehicles for ``years``, using reissued records for
    ``faulty_year``. Only collisions that gain or lose a vehicle record are rebuilt, and only years
    with changed rows are rewritten, so the job is idempotent.
    """
    folder = Outputs(spark, "refresh_cycle_extract", output_dir).path("cycle_extract")
    store = YearlyTables(spark, folder)
    vehicles = read_table(spark, data_dir, "vehicles").select(*reissues.RECORD_COLUMNS)
    all_years = sorted(
        {*years, *_collect_years(read_table(spark, data_dir, "accidents"))}
    )
    if missing_years := sorted(set(all_years) - set(store.years("extract"))):
        store.load(
            {"extract": _build_extract_with_numeric_columns(spark, data_dir, vehicles)},
            missing_years,
        )

    reissued_df = reissues.format_measurements_as_strings(
        read_reissued_vehicles(spark, data_dir, faulty_year)
    )
    is_retained = F.col("accident_year").isin(
        [year for year in years if year != faulty_year]
    )
    affected_vehicles_df = vehicles.filter(~is_retained).unionByName(reissued_df)
    affected_keys_df = materialize_to_parquet(
        affected_vehicles_df.select(*COLLISION_KEY).distinct()
    )
    retained_df = filter_by_keys(
        vehicles.filter(is_retained), affected_keys_df, COLLISION_KEY
    )
    corrected_df = reissues.with_year_replaced(
        retained_df, reissued_df, faulty_year
    ).drop("origin")
    rebuilt_df = materialize_to_parquet(
        _build_extract_with_numeric_columns(
            spark, data_dir, materialize_to_parquet(corrected_df)
        )
    )

    extract_df = store.read("extract", all_years)
    replaced_df = filter_by_keys(extract_df, affected_keys_df, COLLISION_KEY)
    unaffected_df = skew_join(extract_df, affected_keys_df, COLLISION_KEY, "left_anti")
    diff_df = (
        replaced_df.unionByName(rebuilt_df)
        .groupBy(*rebuilt_df.columns)
        .count()
        .filter("count = 1")
    )
    if changed_years := _collect_years(diff_df):
        store.load({"extract": unaffected_df.unionByName(rebuilt_df)}, changed_years)

    unchanged_df = unaffected_df.select(
        *RECORD_KEY, *_COMPARED_COLUMNS, F.lit("unchanged").alias("outcome")
    )
    return (
        _classify_changes(replaced_df, rebuilt_df)
        .unionByName(unchanged_df)
        .withColumnsRenamed(_NUMBERS)
    )
