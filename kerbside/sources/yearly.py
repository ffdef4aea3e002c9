"""Readers and storage for registers partitioned by year."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.domain import STUDY_YEARS
from kerbside.operators.columns import union_by_name
from kerbside.sources.csv_files import read_typed_csv
from kerbside.sources.paths import list_folder
from kerbside.sources.versioned import Versions

_YEAR_PARTITION_COLUMN = "stored_year"


def read_csv_years(
    spark: SparkSession,
    path_template: str,
    variable_types: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    path_overrides: Mapping[int, str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read yearly CSV files into one typed DataFrame, allowing columns to differ between years.

    ``path_template`` has a ``{year}`` placeholder; ``path_overrides`` sets paths for specific years.
    Every year must have the ``required`` columns.
    """
    paths = [
        (path_overrides or {}).get(year, path_template.replace("{year}", str(year)))
        for year in years
    ]
    read_fn = partial(
        read_typed_csv, spark, variable_types=variable_types, required=required
    )
    return union_by_name(run_concurrently(spark, read_fn, paths))


class YearlyTables:
    """Tables partitioned by ``accident_year``, where each load replaces selected partitions.

    A load writes all its tables and partitions to one new directory and commits it with a single
    marker, so loads are atomic and a failed load is safe to retry. Each year is read from the
    latest load that includes it. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._loads = Versions(spark, root)

    def _years_in(self, path: str) -> dict[int, str]:
        years = (
            name.partition(f"{_YEAR_PARTITION_COLUMN}=")[2]
            for name in list_folder(self._spark, path)
        )
        return {
            int(year): f"{path}/{_YEAR_PARTITION_COLUMN}={year}"
            for year in years
            if year
        }

    def _in_force(self, name: str) -> dict[int, str]:
        load_partitions = (
            self._years_in(f"{load_path}/{name}")
            for load_path in self._loads.published()
        )
        return {
            year: path
            for partitions in load_partitions
            for year, path in partitions.items()
        }

    def _write(self, df: DataFrame, years: Sequence[int], path: str) -> None:
        """Write one partition per year. Empty years get an empty file to supersede earlier loads."""
        year = F.col("accident_year").cast("int")
        filtered_df = df.filter(year.isin(*years)).withColumn(
            _YEAR_PARTITION_COLUMN, year
        )
        filtered_df.write.partitionBy(_YEAR_PARTITION_COLUMN).parquet(path)
        for empty_year in set(years) - set(self._years_in(path)):
            df.limit(0).write.parquet(f"{path}/{_YEAR_PARTITION_COLUMN}={empty_year}")

    def load(self, tables: Mapping[str, DataFrame], years: Sequence[int]) -> None:
        """Replace the ``years`` partitions of ``tables``, leaving all other data unchanged.

        Each table is computed once and written in a single pass, partitioned by year.
        """

        def write_tables(load_path: str) -> None:
            def write_table(name: str) -> None:
                self._write(tables[name], years, f"{load_path}/{name}")

            run_concurrently(self._spark, write_table, tables)

        self._loads.publish(write_tables, "load")

    def years(self, name: str) -> list[int]:
        """Return the years loaded for a table, in ascending order."""
        return sorted(self._in_force(name))

    def read(self, name: str, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
        """Read the available partitions for ``years``. Later loads do not affect the result."""
        paths = [path for year, path in self._in_force(name).items() if year in years]
        if not paths:
            raise FileNotFoundError(
                f"none of the years {list(years)} of {name} is stored"
            )
        paths_by_load = groupby(sorted(paths), key=lambda path: path.rpartition("/")[0])
        return union_by_name(
            self._spark.read.parquet(*year_paths) for _, year_paths in paths_by_load
        )
