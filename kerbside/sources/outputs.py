"""Manage the directory that holds a job's result and side outputs."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.csv_files import write_csv
from kerbside.sources.tables import create_summary_table
from kerbside.sources.versioned import Versions
from kerbside.workspace import new_shared_path, materialize_to_parquet

log = logging.getLogger(__name__)


class Outputs:
    """A job's output directory: ``output_dir`` if given, otherwise a new one in shared storage.

    Outputs are never overwritten, so writing the same output twice raises an error.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = (output_dir or new_shared_path(spark, job)).rstrip("/")
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        return materialize_to_parquet(df, self.path(name))

    def summary(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Log a small summary table and write it as Parquet."""
        rows = list(rows)
        log.info("%s (%s): %s", name, schema, rows)
        self.table(name, create_summary_table(self.spark, rows, schema).coalesce(1))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV with a header row."""
        write_csv(df, self.path(name))

    def result(self, df: DataFrame) -> str:
        """Write the job's result to a new version directory under ``result`` and return its path.

        A job that resumes or updates a table therefore keeps one result per run.
        """
        return Versions(self.spark, self.path("result")).publish(df.write.parquet)
