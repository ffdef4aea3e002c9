"""Input readers shared by several groups of jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import CASE_KEY
from kerbside.functions.severity import is_labelled
from kerbside.operators.cleaning import normalize_missing
from kerbside.operators.dictionaries import build_code_lookup
from kerbside.operators.lookups import LevelLookup
from kerbside.sources.tables import read_table

NON_NULL_COLUMNS = (*CASE_KEY, "accident_year")


def read_code_book(spark: SparkSession, data_dir: str) -> LevelLookup:
    """Read the code-to-label lookup for the source tables."""
    return build_code_lookup(read_table(spark, data_dir, "code_labels"))


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cyclist cases, converting missing values to null."""
    return normalize_missing(
        read_table(spark, data_dir, "cyclist_cases"), keep=NON_NULL_COLUMNS
    )


def read_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cyclist cases with a known severity, converting missing values to null."""
    labelled_df = read_table(spark, data_dir, "cyclist_cases").filter(is_labelled())
    return normalize_missing(labelled_df, keep=(*NON_NULL_COLUMNS, "casualty_severity"))
