"""Jobs that profile the data before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.domain import (
    CASE_KEY,
    FEATURE_CATEGORIES,
    MAIN_WEATHER,
    NUMERIC_FEATURES,
    SEVERITIES,
)
from kerbside.functions.severity import fatality, is_labelled
from kerbside.operators import profiling
from kerbside.operators.cleaning import (
    MAX_MISSING_SHARE,
    dense_columns,
    normalize_missing,
    with_missing_column_names,
    drop_incomplete_rows,
)
from kerbside.operators.columns import text_features
from kerbside.operators.quantiles import QUARTILES, approx_quantiles
from kerbside.plans.inputs import read_cases, read_labelled_cases
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import read_table


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the case columns that have missing values, with their data type and distinct count."""
    return profiling.profile_missing_values(
        read_table(spark, data_dir, "cyclist_cases")
    )


def approximate_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and estimate cardinality per year and string column of the extract."""
    extract = read_table(spark, data_dir, "cycle_extract")
    columns = text_features(extract, exclude=())
    return profiling.approx_profile_missing_values(extract, columns, ["accident_year"])


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Keep columns with a missing rate below ``max_missing``; count their missing values per case.

    Writes ``complete_cases``: the retained columns, for cases with no missing values in them.
    """
    cases = read_table(spark, data_dir, "cyclist_cases")
    retained_columns = dense_columns(cases, max_missing)
    outputs = Outputs(spark, "drop_sparse_columns", output_dir)
    outputs.table(
        "complete_cases", drop_incomplete_rows(cases.select(*retained_columns))
    )
    return with_missing_column_names(cases, retained_columns).select(
        *CASE_KEY,
        F.lit(len(retained_columns)).alias("kept_columns"),
        F.size("gaps").alias("gap_count"),
        F.get("gaps", 0).alias("first_gap"),
        (F.size("gaps") == 0).alias("is_complete"),
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each category per feature, excluding nulls."""
    return profiling.level_shares(read_cases(spark, data_dir), FEATURE_CATEGORIES)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity class distribution, per district and overall."""
    cases = read_table(spark, data_dir, "cyclist_cases").filter(is_labelled())
    return profiling.class_balance(
        cases, "casualty_severity", "district_code", "district"
    )


def class_conditional_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative category frequencies within each severity class, one column per class."""
    share_columns = {f"{severity.lower()}_share": severity for severity in SEVERITIES}
    cases = read_labelled_cases(spark, data_dir)
    return profiling.shares_by_class(
        cases, FEATURE_CATEGORIES, "casualty_severity", share_columns
    )


def class_conditional_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute numeric feature histograms for fatal and non-fatal cases, with shared bin edges."""
    cases = read_labelled_cases(spark, data_dir).withColumn("fatality", fatality())
    return profiling.histograms(
        cases, [*NUMERIC_FEATURES, *MAIN_WEATHER], "fatality", bins
    )


def approximate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of both ages and of engine capacity per district, in one pass."""
    cases = normalize_missing(
        read_table(spark, data_dir, "cyclist_cases"), keep=["district_code"]
    )
    return approx_quantiles(cases, ["district_code"], NUMERIC_FEATURES, QUARTILES)
