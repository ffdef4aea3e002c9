"""Helpers for selecting and renaming columns and aligning schemas."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from kerbside.domain import COORDINATES
from kerbside.functions.names import canonical_name

# Identifier, location, date/time and label columns, which are excluded from the features.
NON_FEATURE_COLUMNS = (
    "accident_index",
    "casualty_reference",
    "case_id",
    "accident_year",
    "accident_date",
    "accident_time",
    *COORDINATES,
    "casualty_severity",
    "fatality",
    "grievous",
)


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be called {', '.join(duplicates)}")
    return df.toDF(*names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names, raising ``ValueError`` on duplicates."""
    return _rename_columns(df, [canonical_name(name) for name in df.columns])


def strip_suffix(df: DataFrame, suffix: str = "_x") -> DataFrame:
    """Remove the suffix that an earlier join added to column names."""
    return _rename_columns(df, [name.removesuffix(suffix) for name in df.columns])


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def text_features(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the names of the categorical (string) feature columns."""
    return _get_columns_by_type(df, StringType, exclude)


def numeric_features(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the names of the continuous (numeric) feature columns."""
    return _get_columns_by_type(df, NumericType, exclude)


def _get_columns_by_type(
    df: DataFrame, data_type: type, exclude: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
