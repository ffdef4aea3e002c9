"""Data dictionaries for variable types and code labels. Duplicates resolve to the first entry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.literals import collection_literal
from kerbside.functions.parsing import parse_as
from kerbside.operators.lookups import LevelLookup, LookupSpec

# Maps data dictionary type names to Spark types. Unlisted types default to string.
SPARK_TYPES = {
    "numeric": "double",
    "integer": "bigint",
    "logical": "boolean",
    "date": "date",
    "datetime": "timestamp_ntz",
}


def declared_types(variable_types: DataFrame) -> DataFrame:
    """Return the first ``declared_type`` for each ``column_name``."""
    return variable_types.groupBy(F.col("variable_name").alias("column_name")).agg(
        F.min_by("type_name", "entry_no").alias("declared_type")
    )


def spark_type(declared_type: Column) -> Column:
    """Map a declared type to its Spark type name, defaulting to string."""
    mapped_type = F.try_element_at(
        collection_literal(SPARK_TYPES, "map<string,string>"), declared_type
    )
    return F.coalesce(mapped_type, F.lit("string"))


def column_types(variable_types: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the Spark type for each of ``columns``."""
    types_df = declared_types(variable_types).filter(
        F.col("column_name").isin(*columns)
    )
    types_by_column = dict(types_df.collect())
    return {
        name: SPARK_TYPES.get(types_by_column.get(name), "string") for name in columns
    }


def deduplicate_code_labels(code_labels_df: DataFrame) -> DataFrame:
    """Return the first ``code_label`` (possibly null) per ``column_name`` and ``code_value``."""
    return (
        code_labels_df.filter(F.col("code_value").isNotNull())
        .groupBy(F.col("variable_name").alias("column_name"), "code_value")
        .agg(F.min_by("code_label", "entry_no").alias("code_label"))
    )


def build_code_lookup(code_labels_df: DataFrame) -> LevelLookup:
    """Build a code-to-label lookup that can be reused across batch and streaming DataFrames."""
    return LevelLookup.of(
        deduplicate_code_labels(code_labels_df),
        "column_name",
        "code_value",
        "code_label",
    )


def decode_codes(
    df: DataFrame, lookup: LevelLookup, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in ``columns`` with their labels, leaving unlabelled codes unchanged.

    Column types are preserved, so a non-numeric label in a numeric column becomes null.
    """
    codes = {name: F.col(name).cast("string") for name in columns}
    decoded_df = lookup.attach(
        df, {name: LookupSpec(name, code, code) for name, code in codes.items()}
    )
    cast_exprs = {
        name: parse_as(F.col(name), data_type)
        for name, data_type in df.dtypes
        if name in codes and data_type != "string"
    }
    return decoded_df.withColumns(cast_exprs) if cast_exprs else decoded_df


def find_unlabelled_codes(
    code_counts_df: DataFrame, code_labels_df: DataFrame
) -> DataFrame:
    """Return the rows of ``code_counts_df`` whose ``column_name`` and ``code_value`` have no label.

    ``reason`` is ``no_entry`` if the dictionary lacks the code, or ``null_label`` for a null label.
    """
    labels_df = deduplicate_code_labels(code_labels_df).withColumn(
        "reason", F.lit("null_label")
    )
    return (
        code_counts_df.join(labels_df, ["column_name", "code_value"], "left")
        .filter(F.col("code_label").isNull())
        .select(
            *code_counts_df.columns,
            F.coalesce("reason", F.lit("no_entry")).alias("reason")
        )
    )
