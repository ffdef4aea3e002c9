"""Parse lines from CSV files with differing headers into typed records.

The input has one row per line: ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
Spark's CSV reader applies one header to all files and silently repairs bad quoting. This module
instead joins each line to its own file's header and rejects malformed lines with a reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.literals import collection_literal
from kerbside.functions.names import canonical_header
from kerbside.functions.parsing import parse_as
from kerbside.operators.dictionaries import column_types, declared_types, spark_type
from kerbside.operators.joins import skew_join
from kerbside.sources.csv_files import NULL_TEXT

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def _has_valid_quoting(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(_VALID_QUOTING_PATTERN)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a line with valid quoting into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``raw_names`` and canonical ``names`` for each file with a usable header."""
    line = F.col("line_text")
    return (
        lines_df.filter(
            (F.col("line_no") == 1) & (line != "") & _has_valid_quoting(line)
        )
        .select("file_name", _fields(line).alias("raw_names"))
        .withColumn("names", F.transform("raw_names", canonical_header))
    )


def parse_file_schemas(lines_df: DataFrame, variable_types: DataFrame) -> DataFrame:
    """Return one row per header field with its canonical name, type and duplicate-name flag."""
    column_name = F.get("names", F.col("position"))
    fields_df = (
        _parse_headers(lines_df)
        .select(
            "file_name",
            "names",
            F.posexplode("raw_names").alias("position", "raw_name"),
        )
        .withColumns(
            {
                "column_name": column_name,
                "is_clash": F.size("names")
                - F.size(F.array_remove("names", column_name))
                > 1,
            }
        )
    )
    return skew_join(
        fields_df, declared_types(variable_types), ["column_name"], "left"
    ).select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        "raw_name",
        "column_name",
        "declared_type",
        spark_type(F.col("declared_type")).alias("read_as"),
        "is_clash",
    )


def _validate_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return data lines with ``fields``, column indexes (``places``) and any rejection ``reason``."""
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        F.size("names").alias("width"),
        (F.size(F.array_distinct("names")) < F.size("names")).alias("has_clash"),
        F.transform(
            collection_literal(list(columns), "array<string>"),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        ).alias("places"),
    )
    line = F.col("line_text")
    reason = (
        F.when(F.col("width").isNull(), "no_usable_header")
        .when(F.col("has_clash"), "clashing_column_names")
        .when(~_has_valid_quoting(line), "badly_quoted")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
    )
    return (
        skew_join(
            lines_df.filter(F.col("line_no") > 1), layouts_df, ["file_name"], "left"
        )
        .withColumn("fields", _fields(line))
        .withColumn("reason", reason)
    )


def parse_lines(
    lines_df: DataFrame, variable_types: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from every data line using the types in the variable dictionary.

    Missing columns, empty fields, ``NA`` and unparseable values become null. A malformed line
    keeps its ``line_text`` and gets a rejection ``reason``. Use :func:`get_accepted_records` and
    :func:`get_rejected_lines` to split the result.
    """
    types = column_types(variable_types, columns)

    def get_field_value(index: Column) -> Column:
        value = F.get("fields", index)
        return F.when(~value.isin("", NULL_TEXT), value)

    is_valid = F.col("reason").isNull()
    raw_values = F.col("texts")
    return (
        _validate_lines(lines_df, columns)
        .withColumn("texts", F.when(is_valid, F.transform("places", get_field_value)))
        .select(
            "file_name",
            "line_no",
            *[
                parse_as(raw_values[i], types[name]).alias(name)
                for i, name in enumerate(columns)
            ],
            "reason",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
        )
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed records from the output of :func:`parse_lines`."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines` with file name, line number and reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
