"""Expressions that detect missing values and normalise them to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from kerbside.domain import MINUS_ONE_SENTINEL_COLUMNS, MISSING_MARKERS
from kerbside.functions.literals import quote_identifier

# Safe to embed in SQL because no marker contains a comma or a quote.
_MARKER_LIST = ",".join(MISSING_MARKERS)


def _missing_marker_sql(field: StructField) -> str:
    """Build the missing-marker predicate as SQL, much faster than a Column tree on wide tables."""
    quoted_name = quote_identifier(field.name)
    predicates = []
    if isinstance(field.dataType, StringType):
        # IN generates code per marker, and the JVM does not JIT-compile methods over 8,000 bytes.
        # array_contains generates a loop per column, and dozens of those take seconds to compile.
        predicates.append(f"find_in_set({quoted_name}, '{_MARKER_LIST}') > 0")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        predicates.append(f"isnan({quoted_name})")
    if (
        isinstance(field.dataType, NumericType)
        and field.name in MINUS_ONE_SENTINEL_COLUMNS
    ):
        predicates.append(f"{quoted_name} = -1")
    return " OR ".join(predicates) or "false"


def is_missing(field: StructField) -> Column:
    """Check for null, NaN, a missing marker, or -1 in columns that use it as a sentinel."""
    return F.expr(
        f"{quote_identifier(field.name)} IS NULL OR {_missing_marker_sql(field)}"
    )


def known_value(field: StructField) -> Column:
    """Return the column with missing values replaced by null."""
    return F.expr(
        f"IF({_missing_marker_sql(field)}, NULL, {quote_identifier(field.name)})"
    )


def is_number(value: Column) -> Column:
    """Check whether ``value`` is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(
        " + ".join(
            ["0", *(f"int({quote_identifier(name)} IS NULL)" for name in columns)]
        )
    )
