"""Shared DuckDB SQL for handling missing values, parsing strings and selecting cases."""

from collections.abc import Iterable

from kerbside.domain import FEATURE_CATEGORIES, MAIN_WEATHER, NUMERIC_FEATURES

CLASSES = "('Fatal', 'Serious', 'Slight')"
MISSING_VALUE_MARKERS = """('Data missing or out of range', 'unknown (self reported)', 'Unknown', 'Not known',
    'Undefined', '-1', 'Unallocated')"""
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nullify_missing_text(expr: str) -> str:
    """Return SQL that replaces missing-value markers in a string expression with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_VALUE_MARKERS} THEN {expr} END"


def nullify_nan(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def nullify_missing_quantity(expr: str) -> str:
    """Return SQL that replaces NaN and the -1 sentinel with null."""
    return f"nullif({nullify_nan(expr)}, -1)"


def cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    """Return SQL that casts ``expr`` to ``sql_type`` if it fully matches ``pattern``, else null."""
    matches_pattern = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {sql_type}) END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a double, or yields null if it is invalid."""
    return cast_if_matches(expr, r" *-?[0-9]+(\.[0-9]+)? *", "DOUBLE")


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, or yields null if it is invalid."""
    return cast_if_matches(expr, " *-?[0-9]+ *", sql_type)


def parse_hour_sql(expr: str) -> str:
    """Return SQL that extracts the hour from an HH:MM string, or yields null if it is invalid."""
    return f"hour({cast_if_matches(expr, TIME_PATTERN, 'TIME')})::INT"


def unpivot_sql(
    table: str, columns: Iterable[str], id_cols: str, value_col: str = "level"
) -> str:
    """Return SQL that unpivots ``columns`` to ``feature`` and ``value_col``, keeping ``id_cols``."""
    return expand_template(
        f"SELECT {id_cols}, '@' AS feature, @ AS {value_col} FROM {table}",
        columns,
        " UNION ALL ",
    )


def minmax_scale_sql(column: str, fit_condition: str = "accident_year < 2022") -> str:
    """Return SQL that min-max scales ``column``, fitted on rows matching ``fit_condition``."""
    min_expr, max_expr = (
        f"{agg}({column}) FILTER ({fit_condition}) OVER ()" for agg in ("min", "max")
    )
    return f"({column} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"


def smoothed_encoding_sql(count: str, rate: str, prior: str) -> str:
    """Return SQL that smooths the target ``rate`` of a level with ``count`` rows towards ``prior``."""
    weight = f"({count} * {prior} * (1 - {prior}) / nullif({count} * {prior} * (1 - {prior}) + {rate} * (1 - {rate}), 0))"
    return f"coalesce({weight} * {rate} + (1 - {weight}) * {prior}, {prior})"


def target_encoded(column: str) -> str:
    """Return SQL that target-encodes ``column``, fitted on labelled rows of the training years."""
    training_over = "(fatality) FILTER (accident_year < 2022) OVER"
    training_over_level = f"{training_over} (PARTITION BY {column})"
    return smoothed_encoding_sql(
        f"count{training_over_level}",
        f"avg{training_over_level}",
        f"avg{training_over} ()",
    )


CASE_STRING_COLUMNS = (
    *FEATURE_CATEGORIES,
    "district_code",
    "accident_time",
    "casualty_severity",
    "lsoa_of_driver",
    "lsoa_of_casualty",
)
CASE_QUANTITIES = (*NUMERIC_FEATURES, "age_of_vehicle")
CASE_MEASURES = ("longitude", "latitude", *MAIN_WEATHER)

CASES = f"""
SELECT case_id, accident_year, accident_date,
    {expand_template(nullify_missing_text("@") + " AS @", CASE_STRING_COLUMNS)},
    {expand_template(nullify_missing_quantity("@") + " AS @", CASE_QUANTITIES)},
    {expand_template(nullify_nan("@") + " AS @", CASE_MEASURES)},
    CASE WHEN c.casualty_severity IN {CLASSES} THEN (c.casualty_severity = 'Fatal')::INT END
        AS fatality
FROM cyclist_cases c
"""

LABELLED_CASES = f"SELECT * FROM ({CASES}) WHERE fatality IS NOT NULL"
TRAINING_CASES = f"SELECT * FROM ({CASES}) WHERE accident_year < 2022"
