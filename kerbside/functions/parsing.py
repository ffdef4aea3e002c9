"""Strict string parsers. Values that do not match the expected format exactly become null.

Spark's built-in casts are lenient: they would parse the key ``202112E00000024`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"

# Accepted string format for each Spark type.
_TYPE_PATTERNS = {
    "double": r" *-?\d+(\.\d+)? *",
    "bigint": r" *-?\d+ *",
    "int": r" *-?\d+ *",
    "boolean": "TRUE|FALSE",
    "date": _ISO_DATE_PATTERN,
    "timestamp_ntz": rf"{_ISO_DATE_PATTERN} {_TIME_PATTERN}:[0-5]\d",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, double, bigint, int, boolean, date or timestamp_ntz."""
    if data_type == "string":
        return text
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(f"cannot read text as {data_type}")
    return F.when(
        _is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def parse_scientific(text: Column) -> Column:
    """Parse ``text`` as a double, allowing the scientific notation used for very small values."""
    is_numeric = _is_full_match(text, r" *-?\d+(\.\d+)?([eE][+-]?\d+)? *")
    return F.when(is_numeric, text.try_cast("double"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date, such as ``1/2/2022`` or ``01/02/2022``."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        _is_full_match(text, r"\d\d?/\d\d?/" + _YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def hour_of(time: Column) -> Column:
    """Extract the hour from an HH:MM string."""
    return F.when(
        _is_full_match(time, _TIME_PATTERN), F.substring(time, 1, 2).try_cast("int")
    )
