"""Time-of-day buckets, seasons and time zone conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.domain import LOCAL_TIMEZONE
from kerbside.functions.literals import collection_literal
from kerbside.functions.parsing import hour_of

# Three months each, starting with December.
SEASONS = ["winter", "spring", "summer", "autumn"]


def time_period(time: Column, hours: int = 4) -> Column:
    """Return the time-of-day bucket for an HH:MM time, such as ``8:00 - 12:00``."""
    labels = [
        f"{start}:00 - {min(start + hours, 24)}:00" for start in range(0, 24, hours)
    ]
    return F.get(
        collection_literal(labels, "array<string>"), (hour_of(time) / hours).cast("int")
    )


def season(date: Column) -> Column:
    """Return the meteorological season of a date."""
    return F.get(
        collection_literal(SEASONS, "array<string>"),
        (F.month(date) % 12 / 3).cast("int"),
    )


def local_to_utc(date: Column, time: Column, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a local date and HH:MM time to UTC, independent of the session time zone.

    Times in a DST gap shift forward one hour; ambiguous times resolve to the earlier instant.
    """
    minute = F.substring(time, 4, 2).try_cast("int")
    local_ts = F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), hour_of(time), minute, F.lit(0)
    )
    return F.convert_timezone(F.lit(timezone), F.lit("UTC"), local_ts)
