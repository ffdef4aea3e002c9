"""Binary risk factor flags. Each flag is 1 or 0; null inputs produce 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYPART_FLAGS = ("morning", "evening")
DEPRIVATION_FLAGS = (
    "casualty_imd_decile_lessdeprived",
    "casualty_imd_decile_moredeprived",
    "driver_imd_decile_lessdeprived",
    "driver_imd_decile_moredeprived",
)
HAZARD_FLAGS = ("turning_left_or_right", "poor_lighting")
WEATHER_FLAGS = ("raining_no_high_wind", "high_wind_or_fog")
RISK_FLAGS = (*DAYPART_FLAGS, *DEPRIVATION_FLAGS, *HAZARD_FLAGS, *WEATHER_FLAGS)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def daypart_flags(hour: Column) -> dict[str, Column]:
    """Flag morning (00:00 to 12:59) and evening (16:00 to 22:59) hours."""
    return {"morning": flag(hour.between(0, 12)), "evening": flag(hour.between(16, 22))}


def deprivation_flags(decile_col: str) -> dict[str, Column]:
    """Flag deciles labelled "Less"/"Least" deprived and "More"/"Most" deprived."""
    return {
        f"{decile_col}_lessdeprived": flag(F.col(decile_col).contains("Le")),
        f"{decile_col}_moredeprived": flag(F.col(decile_col).contains("Mo")),
    }


def hazard_flags(manoeuvre: Column, lighting: Column) -> dict[str, Column]:
    """Flag whether the other vehicle was turning and whether the road was dark and unlit."""
    return {
        "turning_left_or_right": flag(manoeuvre.contains("Turning")),
        "poor_lighting": flag(
            lighting.contains("lights un") | lighting.contains("no lighting")
        ),
    }


def weather_flags(weather: Column) -> dict[str, Column]:
    """Build flags for rain without high winds, and for high winds, fog or other bad weather."""
    return {
        "raining_no_high_wind": flag(weather == "Raining no high winds"),
        "high_wind_or_fog": flag(
            weather.contains("+ high winds")
            | weather.contains("Fog")
            | weather.contains("Other")
        ),
    }


def risk_flags(hour: Column) -> dict[str, Column]:
    """Build all ``RISK_FLAGS`` from the columns of a casualty table."""
    return {
        **daypart_flags(hour),
        **deprivation_flags("casualty_imd_decile"),
        **deprivation_flags("driver_imd_decile"),
        **hazard_flags(F.col("vehicle_manoeuvre"), F.col("light_conditions")),
        **weather_flags(F.col("weather_conditions")),
    }
