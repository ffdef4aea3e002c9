"""Jobs that audit and export the cycle collision extract (one row per vehicle and casualty)."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import COORDINATES, VEHICLE_KEY
from kerbside.operators.collisions import (
    collision_summary,
    top_collisions_per_district,
    count_vehicle_combinations,
)
from kerbside.operators.columns import strip_suffix
from kerbside.sources.csv_files import read_csv
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import read_table

# One or two columns of each kind that a naive CSV round trip would corrupt.
ROUND_TRIP_COLUMNS = (
    *VEHICLE_KEY,
    "casualty_reference",
    *COORDINATES,
    "accident_date",
    "accident_time",
    "speed_limit",
    "carriageway_hazards",
    "vehicle_type",
    "engine_capacity_cc",
    "casualty_severity",
    "t2m",
    "site_note",
)


def collision_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and observed vehicle counts per collision, and flag multiple casualties."""
    return collision_summary(read_table(spark, data_dir, "cycle_extract"))


def multi_casualty_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicle combinations involved in multi-casualty collisions."""
    return count_vehicle_combinations(read_table(spark, data_dir, "cycle_extract"))


def largest_collisions(
    spark: SparkSession, data_dir: str, per_district: int = 5
) -> DataFrame:
    """List each district's collisions with the most casualties, for inspection."""
    return top_collisions_per_district(
        read_table(spark, data_dir, "cycle_extract"), per_district
    )


def extract_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full extract to the CSV output ``extract`` and read back the round-trip columns."""
    extract_df = read_table(spark, data_dir, "cycle_extract")
    outputs = Outputs(spark, "extract_csv_round_trip", output_dir)
    outputs.csv("extract", extract_df)
    reloaded_df = read_csv(spark, outputs.path("extract"), extract_df.schema)
    return strip_suffix(reloaded_df).select(*ROUND_TRIP_COLUMNS)
