"""Per-collision aggregations of an extract. Duplicate rows do not affect the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.domain import COLLISION_KEY, VEHICLE_KEY
from kerbside.functions.vehicles import SUBTYPES, vehicle_subtype
from kerbside.operators.ranking import top_per_group


def collision_summary(extract_df: DataFrame) -> DataFrame:
    """Return the declared and observed vehicle counts and the casualty count per collision."""
    return (
        extract_df.groupBy(*COLLISION_KEY)
        .agg(
            F.max("number_of_vehicles").alias("declared_vehicles"),
            F.count_distinct("vehicle_reference").alias("observed_vehicles"),
            F.count_distinct("casualty_reference").alias("casualty_count"),
        )
        .withColumns(
            {
                "is_mismatch": ~F.col("declared_vehicles").eqNullSafe(
                    F.col("observed_vehicles")
                ),
                "is_multi_casualty": F.col("casualty_count") > 1,
            }
        )
    )


def vehicle_count_mismatches(extract_df: DataFrame) -> DataFrame:
    """Return summaries of collisions whose declared and observed vehicle counts differ."""
    return collision_summary(extract_df).filter("is_mismatch")


def multi_casualty_collisions(extract_df: DataFrame) -> DataFrame:
    """Return summaries of collisions with more than one casualty."""
    return collision_summary(extract_df).filter("is_multi_casualty")


def count_vehicle_combinations(extract_df: DataFrame) -> DataFrame:
    """Count multi-casualty collisions by vehicle subtype combination and casualty count.

    Each combination is stored as one count per subtype to avoid collecting a collision's vehicles
    into a list. It is only expanded to a string in the final projection.
    """
    danger_rank = F.substring(vehicle_subtype(F.col("vehicle_type")), 1, 1).cast("int")
    subtype_counts = F.array(
        *[F.count_if(F.col("danger") == int(subtype[0])) for subtype in SUBTYPES]
    )
    subtype_counts_df = (
        extract_df.groupBy(*VEHICLE_KEY)
        .agg(F.min(danger_rank).alias("danger"))
        .groupBy(*COLLISION_KEY)
        .agg(subtype_counts.cast("array<int>").alias("tally"))
    )
    repeated_labels = [
        F.array_repeat(F.lit(name), F.col("tally")[i])
        for i, name in enumerate(SUBTYPES)
    ]
    return (
        multi_casualty_collisions(extract_df)
        .join(subtype_counts_df, list(COLLISION_KEY))
        .groupBy("tally", "casualty_count")
        .agg(
            F.count("*").alias("collision_count"),
            F.min("accident_index").alias("example_index"),
        )
        .select(
            F.concat_ws(", ", *repeated_labels).alias("vehicle_mix"),
            "casualty_count",
            "collision_count",
            "example_index",
        )
    )


def top_collisions_per_district(extract_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collisions per district by casualty count, then vehicle count."""
    counts_df = extract_df.groupBy("district_code", *COLLISION_KEY).agg(
        F.count_distinct("casualty_reference").alias("casualty_count"),
        F.count_distinct("vehicle_reference").alias("vehicle_count"),
    )
    order_by = [F.desc("casualty_count"), F.desc("vehicle_count"), *COLLISION_KEY]
    return top_per_group(counts_df, ["district_code"], order_by, top_n).select(
        "district_code", "place", *COLLISION_KEY, "casualty_count", "vehicle_count"
    )
