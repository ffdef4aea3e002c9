"""Streaming transformations for register records.

Records can arrive months late and must not be dropped, so there is no watermark and the state store
keeps one small entry per record. ``build_session`` configures RocksDB to keep this state off-heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.domain import CASUALTY_KEY, COLLISION_KEY, VEHICLE_KEY
from kerbside.operators.copies import deduplicate_by_key
from kerbside.operators.dictionaries import decode_codes
from kerbside.operators.lookups import LevelLookup
from kerbside.operators.registers import format_register, pedal_cycles

SALT_BUCKETS_PER_CYCLE = 8


def deduplicate_and_format_accidents(
    accidents: DataFrame, code_lookup: LevelLookup
) -> DataFrame:
    """Deduplicate accidents by collision key and format them, however late they arrive."""
    return format_register(deduplicate_by_key(accidents, COLLISION_KEY), code_lookup)


def join_cyclist_casualties(
    vehicles: DataFrame,
    casualties: DataFrame,
    code_lookup: LevelLookup,
    salt_buckets: int = SALT_BUCKETS_PER_CYCLE,
) -> DataFrame:
    """Join casualties to their pedal cycles, emitting each once as soon as both records arrive.

    Streaming joins do not handle skewed keys automatically, so the join key is salted: casualties
    are hashed into ``salt_buckets`` buckets, and each cycle is replicated to every bucket.
    """
    cycles_df = pedal_cycles(vehicles, code_lookup).select(
        *VEHICLE_KEY, F.col("received_at").alias("vehicle_received_at")
    )
    linked_casualties_df = casualties.filter(
        F.col("vehicle_reference").isNotNull()
    ).select(*CASUALTY_KEY, "vehicle_reference", "casualty_severity", "received_at")
    casualty_salt = F.pmod(F.hash("casualty_reference"), F.lit(salt_buckets))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    joined_df = (
        deduplicate_by_key(linked_casualties_df, CASUALTY_KEY)
        .withColumn("lane", casualty_salt)
        .join(
            deduplicate_by_key(cycles_df, VEHICLE_KEY).withColumn("lane", all_salts),
            [*VEHICLE_KEY, "lane"],
        )
    )
    return decode_codes(joined_df, code_lookup, ["casualty_severity"]).select(
        *CASUALTY_KEY,
        "vehicle_reference",
        "casualty_severity",
        F.greatest("received_at", "vehicle_received_at").alias("complete_at"),
    )
