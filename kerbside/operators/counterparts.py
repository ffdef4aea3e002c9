"""Pair each injured cyclist with the most dangerous other vehicle in their collision.

The input is an extract: one row per vehicle and casualty, with decoded vehicle types. A row is a
*candidate* for a cyclist if it declares a single vehicle (the cycle is then its own counterpart),
or if it declares multiple vehicles and is not that cyclist's own casualty record.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.domain import (
    CASUALTY_COLUMNS,
    CASUALTY_KEY,
    COLLISION_KEY,
    COORDINATES,
    MAIN_WEATHER,
    SITE_CATEGORIES,
    VEHICLE_COLUMNS,
)
from kerbside.functions.calendar import season, time_period
from kerbside.functions.parsing import parse_as
from kerbside.functions.vehicles import is_pedal_cycle, vehicle_subtype
from kerbside.operators.columns import get_existing_columns, strip_suffix
from kerbside.operators.joins import skew_join
from kerbside.operators.ranking import (
    first_per_group,
    with_group_positions,
    top_per_group,
)
from kerbside.operators.skew import HOT_KEY_ROW_THRESHOLD, HotKeys
from kerbside.workspace import materialize_to_parquet

CYCLISTS_PER_SALT_BUCKET = 32
PAIRS_PER_TASK = 250_000

_CYCLIST_COLUMNS = (
    "accident_year",
    *COORDINATES,
    "accident_time",
    "time_period",
    "season",
    "speed_limit",
    *SITE_CATEGORIES,
    *MAIN_WEATHER,
    *CASUALTY_COLUMNS,
)
_COUNTERPART_PRIORITY_ORDER = (
    "vehicle_subtype",
    "candidate_vehicle_reference",
    "candidate_casualty_reference",
)


def _is_injured_cyclist() -> Column:
    return is_pedal_cycle() & F.col("casualty_reference").isNotNull()


def filter_injured_cyclists(extract_df: DataFrame) -> DataFrame:
    """Return the rows for pedal cycle casualties."""
    return extract_df.filter(_is_injured_cyclist())


def _cyclist_keys(extract_df: DataFrame) -> DataFrame:
    return filter_injured_cyclists(extract_df).select(*CASUALTY_KEY).distinct()


def assign_surrogate_ids(extract_df: DataFrame) -> DataFrame:
    """Assign each injured cyclist's key a consecutive, zero-based ``case_no`` in key order."""
    numbered_df = with_group_positions(_cyclist_keys(extract_df), [], CASUALTY_KEY)
    return numbered_df.select(*CASUALTY_KEY, F.col("position").alias("case_no"))


def _candidates(extract_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return candidate counterparts; ``barred`` is the casualty a row cannot be paired with."""
    declared_vehicles = F.col("number_of_vehicles")
    return extract_df.filter(declared_vehicles >= 1).select(
        *COLLISION_KEY,
        F.col("vehicle_reference").alias("candidate_vehicle_reference"),
        F.col("casualty_reference").alias("candidate_casualty_reference"),
        vehicle_subtype(F.col("vehicle_type")).alias("vehicle_subtype"),
        F.when(declared_vehicles > 1, F.col("casualty_reference")).alias("barred"),
        *columns,
    )


def _is_excluded(exclusion_column: str = "barred") -> Column:
    """Check if the casualty is excluded. Null-safe, as most counterparts have no casualty."""
    return F.col(exclusion_column).eqNullSafe(F.col("casualty_reference"))


def _prefilter_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep up to two candidates per collision, including the best and any fallback (skew-safe)."""
    best_per_exclusion_df = first_per_group(
        candidates_df, [*COLLISION_KEY, "barred"], _COUNTERPART_PRIORITY_ORDER
    )
    return top_per_group(
        best_per_exclusion_df, COLLISION_KEY, _COUNTERPART_PRIORITY_ORDER, 2
    ).drop("place")


def select_pairing_rows(extract_df: DataFrame) -> DataFrame:
    """Return the injured cyclist rows plus at most two other rows per collision.

    This subset produces the same pairs as the full extract, even if more rows are appended later.
    """
    others_df = extract_df.filter(~_is_injured_cyclist().eqNullSafe(True))
    candidates_df = _prefilter_candidates(
        _candidates(others_df.withColumn("row", F.struct("*")), ["row"])
    )
    return filter_injured_cyclists(extract_df).unionByName(
        candidates_df.select("row.*")
    )


def _select_best_candidates(candidates_df: DataFrame) -> DataFrame:
    """Select the best candidate per collision, plus a fallback for any casualty it excludes."""
    collision_window = Window.partitionBy(*COLLISION_KEY).orderBy(
        *_COUNTERPART_PRIORITY_ORDER
    )
    ranked_df = candidates_df.withColumns(
        {
            "place": F.row_number().over(collision_window),
            "barred_by_best": F.first("barred").over(collision_window),
        }
    )
    excluded_by_best = F.col("barred_by_best")
    is_fallback = excluded_by_best.isNotNull() & ~excluded_by_best.eqNullSafe(
        F.col("barred")
    )
    eligible_df = ranked_df.filter((F.col("place") == 1) | is_fallback)
    return top_per_group(eligible_df, COLLISION_KEY, _COUNTERPART_PRIORITY_ORDER, 2)


def pair_with_counterpart(
    extract_df: DataFrame,
    cyclist_columns: Sequence[str],
    counterpart_columns: Sequence[str] = (),
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per injured cyclist who has a candidate, joined to their counterpart.

    The counterpart is the candidate with the lowest ``vehicle_subtype``, with ties broken by
    vehicle and casualty reference. A candidate excludes at most one cyclist, so two candidates per
    collision cover all its cyclists and the work is linear in collision size, not quadratic.

    Ordinary collisions are shuffled once. Hot keys (about ``hot_rows`` rows or more) are never
    sent to a single task: their candidates are pruned before each shuffle, and their cyclists stay
    distributed across partitions.
    """

    def select_cyclists(df: DataFrame) -> DataFrame:
        cyclists_df = filter_injured_cyclists(df).select(
            *CASUALTY_KEY, "vehicle_reference", *cyclist_columns
        )
        return first_per_group(cyclists_df, CASUALTY_KEY, ["vehicle_reference"])

    def join_regular_keys(df: DataFrame) -> DataFrame:
        df = df.repartition(*COLLISION_KEY)
        best_df = _select_best_candidates(_candidates(df, counterpart_columns))
        # The windows already partition and sort both sides, so a sort-merge join adds no shuffle.
        return select_cyclists(df).join(best_df.hint("merge"), list(COLLISION_KEY))

    def join_hot_keys(df: DataFrame) -> DataFrame:
        best_df = materialize_to_parquet(
            _select_best_candidates(
                _prefilter_candidates(_candidates(df, counterpart_columns))
            )
        )
        return skew_join(select_cyclists(df), best_df, COLLISION_KEY)

    return (
        HotKeys.of([extract_df], "accident_index", hot_rows)
        .route([extract_df], join_regular_keys, join_hot_keys)
        .filter(
            F.when(F.col("place") == 1, ~_is_excluded()).otherwise(
                _is_excluded("barred_by_best")
            )
        )
        .select(
            *CASUALTY_KEY,
            F.col("candidate_vehicle_reference").alias("counterpart_reference"),
            *cyclist_columns,
            "vehicle_subtype",
            *counterpart_columns,
        )
    )


def build_casualty_table(extract_df: DataFrame) -> DataFrame:
    """Build one row per injured cyclist with site, casualty, counterpart and driver columns.

    Adds ``time_period`` and ``season``. Descriptive columns missing from the extract are skipped.
    """
    enriched_df = strip_suffix(extract_df).withColumns(
        {
            "time_period": time_period(F.col("accident_time")),
            "season": season(parse_as(F.col("accident_date").cast("string"), "date")),
        }
    )
    return pair_with_counterpart(
        enriched_df,
        get_existing_columns(enriched_df, _CYCLIST_COLUMNS),
        get_existing_columns(enriched_df, VEHICLE_COLUMNS),
    )


def list_counterpart_candidates(
    extract_df: DataFrame, lane_size: int = CYCLISTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return every (injured cyclist, candidate) pair, for auditing counterpart selection.

    The output grows as cyclists times rows per collision, so nothing else is built on it. Large
    collisions are salted into buckets of about ``lane_size`` cyclists, with the candidates
    replicated to each bucket. The join's inputs are far smaller than its output, so the partition
    count is set from the expected pair count; otherwise Spark would coalesce or broadcast them.
    """
    cyclists_df = _cyclist_keys(extract_df)
    candidates_df = _candidates(extract_df).distinct()
    count_dfs = [
        side_df.groupBy(*COLLISION_KEY).count()
        for side_df in (cyclists_df, candidates_df)
    ]
    hot_keys_df = materialize_to_parquet(
        count_dfs[0]
        .filter(F.col("count") > lane_size)
        .select(*COLLISION_KEY, F.ceil(F.col("count") / lane_size).alias("lanes"))
        .join(count_dfs[1], list(COLLISION_KEY))
    )
    partitions_per_bucket = F.least(
        F.col("count") * lane_size / PAIRS_PER_TASK, F.lit(1.0)
    )
    (extra_partitions,) = hot_keys_df.agg(
        F.sum(F.col("lanes") * partitions_per_bucket)
    ).first()
    shuffle_partitions = int(
        extract_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_key = [*COLLISION_KEY, "lane"]
    num_buckets = F.coalesce("lanes", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = skew_join(df, hot_keys_df.drop("count"), COLLISION_KEY, "left")
        salted_df = joined_df.withColumn("lane", salt).drop("lanes")
        return salted_df.repartition(
            shuffle_partitions + math.ceil(extra_partitions or 0), *salted_key
        )

    return (
        salt_and_repartition(
            cyclists_df, F.pmod(F.xxhash64("casualty_reference"), num_buckets)
        )
        .hint("merge")
        .join(
            salt_and_repartition(
                candidates_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
            ),
            salted_key,
        )
        .filter(~_is_excluded())
        .select(
            *CASUALTY_KEY,
            "candidate_vehicle_reference",
            "candidate_casualty_reference",
            "vehicle_subtype",
        )
    )
