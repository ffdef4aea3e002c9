"""Incremental updates to each cyclist's counterpart as extract rows arrive."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.domain import CASUALTY_KEY, COLLISION_KEY
from kerbside.operators.counterparts import select_pairing_rows, pair_with_counterpart
from kerbside.operators.joins import filter_by_keys
from kerbside.sources.versioned import VersionedTable
from kerbside.workspace import checkpoint_dataframe

EXTRACT_COLUMNS = (
    *CASUALTY_KEY,
    "vehicle_reference",
    "number_of_vehicles",
    "vehicle_type",
    "casualty_severity",
)

MAX_RANGES = 32

_PREFIX_LENGTHS = range(13)


def current_counterparts(extract: DataFrame) -> DataFrame:
    """Build casualty table rows by pairing each cyclist in ``extract`` with a counterpart."""
    return pair_with_counterpart(
        extract, ["casualty_severity"], ["vehicle_type"]
    ).select(
        *CASUALTY_KEY,
        "casualty_severity",
        "counterpart_reference",
        "vehicle_type",
        "vehicle_subtype",
    )


def build_key_range_filter(
    df: DataFrame, key_column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate covering all string keys in ``df`` with up to about ``max_ranges`` ranges.

    Keys are grouped by the longest prefix that stays within the limit. An outlying old key thus
    gets its own narrow range, so Parquet statistics can skip files between it and the recent keys.
    """
    key = F.col(key_column)
    prefixes = [F.substring(key, 1, length) for length in _PREFIX_LENGTHS]
    distinct_counts = df.agg(
        *[F.approx_count_distinct(prefix, 0.2) for prefix in prefixes]
    ).first()
    prefix_length = max(
        length for length in _PREFIX_LENGTHS if distinct_counts[length] <= max_ranges
    )
    ranges = df.groupBy(prefixes[prefix_length]).agg(F.min(key), F.max(key)).collect()
    return reduce(
        operator.or_, [key.between(low, high) for _, low, high in ranges], F.lit(False)
    )


@dataclass(frozen=True)
class CounterpartUpdater:
    """A ``foreachBatch`` handler that recomputes counterparts for the collisions in each batch.

    Each batch upserts its cyclists and at most two other rows per collision into ``history``,
    which is keyed by ``EXTRACT_COLUMNS``. There is no per-collision state, so ordinary distributed
    joins handle collisions of any size. Compaction sorts the history by collision, and a batch
    reads only the key ranges it affects. Duplicate rows do not change a pairing, so reprocessing
    a batch is idempotent.
    """

    history: VersionedTable
    casualties: VersionedTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pairing_df = checkpoint_dataframe(
            select_pairing_rows(batch.select(*EXTRACT_COLUMNS))
        )
        self.history.upsert(pairing_df)
        candidates_df = self.history.read_unmerged().filter(
            build_key_range_filter(pairing_df, "accident_index")
        )
        affected_df = checkpoint_dataframe(
            filter_by_keys(candidates_df, pairing_df, COLLISION_KEY)
        )
        self.casualties.upsert(current_counterparts(affected_df))
