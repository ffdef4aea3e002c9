"""Co-bucketed storage for the three registers: one shuffle on write and none on join."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.concurrency import run_concurrently
from kerbside.operators.registers import REGISTER_NAMES, join_in_buckets, join_pile_ups
from kerbside.operators.skew import HOT_KEY_ROW_THRESHOLD, HotKeys
from kerbside.sources.bucketed import read_bucketed, write_bucketed
from kerbside.sources.paths import exists
from kerbside.sources.versioned import Versions

VEHICLES_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000

_BUCKET_KEY = "accident_index"


class RegisterStore:
    """Accident, vehicle and casualty tables co-bucketed by ``accident_index``.

    A collision with very many rows would make its bucket a straggler in every later join, so these
    hot keys are stored outside the buckets and joined with a skew-aware plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def exists(self) -> bool:
        """Return whether a version of the registers has been published."""
        return bool(self._versions.published())

    def replace(
        self,
        registers: Sequence[DataFrame],
        buckets: int | None = None,
        hot_rows: int = HOT_KEY_ROW_THRESHOLD,
    ) -> None:
        """Atomically publish the deduplicated accidents, vehicles and casualties.

        If ``buckets`` is omitted, it is derived from the vehicle row count.
        """
        _, vehicles_df, casualties_df = registers
        if buckets is None:
            required_buckets = math.ceil(vehicles_df.count() / VEHICLES_PER_BUCKET)
            buckets = min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)
        hot_keys = HotKeys.of([vehicles_df, casualties_df], _BUCKET_KEY, hot_rows)

        def write_version(version_dir: str) -> None:
            def write_register(register: tuple[str, DataFrame]) -> None:
                name, df = register
                write_bucketed(
                    df.filter(~hot_keys.is_hot),
                    f"{version_dir}/{name}",
                    _BUCKET_KEY,
                    buckets,
                )
                if hot_keys.values != []:
                    df.filter(hot_keys.is_hot).write.parquet(
                        f"{version_dir}/pile_ups/{name}"
                    )

            run_concurrently(
                self._spark, write_register, zip(REGISTER_NAMES, registers, strict=True)
            )

        self._versions.publish(write_version)

    def joined(self, columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
        """Return the same rows as ``join_registers``, optionally selecting ``columns`` per register."""
        if not self.exists():
            raise FileNotFoundError("the registers have not been stored yet")
        spark, version_dir, columns = (
            self._spark,
            self._versions.published()[-1],
            columns or {},
        )

        def select_columns(name: str, df: DataFrame) -> DataFrame:
            return df.select(*columns.get(name, ["*"]))

        bucketed_df = join_in_buckets(
            *[
                select_columns(name, read_bucketed(spark, f"{version_dir}/{name}"))
                for name in REGISTER_NAMES
            ]
        )
        if not exists(spark, f"{version_dir}/pile_ups"):
            return bucketed_df
        hot_key_dfs = {
            name: spark.read.parquet(f"{version_dir}/pile_ups/{name}")
            for name in REGISTER_NAMES
        }
        return bucketed_df.unionByName(
            join_pile_ups(*map(select_columns, hot_key_dfs, hot_key_dfs.values()))
        )
