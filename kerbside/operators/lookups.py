"""Lookups keyed by feature and level: code labels, medians, slots and encodings."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.literals import string_map_literal
from kerbside.workspace import checkpoint_dataframe, materialize_to_parquet

MAX_INLINE_ROWS = 2_000


def _collect_if_small(df: DataFrame) -> list[list] | None:
    """Collect ``df`` if it is small enough to inline in a query plan, otherwise return None."""
    rows = df.take(MAX_INLINE_ROWS + 1)
    return [list(row) for row in rows] if len(rows) <= MAX_INLINE_ROWS else None


def collect_small_table(df: DataFrame, description: str) -> list[list]:
    """Collect a table that must be small, such as a list of classes; raise if it is too large."""
    rows = _collect_if_small(df)
    if rows is None:
        raise ValueError(f"more than {MAX_INLINE_ROWS} {description}")
    return rows


def split_by_size(df: DataFrame) -> tuple[list[list], DataFrame | None]:
    """Return the rows of the smallest ``feature`` groups that fit inline, and any remaining table.

    ``df`` is read up to three times, so it should be checkpointed.
    """
    rows = _collect_if_small(df)
    if rows is not None:
        return rows, None
    sizes = (
        df.groupBy("feature").count().orderBy("count", "feature").take(MAX_INLINE_ROWS)
    )
    running_totals = zip(
        sizes, itertools.accumulate(size for _, size in sizes), strict=True
    )
    is_small = F.col("feature").isin(
        [name for (name, _), total in running_totals if total <= MAX_INLINE_ROWS]
    )
    return _collect_if_small(df.filter(is_small)), df.filter(~is_small)


class LookupSpec(NamedTuple):
    """The lookup key for one output column, and the default value for unmatched rows."""

    feature: str
    level: Column
    default: Column | float | None = None


@dataclass(frozen=True)
class LevelLookup:
    """A mapping from feature and string level to a value; null is a valid level.

    Low-cardinality features are held in ``entries`` and inlined as map literals, so any number of
    them can be resolved in one projection. The rest are materialized in ``table`` and joined,
    with a broadcast only if Spark considers the files small enough.
    """

    value_type: str
    entries: list[list]
    table: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, feature: str, level: str, value: str) -> "LevelLookup":
        """Build a lookup from three columns of ``df``, which has one row per feature and level."""
        lookup_df = checkpoint_dataframe(
            df.select(feature, level, value).toDF("feature", "level", "value")
        )
        value_type = lookup_df.schema["value"].dataType.simpleString()
        entries, large_df = split_by_size(lookup_df)
        return cls(
            value_type,
            entries,
            None if large_df is None else materialize_to_parquet(large_df),
        )

    def attach(self, df: DataFrame, specs: Mapping[str, LookupSpec]) -> DataFrame:
        """Add or replace one column per lookup spec."""
        output_cols, temp_cols = {}, []
        for name, spec in specs.items():
            if self._is_inline(spec.feature):
                value = self._inline_value(spec)
            else:
                temp_cols.append(f"_found_{len(temp_cols)}")
                df = self._join_value(df, spec, temp_cols[-1])
                value = F.col(temp_cols[-1])
            output_cols[name] = F.coalesce(value, F.lit(spec.default))
        return df.withColumns(output_cols).drop(*temp_cols)

    def value(self, feature: str, level: str | None):
        """Return the value for a feature and level, or None if there is no match."""
        if self._is_inline(feature):
            return self._levels(feature).get(level)
        matches_key = (F.col("feature") == feature) & F.col("level").eqNullSafe(level)
        row = self.table.filter(matches_key).first()
        return row["value"] if row else None

    def size(self) -> int:
        """Return the total number of levels across all features."""
        return len(self.entries) + (0 if self.table is None else self.table.count())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return all inline and materialized entries as ``feature``, ``level``, ``value`` rows."""
        schema = f"feature string, level string, value {self.value_type}"
        inline_df = spark.createDataFrame(self.entries, schema)
        return inline_df if self.table is None else inline_df.unionByName(self.table)

    def _levels(self, feature: str) -> dict:
        return {
            level: value
            for entry_feature, level, value in self.entries
            if entry_feature == feature
        }

    def _is_inline(self, feature: str) -> bool:
        return self.table is None or bool(self._levels(feature))

    def _inline_value(self, spec: LookupSpec) -> Column:
        values_by_level = self._levels(spec.feature)
        null_value = values_by_level.pop(None, None)
        value = F.try_element_at(
            string_map_literal(values_by_level, self.value_type), spec.level
        )
        return (
            value
            if null_value is None
            else F.when(spec.level.isNull(), null_value).otherwise(value)
        )

    def _join_value(self, df: DataFrame, spec: LookupSpec, name: str) -> DataFrame:
        lookup_df = self.table.filter(F.col("feature") == spec.feature).select(
            F.col("level").alias("_level"), F.col("value").alias(name)
        )
        return df.join(lookup_df, spec.level.eqNullSafe(F.col("_level")), "left").drop(
            "_level"
        )
