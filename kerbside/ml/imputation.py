"""Impute nulls using statistics from the training data. Normalise missing values first."""

import itertools
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.domain import CYCLE_ENGINE_RATIO, ENGINE_CAPACITY
from kerbside.functions.draws import SEED, random_index
from kerbside.functions.literals import collection_literal
from kerbside.ml.stages import Fitter, Stage
from kerbside.operators.cleaning import require_complete
from kerbside.operators.lookups import LevelLookup, LookupSpec, split_by_size
from kerbside.operators.modelling import (
    MEDIAN_GROUPS,
    MedianGroups,
    cycle_engine_size,
    median_group_key,
    build_median_lookup,
    with_cycle_engines,
)
from kerbside.operators.profiling import level_counts
from kerbside.operators.ranking import with_running_totals
from kerbside.workspace import checkpoint_dataframe, materialize_to_parquet

log = logging.getLogger(__name__)


def _warn_unfillable_columns(
    columns: Sequence[str], fillable_cols: Sequence[str]
) -> None:
    if unfillable_cols := [name for name in columns if name not in fillable_cols]:
        log.warning(
            "no training value to fill the gaps in %s", ", ".join(unfillable_cols)
        )


@dataclass(eq=False)
class CategoryImputer(Fitter):
    """Imputes nulls with randomly sampled levels, preserving each column's training distribution.

    A column's non-null training values are indexed in level order, so each level covers a range
    of indices. A null gets a random index derived from its row's ``key`` and is filled with the
    level whose range contains that index.
    """

    columns: Sequence[str]
    key: Sequence[str]
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> "CategoryImputerModel":
        return self.from_counts(
            checkpoint_dataframe(level_counts(dataset, self.columns))
        )

    def from_counts(self, counts: DataFrame) -> "CategoryImputerModel":
        """Fit the model from precomputed level ``counts``, which are read multiple times."""
        rows, high_cardinality_df = split_by_size(counts)
        inline_counts = {
            name: [(level, cases) for _, level, cases in entries]
            for name, entries in itertools.groupby(sorted(rows), key=lambda row: row[0])
        }
        totals = {
            name: sum(cases for _, cases in inline_counts[name])
            for name in inline_counts
        }
        bucket_sizes, ranges_df = {}, None
        if high_cardinality_df is not None:
            stats = (
                high_cardinality_df.groupBy("feature")
                .agg(F.sum("cases"), F.count("*"))
                .collect()
            )
            totals.update({name: cases for name, cases, _ in stats})
            bucket_sizes = {
                name: math.ceil(cases / num_levels) for name, cases, num_levels in stats
            }
            ranges_df = materialize_to_parquet(
                _build_sampling_ranges(high_cardinality_df, bucket_sizes)
            )
        _warn_unfillable_columns(self.columns, list(totals))
        return CategoryImputerModel(
            self.key, self.seed, totals, inline_counts, bucket_sizes, ranges_df
        )


def _build_sampling_ranges(
    counts: DataFrame, bucket_sizes: dict[str, int]
) -> DataFrame:
    """Return each level's inclusive index range, with one row per bucket that the range overlaps.

    There are about as many buckets as levels, so the range lookup becomes an equi-join on the
    bucket (``_page``), with about two candidate matches per row.
    """
    bucket_size = F.element_at(
        collection_literal(bucket_sizes, "map<string,bigint>"), F.col("feature")
    )
    first = F.col("cases_so_far") - F.col("cases")
    last = F.col("cases_so_far") - 1
    buckets = F.sequence(F.floor(first / bucket_size), F.floor(last / bucket_size))
    return with_running_totals(counts, ["feature"], ["level"], ["cases"]).select(
        F.col("feature").alias("_feature"),
        F.col("level").alias("_level"),
        first.alias("_first"),
        last.alias("_last"),
        F.explode(buckets).alias("_page"),
    )


@dataclass(eq=False)
class CategoryImputerModel(Stage):
    """Model fitted by :class:`CategoryImputer`.

    ``tickets`` holds each column's count of non-null training values. Low-cardinality columns
    keep their level counts in ``listed`` and are imputed in a projection. The rest are joined to
    the index ranges in ``owners``, using the bucket sizes in ``page_sizes``.
    """

    key: Sequence[str]
    seed: int
    tickets: dict[str, int]
    listed: dict[str, Sequence[tuple[str, int]]]
    page_sizes: dict[str, int]
    owners: DataFrame | None

    def _ticket(self, name: str) -> Column:
        return random_index(self.key, f"fill {name}", self.tickets[name], self.seed)

    def _listed_level(self, name: str) -> Column:
        levels, counts = zip(*self.listed[name], strict=True)
        range_ends = collection_literal(
            list(itertools.accumulate(counts)), "array<bigint>"
        )

        def find_level_index(sample_index: Column) -> Column:
            return F.size(F.filter(range_ends, lambda end: end <= sample_index))

        # Wrap the random index in an array so it is evaluated once rather than once per level.
        level_index = F.transform(F.array(self._ticket(name)), find_level_index)[0]
        return F.get(collection_literal(list(levels), "array<string>"), level_index)

    def _fill_from_owners(self, df: DataFrame, name: str) -> DataFrame:
        sample_index = self._ticket(name)
        is_in_bucket = F.floor(sample_index / self.page_sizes[name]) == F.col("_page")
        ranges_df = self.owners.filter(F.col("_feature") == name)
        return (
            df.join(
                ranges_df,
                is_in_bucket & sample_index.between(F.col("_first"), F.col("_last")),
                "left",
            )
            .withColumn(name, F.coalesce(name, "_level"))
            .drop(*ranges_df.columns)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name in self.page_sizes:
            dataset = self._fill_from_owners(dataset, name)
        imputed_cols = {
            name: F.coalesce(name, self._listed_level(name)) for name in self.listed
        }
        return require_complete(dataset.withColumns(imputed_cols), list(self.tickets))


@dataclass(eq=False)
class MedianImputer(Fitter):
    """Imputes numeric columns with the exact group median, falling back to the overall median.

    ``groups`` maps each numeric column to its grouping column, or None. If engine capacity is
    grouped by vehicle type, every pedal cycle is then assigned ``cycle_ratio`` times the median
    car engine capacity.
    """

    groups: MedianGroups = field(default_factory=lambda: dict(MEDIAN_GROUPS))
    cycle_ratio: float = CYCLE_ENGINE_RATIO

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        return self._with_medians(build_median_lookup(dataset, self.groups))

    def from_counts(self, counts: DataFrame) -> "MedianImputerModel":
        """Fit the model from pre-aggregated ``counts``, weighting each row by its ``cases``."""
        return self._with_medians(build_median_lookup(counts, self.groups, "cases"))

    def _with_medians(self, medians: LevelLookup) -> "MedianImputerModel":
        overall_medians = {name: medians.value(name, None) for name in self.groups}
        overall_medians = {
            name: median
            for name, median in overall_medians.items()
            if median is not None
        }
        _warn_unfillable_columns(list(self.groups), list(overall_medians))
        cycle_engine = cycle_engine_size(medians, self.cycle_ratio)
        return MedianImputerModel(
            dict(self.groups), medians, overall_medians, cycle_engine
        )


@dataclass(eq=False)
class MedianImputerModel(Stage):
    """Model fitted by :class:`MedianImputer`."""

    groups: MedianGroups
    medians: LevelLookup
    overall: dict[str, float]
    cycle_engine: float | None

    def with_cycle_engines(self, df: DataFrame) -> DataFrame:
        """Apply only the final step: set pedal cycle engine capacity, if grouped by vehicle type."""
        is_grouped_by_type = self.groups.get(ENGINE_CAPACITY) == "vehicle_type"
        return with_cycle_engines(df, self.cycle_engine) if is_grouped_by_type else df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup_specs = {
            f"_median_{name}": LookupSpec(
                name, median_group_key(name, self.groups[name]), fallback
            )
            for name, fallback in self.overall.items()
        }
        imputed_df = (
            self.medians.attach(dataset, lookup_specs)
            .withColumns(
                {name: F.coalesce(name, f"_median_{name}") for name in self.overall}
            )
            .drop(*lookup_specs)
        )
        return require_complete(self.with_cycle_engines(imputed_df), list(self.overall))
