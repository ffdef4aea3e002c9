"""One-hot and target encoding of categorical features. Normalise missing values first."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.literals import collection_literal
from kerbside.functions.missing import null_count
from kerbside.functions.names import canonical_name
from kerbside.functions.numeric import smoothed_rate
from kerbside.functions.sparse_vectors import NO_SLOT
from kerbside.ml.stages import Fitter, Stage
from kerbside.operators.lookups import LevelLookup, LookupSpec, collect_small_table
from kerbside.operators.profiling import level_counts, levels
from kerbside.operators.ranking import with_group_positions
from kerbside.workspace import checkpoint_dataframe


class Indicator(NamedTuple):
    """A ``column`` that is 1 where ``feature`` is exactly ``level``, else 0."""

    column: str
    feature: str
    level: str


@dataclass(eq=False)
class IndicatorColumns(Stage):
    """Adds the same indicator columns to every batch, regardless of which levels it contains."""

    indicators: Sequence[Indicator]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                column: F.col(feature).eqNullSafe(level).cast("int")
                for column, feature, level in self.indicators
            }
        )


def _indicator(feature: str, level: str, slot: int) -> Indicator:
    return Indicator(f"{feature}__{canonical_name(level)}_{slot}", feature, level)


def get_low_cardinality_indicators(
    df: DataFrame,
    features: Sequence[str],
    max_levels: int,
    counts: DataFrame | None = None,
) -> list[Indicator] | None:
    """Return one indicator per level in vocabulary order, or None if there are over ``max_levels``.

    If precomputed level ``counts`` are provided, ``df`` is not read.
    """
    is_selected = F.col("feature").isin(*features)
    counts = (
        level_counts(df, features) if counts is None else counts.filter(is_selected)
    )
    pairs = counts.select("feature", "level").take(max_levels + 1)
    if len(pairs) > max_levels:
        return None
    sorted_pairs = sorted(pairs, key=lambda pair: ("_".join(pair), pair[0]))
    return [_indicator(*pair, slot) for slot, pair in enumerate(sorted_pairs)]


def vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each observed level with its ``indicator_name`` and a ``slot`` index in name order."""
    levels_df = level_counts(df, features).select(
        "feature", "level", F.concat_ws("_", "feature", "level").alias("indicator_name")
    )
    return with_group_positions(levels_df, [], ["indicator_name", "feature"]).select(
        *levels_df.columns, F.col("position").cast("int").alias("slot")
    )


@dataclass(eq=False)
class SparseOneHotEncoder(Fitter):
    """Sparse one-hot encoder that supports a training :func:`vocabulary` of any size."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "SlotEncoderModel":
        slots = LevelLookup.of(
            vocabulary(dataset, self.columns), "feature", "level", "slot"
        )
        return SlotEncoderModel(self.columns, slots, slots.size())


@dataclass(eq=False)
class SlotEncoderModel(Stage):
    """Adds ``hot_slots`` (sorted active indices) and the out-of-vocabulary ``unseen_count``."""

    columns: Sequence[str]
    slots: LevelLookup
    width: int

    def with_level_slots(self, dataset: DataFrame) -> DataFrame:
        """Add ``level_slots``: each value's slot in column order, or ``NO_SLOT`` if it has none."""
        lookup_specs = {
            f"_slot_{name}": LookupSpec(name, F.col(name), NO_SLOT)
            for name in self.columns
        }
        indexed_df = self.slots.attach(dataset, lookup_specs)
        return indexed_df.withColumn("level_slots", F.array(*lookup_specs)).drop(
            *lookup_specs
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the ``slot`` of every ``feature`` and ``level`` pair."""
        return self.slots.as_table(spark).withColumnRenamed("value", "slot")

    def indicators(self, spark: SparkSession) -> list[Indicator]:
        """Collect one indicator per slot. The list is as long as a linear model's coefficients."""
        return [
            _indicator(*row) for row in self.vocabulary(spark).orderBy("slot").collect()
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        non_null_count = len(self.columns) - null_count(self.columns)
        return (
            self.with_level_slots(dataset)
            .withColumn(
                "hot_slots", F.sort_array(F.array_remove("level_slots", NO_SLOT))
            )
            .withColumn("unseen_count", non_null_count - F.size("hot_slots"))
            .drop("level_slots")
        )


def _count_outcomes(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    return checkpoint_dataframe(
        levels(df, features, [label, *by])
        .groupBy("feature", "level", *by)
        .agg(
            F.count(label).alias("cases"),
            F.count_if(F.col(label) == 1).alias("positives"),
        )
    )


def compute_target_encodings(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, float | None]:
    """Return per-level ``cases``, ``rate`` and smoothed ``encoding``, and the global positive rate.

    ``label`` must be 0 or 1. Null is treated as a separate level.
    """
    counts_df = _count_outcomes(df, features, label)
    first_feature_df = counts_df.filter(F.col("feature") == features[0])
    (prior,) = first_feature_df.agg(
        F.try_divide(F.sum("positives"), F.sum("cases"))
    ).first()
    cases = F.col("cases")
    positives = F.col("positives")
    encodings_df = counts_df.select(
        "feature",
        "level",
        "cases",
        F.try_divide(positives, cases).alias("rate"),
        smoothed_rate(positives, cases, F.lit(prior).cast("double")).alias("encoding"),
    )
    return encodings_df, prior


def compute_out_of_fold_encodings(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute target encodings for each ``fold`` of ``df``, fitted on the other folds.

    Each row holds a level's ``encoding`` and its ``cases`` and ``positives`` on one ``side`` of
    the split: ``train`` or ``test``. The data is counted once; each fold's training counts are
    the totals excluding that fold.
    """
    counts_df = _count_outcomes(df, features, label, ["fold"])
    grouped_by_fold = counts_df.filter(F.col("feature") == features[0]).groupBy("fold")
    fold_totals = collect_small_table(
        grouped_by_fold.agg(F.sum("cases"), F.sum("positives")), "folds"
    )
    total_cases, total_positives = (sum(row[i] for row in fold_totals) for i in (1, 2))
    priors = [
        {
            "held_out": fold,
            "prior": (total_positives - positives) / max(total_cases - cases, 1),
        }
        for fold, cases, positives in fold_totals
    ]
    is_training = F.col("fold") != F.col("held_out")
    split_counts_df = (
        counts_df.select(
            "*",
            F.inline(
                collection_literal(priors, "array<struct<held_out:int,prior:double>>")
            ),
        )
        .withColumn("side", F.when(is_training, "train").otherwise("test"))
        .groupBy("feature", "level", F.col("held_out").alias("fold"), "prior", "side")
        .agg(F.sum("cases").alias("cases"), F.sum("positives").alias("positives"))
    )
    level_fold_window = Window.partitionBy("feature", "level", "fold")
    train_counts = [
        F.sum(F.when(F.col("side") == "train", F.col(name))).over(level_fold_window)
        for name in ("positives", "cases")
    ]
    return split_counts_df.withColumn(
        "encoding", smoothed_rate(*train_counts, F.col("prior"))
    ).drop("prior")


@dataclass(eq=False)
class TargetEncoder(Fitter):
    """Encodes each level as its smoothed mean ``label``, written to column name + ``suffix``."""

    columns: Sequence[str]
    label: str
    suffix: str = ""

    def _fit(self, dataset: DataFrame) -> "TargetEncoderModel":
        encodings_df, prior = compute_target_encodings(
            dataset, self.columns, self.label
        )
        lookup = LevelLookup.of(encodings_df, "feature", "level", "encoding")
        return TargetEncoderModel(self.columns, self.suffix, lookup, prior)


@dataclass(eq=False)
class TargetEncoderModel(Stage):
    """Applies the fitted ``encodings``; unseen levels get the global positive rate, ``prior``."""

    columns: Sequence[str]
    suffix: str
    encodings: LevelLookup
    prior: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup_specs = {
            name + self.suffix: LookupSpec(name, F.col(name), self.prior)
            for name in self.columns
        }
        return self.encodings.attach(dataset, lookup_specs)
