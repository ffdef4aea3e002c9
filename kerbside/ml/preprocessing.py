"""Imputation, scaling and encoding of a feature set, combined into one pipeline stage."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.functions.draws import SEED
from kerbside.functions.numeric import LOG_OFFSET, log_feature
from kerbside.functions.sparse_vectors import sparse_vector
from kerbside.functions.vectors import assemble_vector
from kerbside.ml.encoding import (
    Indicator,
    IndicatorColumns,
    SparseOneHotEncoder,
    SlotEncoderModel,
    TargetEncoder,
    get_low_cardinality_indicators,
)
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.imputation import CategoryImputer, MedianImputer
from kerbside.ml.scaling import RangeScaler
from kerbside.ml.stages import Fitter, Stage
from kerbside.operators.modelling import MEDIAN_GROUPS, MedianGroups


@dataclass(eq=False)
class Preprocessor(Fitter):
    """Fits the imputation, scaling and encoding stages specified by ``features``.

    All stages are fitted on unimputed values, so random imputation never affects the fitted
    parameters. Scaling ranges are computed after filling in the engine size of cycles. ``key``
    identifies a row, and ``label`` is the binary column used for target encoding. To avoid extra
    passes over the data, supply ``counts`` (level counts for the :attr:`counted` columns) and
    ``values`` (the output of :meth:`value_counts`).
    """

    features: FeatureSet
    key: Sequence[str]
    label: str | None = None
    seed: int = SEED
    counts: DataFrame | None = None
    values: DataFrame | None = None

    @property
    def counted(self) -> Sequence[str]:
        """The categorical columns whose levels are learnt from the data."""
        return (
            self.features.categories if self.features.impute else self.features.one_hot
        )

    @property
    def _median_groups(self) -> MedianGroups:
        """The grouping column for each numeric feature, or None if it is not itself a feature."""
        categorical_cols = self.features.categories
        available_groups = {
            name: group
            for name, group in MEDIAN_GROUPS.items()
            if group in categorical_cols
        }
        return {name: available_groups.get(name) for name in self.features.quantities}

    def value_counts(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Count each numeric feature's values as ``cases``, by ``group_cols`` and median group.

        Each output row covers one feature and is null for the others, which avoids a row for every
        combination of values.
        """
        grouping_sets = [
            [*group_cols, *filter(None, pair)] for pair in self._median_groups.items()
        ]
        columns = dict.fromkeys(name for names in grouping_sets for name in names)
        return df.groupingSets(grouping_sets, *columns).agg(F.count("*").alias("cases"))

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        features = self.features
        steps = [
            self._fit_draws,
            self._fit_quantities,
            self._fit_indicators,
            self._fit_encodings,
        ]
        (
            category_imputers,
            numeric_stages,
            (indicators, slot_encoder),
            target_encoders,
        ) = run_concurrently(dataset.sparkSession, lambda fit: fit(dataset), steps)
        log_cols = [f"log_{name}" for name in features.logged]
        continuous_cols = [*features.quantities, *log_cols, *features.target_encoded]
        columns = [
            *continuous_cols,
            *features.flags,
            *(indicator.column for indicator in indicators),
        ]
        stages = [
            *category_imputers,
            *numeric_stages,
            IndicatorColumns(indicators),
            *target_encoders,
        ]
        return PreprocessorModel(
            stages, features.logged, columns, len(continuous_cols), slot_encoder
        )

    def _fit_draws(self, df: DataFrame) -> list[Stage]:
        if not (self.features.impute and self.features.categories):
            return []
        imputer = CategoryImputer(self.features.categories, self.key, self.seed)
        return [
            imputer.fit(df) if self.counts is None else imputer.from_counts(self.counts)
        ]

    def _fit_quantities(self, df: DataFrame) -> list[Stage]:
        numeric_cols = self.features.quantities
        imputer = MedianImputer(self._median_groups)
        if not numeric_cols:
            return []
        values_df = df if self.values is None else self.values
        if not self.features.impute:
            return [RangeScaler(numeric_cols).fit(values_df)]
        imputer_model = (
            imputer.fit(df) if self.values is None else imputer.from_counts(values_df)
        )
        return [
            imputer_model,
            RangeScaler(numeric_cols).fit(imputer_model.with_cycle_engines(values_df)),
        ]

    def _fit_indicators(
        self, df: DataFrame
    ) -> tuple[list[Indicator], SlotEncoderModel | None]:
        """Return the dense indicators, plus a sparse encoder if cardinality is too high."""
        one_hot_cols = self.features.one_hot
        max_levels = self.features.dense_levels
        indicators = list(self.features.indicators)
        if not one_hot_cols:
            return indicators, None
        if (
            max_levels
            and (
                one_hot_indicators := get_low_cardinality_indicators(
                    df, one_hot_cols, max_levels, self.counts
                )
            )
            is not None
        ):
            return indicators + one_hot_indicators, None
        return indicators, SparseOneHotEncoder(one_hot_cols).fit(df)

    def _fit_encodings(self, df: DataFrame) -> list[Stage]:
        if not self.features.target_encoded:
            return []
        if self.label is None:
            raise ValueError("target encoding needs a label")
        return [TargetEncoder(self.features.target_encoded, self.label).fit(df)]


@dataclass(eq=False)
class PreprocessorModel(Stage):
    """Builds the feature ``columns``. Categories are imputed first as they define median groups.

    The first ``continuous`` columns are continuous and the rest are binary. High-cardinality
    categories are encoded by ``slots`` and appended after these columns in a sparse vector.
    """

    stages: Sequence[Stage]
    logged: Sequence[str]
    columns: Sequence[str]
    continuous: int | None = None
    slots: SlotEncoderModel | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages:
            dataset = stage.transform(dataset)
        if self.slots:
            dataset = self.slots.with_level_slots(dataset)
        log_cols = {f"log_{name}": log_feature(F.col(name)) for name in self.logged}
        return dataset.withColumns(log_cols)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.columns) + (self.slots.width if self.slots else 0)

    def feature_names(self, spark: SparkSession) -> list[str]:
        """Return the feature names in vector order."""
        indicators = self.slots.indicators(spark) if self.slots else []
        return [*self.columns, *(indicator.column for indicator in indicators)]

    def value(self, name: str) -> Column:
        """Return the expression for a transformed column as it appears in the feature vector.

        Null logs, from values below the training range, default to the log of the range minimum.
        """
        is_log_feature = name in [f"log_{feature}" for feature in self.logged]
        return (
            F.coalesce(name, F.lit(math.log(LOG_OFFSET)))
            if is_log_feature
            else F.col(name)
        )

    def vector(self) -> Column:
        """Assemble the transformed columns into a feature vector."""
        dense = assemble_vector([self.value(name) for name in self.columns])
        return (
            sparse_vector(dense, F.col("level_slots"), self.slots.width)
            if self.slots
            else dense
        )
