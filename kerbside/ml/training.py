"""Training data preparation and the base class for all learners."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import MAX_CONCURRENT_JOBS
from kerbside.functions.literals import collection_literal
from kerbside.functions.sparse_vectors import SPARSE, get_vector_format
from kerbside.ml.balancing import UNBALANCED, BalancingStrategy
from kerbside.ml.stages import Stage
from kerbside.operators.columns import union_by_name
from kerbside.operators.oversampling import (
    get_achievable_class_sizes,
    resample,
    resampled_id,
)
from kerbside.operators.sampling import ClassSizes, ClassWeights, class_sizes, per_class
from kerbside.workspace import checkpoint_dataframe

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 200_000
MAX_SMALL_TASKS = 32

# Tree training stores a bin index for every feature of every row, even for sparse vectors.
MAX_BINS_PER_TASK = 20_000_000

# Learners that make hundreds of cheap passes need larger tasks to amortize scheduling overhead.
ROWS_PER_CHEAP_TASK = 50_000

SCORE_STEPS = 2.0**40

Result = TypeVar("Result")


@dataclass(frozen=True)
class TrainingSet:
    """Class-balanced training data, with precomputed statistics that avoid extra scans.

    Attributes:
        cases: unordered rows with ``id``, zero-based ``label``, ``features`` and ``weight``.
        row_count: the number of rows in ``cases``.
        classes: the number of classes, including any absent from the data.
        width: the number of features.
        real_sizes: the row count per class before resampling.
        sizes: the row count per class after resampling.
        weights: the sample weight for each class.
        continuous: the number of leading continuous features; the rest are 0/1 in original rows.
        held_out: non-synthetic validation rows, excluded from training, for early stopping.
        tally: an optional function that computes :attr:`tallied` faster than comparing vectors.
    """

    cases: DataFrame
    row_count: int
    classes: int
    width: int
    real_sizes: ClassSizes
    sizes: ClassSizes
    weights: ClassWeights
    continuous: int
    held_out: DataFrame | None = None
    tally: Callable[[], DataFrame] | None = None
    _results: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        classes: int,
        width: int,
        balancing: BalancingStrategy = UNBALANCED,
        continuous: int | None = None,
    ) -> "TrainingSet":
        """Resample and weight ``df``, which must have ``id``, ``label`` and ``features``."""
        original_sizes = class_sizes(df, "label")
        sizes = get_achievable_class_sizes(
            original_sizes, balancing.sizes(original_sizes)
        )
        if sizes != original_sizes:
            resampled_df = resample(df, original_sizes, sizes, balancing.search)
            df = resampled_df.withColumn("id", resampled_id())
        weights = balancing.weights(sizes)
        weighted_df = df.select(
            "id", "label", "features", per_class("label", weights).alias("weight")
        )
        row_count = sum(sizes.values())
        continuous = width if continuous is None else continuous
        return cls(
            weighted_df,
            row_count,
            classes,
            width,
            original_sizes,
            sizes,
            weights,
            continuous,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the training data."""
        return self.cases.sparkSession

    @property
    def is_sparse(self) -> bool:
        """Whether the ``features`` are sparse vectors."""
        return get_vector_format(self.cases) is SPARSE

    @property
    def total_weight(self) -> float:
        """The sum of all sample weights."""
        return sum(size * self.weights[label] for label, size in self.sizes.items())

    @property
    def shares(self) -> list[float]:
        """The fraction of rows in each class, or a uniform distribution if there are no rows."""
        row_count = sum(self.sizes.values())
        if not row_count:
            return [1 / self.classes] * self.classes
        return [self.sizes.get(label, 0) / row_count for label in range(self.classes)]

    @property
    def concurrent_fits(self) -> int:
        """Fit concurrency: higher for small data to use all cores, lower for large to fit in cache."""
        return self._fits_over(self.row_count)

    @property
    def concurrent_distinct_fits(self) -> int:
        """Fit concurrency when training on :attr:`distinct_rows`, which needs fewer tasks."""
        return self._fits_over(self._distinct_bound)

    def _fits_over(self, row_count: int) -> int:
        capacity = (
            self.spark.sparkContext.defaultParallelism
            * ROWS_PER_CHEAP_TASK
            // max(row_count, 1)
        )
        return min(max(capacity, 2), MAX_CONCURRENT_JOBS)

    @property
    def rows(self) -> DataFrame:
        """All rows, deterministically partitioned for training."""
        return self.rows_in(self.tasks_of(MIN_ROWS_PER_TASK))

    def tasks_of(self, min_rows_per_task: int) -> int:
        """Return the task count, targeting ``min_rows_per_task`` as far as memory allows."""
        min_tasks_for_memory = math.ceil(
            self.row_count * self.width / MAX_BINS_PER_TASK
        )
        return max(task_count(self.row_count, min_rows_per_task), min_tasks_for_memory)

    def rows_in(self, num_tasks: int) -> DataFrame:
        """Return all rows in ``num_tasks`` deterministic partitions."""
        return self.once(
            ("all", num_tasks),
            lambda: _repartition_deterministically(self.cases, num_tasks),
        )

    @property
    def distinct_rows(self) -> DataFrame:
        """Deduplicated rows with summed weights, which leaves a weighted loss unchanged.

        Most features are indicators, so the larger the table, the more this saves on every pass.
        """
        num_tasks = task_count(self._distinct_bound, ROWS_PER_CHEAP_TASK)
        return self.once(
            "distinct",
            lambda: _repartition_deterministically(self._merged(), num_tasks),
        )

    @property
    def tallied(self) -> DataFrame:
        """Training rows with an occurrence count in ``copies``; duplicate vectors may remain."""
        return self.tally() if self.tally else self.cases.withColumn("copies", F.lit(1))

    def _merged(self) -> DataFrame:
        if self.tally:
            weight = F.col("copies") * per_class("label", self.weights)
            return self.tallied.select(
                "label", "features", "id", weight.alias("weight")
            )
        return self.cases.groupBy("label", "features").agg(
            F.min("id").alias("id"), (F.count("*") * F.max("weight")).alias("weight")
        )

    @property
    def _distinct_bound(self) -> int:
        """The deduplicated row count, or the total count if all rows already fit in one task."""
        if self.row_count <= ROWS_PER_CHEAP_TASK:
            return self.row_count
        return self.once("distinct count", lambda: self._merged().count())

    @property
    def validation_rows(self) -> DataFrame:
        """The held-out rows, weighted to match the class balancing of the training data."""

        def build_validation_df() -> DataFrame:
            if self.held_out is None or not (row_count := self.held_out.count()):
                raise ValueError("stopping early needs rows in the split 'validation'")
            weights = {
                label: self.weights[label] * size / self.real_sizes[label]
                for label, size in self.sizes.items()
            }
            weighted_df = self.held_out.withColumn(
                "weight", per_class("label", weights)
            )
            return _repartition_deterministically(
                weighted_df, task_count(row_count, ROWS_PER_CHEAP_TASK)
            )

        return self.once("validation", build_validation_df)

    def once(self, name: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result cached under ``name`` for all fits, calling ``compute`` on first use."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]

    def for_mllib(self, df: DataFrame, width: int | None = None) -> DataFrame:
        """Convert ``df`` for MLlib, with metadata that avoids scans for class and feature counts."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
        feature_metadata = {"ml_attr": {"num_attrs": width or self.width}}
        return df.select(
            F.col("label").cast("double").alias("label", metadata=label_metadata),
            get_vector_format(df)
            .as_mllib_vector(F.col("features"))
            .alias("features", metadata=feature_metadata),
            "weight",
        )


def task_count(row_count: int, min_rows_per_task: int) -> int:
    """Derive the task count from the data alone, so models do not depend on cluster size."""
    num_small_tasks = min(MAX_SMALL_TASKS, math.ceil(row_count / min_rows_per_task))
    return max(1, num_small_tasks, math.ceil(row_count / MAX_ROWS_PER_TASK))


def _repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition, sort and checkpoint ``df``, since MLlib's random sampling depends on row layout.

    Sorting groups rows with similar indicator features. They follow similar paths through a tree,
    which keeps the tree's statistics in the CPU cache.
    """
    pattern = get_vector_format(df).pattern(F.col("features"))
    return checkpoint_dataframe(
        df.repartition(num_partitions, "id").sortWithinPartitions(pattern, "id")
    )


def steady_score(chance: Column) -> Column:
    """Round a boosted model's predicted probability to about twelve decimal places.

    Equivalent leaves can differ by floating-point error, which only some scoring methods preserve.
    Without rounding, that error would break ties between rows and change the model's AUC.
    """
    return F.rint(chance * SCORE_STEPS) / SCORE_STEPS


def with_probabilities(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add ``probabilities``, their argmax as ``prediction``, and P(class 1) as ``score``."""
    probabilities_col = F.col("probabilities")
    predicted_class = (
        F.array_position(probabilities_col, F.array_max(probabilities_col)) - 1
    )
    return df.withColumn("probabilities", probabilities).withColumns(
        {"score": probabilities_col[1], "prediction": predicted_class.cast("int")}
    )


@dataclass(eq=False)
class ConstantModel(Stage):
    """Predicts the same class probabilities for every row."""

    shares: Sequence[float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_probabilities(
            dataset, collection_literal(self.shares, "array<double>")
        )


class Learner(ABC):
    """A classification algorithm and its hyperparameters; learners are immutable dataclasses.

    A trained model adds ``prediction`` and ``score`` columns to rows with ``features``. A higher
    score means class 1 is more likely. If ``reads_only_features`` is set, duplicate rows are
    scored only once during evaluation.
    """

    reads_only_features: ClassVar[bool] = False

    def train(self, training: TrainingSet) -> Stage:
        """Train a model, or return an untrained fallback if fewer than two classes are present."""
        if len(training.sizes) < 2:
            return self._untrained(training)
        return self._train(training)

    def model_bytes(self, training: TrainingSet) -> int:
        """Estimate a fit's memory use outside the executors, if it grows with the row count."""
        return 0

    def concurrent_fits(self, training: TrainingSet) -> int:
        """Return how many fits of this learner to run concurrently to keep the cluster busy."""
        return training.concurrent_fits

    def family(self, training: TrainingSet) -> Hashable:
        """Return a key grouping learners that :meth:`predict_together` can evaluate from one fit."""
        return self

    @staticmethod
    def predict_together(
        learners: Sequence["Learner"], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Return each row's ``split``, ``label`` and ``prediction`` per zero-based ``trial``."""
        return union_by_name(
            learner.train(training).transform(df).withColumn("trial", F.lit(trial))
            for trial, learner in enumerate(learners)
        )

    def shares_passes(self, training: TrainingSet) -> bool:
        """Return whether batching with similar fits in :meth:`train_together` benefits this fit."""
        return False

    @staticmethod
    def train_together(fits: Sequence[tuple["Learner", TrainingSet]]) -> list[Stage]:
        """Train each learner on its own training set, which must have at least two classes."""
        return [learner.train(training) for learner, training in fits]

    def _untrained(self, training: TrainingSet) -> Stage:
        return ConstantModel(training.shares)

    @abstractmethod
    def _train(self, training: TrainingSet) -> Stage:
        """Train a model on data with at least two classes."""
