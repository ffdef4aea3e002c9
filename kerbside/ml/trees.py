"""Random forests and gradient-boosted trees.

MLlib grows trees one level per pass over the data, to a maximum depth of 30, and holds the trained
trees in memory. It has no maximum leaf count or minimum total split gain, so pruning enforces
those. Only the caller's settings limit tree size: a forest that would not fit in memory is kept in
shared storage, and is trained and scored in batches.

On large datasets of dense vectors, trees use the same split criteria but are trained on binned,
deduplicated rows; see :mod:`kerbside.ml.growth`.
"""

import logging
import math
import random
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from statistics import median

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from kerbside.functions.draws import SEED
from kerbside.functions.sparse_vectors import get_vector_format
from kerbside.ml.binned_boosting import (
    BoostingConfig,
    fit_boosted_trees,
    compute_margin_updates,
)
from kerbside.ml.binning import BinnedRows
from kerbside.ml.forest_cuts import scores_under
from kerbside.ml.forest_size import (
    BYTES_PER_LEAF,
    MAX_OVERGROWTH,
    ForestTooLargeError,
    model_memory,
    find_size_level,
)
from kerbside.ml.growth import PartialForest, forest_tops, forest_trees
from kerbside.ml.pruning import TreePruner
from kerbside.ml.splitting import SplitCriterion, Tree
from kerbside.ml.stages import Stage
from kerbside.ml.stumps import StumpParams, fit_boosted_margins
from kerbside.ml.training import (
    MAX_ROWS_PER_TASK,
    SCORE_STEPS,
    Learner,
    Result,
    TrainingSet,
    steady_score,
    with_probabilities,
)
from kerbside.ml.tree_nodes import Tables, joined, leaf_counts, prune_ensemble
from kerbside.ml.tree_table import (
    PART_BYTES,
    BoostedTable,
    TreeTable,
    write_trees,
    serialize_tree,
)
from kerbside.operators.columns import union_by_name
from kerbside.workspace import checkpoint_dataframe, materialize_to_parquet

log = logging.getLogger(__name__)

MAX_DEPTH = 30

# Above this row count, MLlib's full scan for every level of every tree is too expensive.
MAX_UNBINNED_ROWS = 100_000

# Boosting to this depth takes few passes, so single fits scale the MLlib row limit by this factor.
_FEW_LEVELS, _SHALLOW_ALLOWANCE = 5, 10

# MLlib caches a sample count and several copies of a node ID for every row and tree of a fit.
# When rows * trees exceeds this limit, the forest is trained in batches to bound the cache per row.
MAX_ROW_TREES = 64_000_000
TREES_PER_BATCH = 32

# Each tree in a batch shuffles the binned rows once, so larger datasets use smaller batches.
MAX_SHUFFLED_ROWS = 16_000_000
_MIN_TREES_PER_BATCH = 2

# Number of stored forest batches that share the model memory budget.
_BATCHES_IN_MEMORY = 8

# A chunk of a tree table is held in memory while it is collected, sorted and distributed.
_COPIES_OF_PART = 3

_PILOT_TREES = 4

# MLlib fits residuals of 4x the error, so its variance gain is 8x the loss reduction.
_VARIANCE_PER_LOSS = 8


def _resolve_max_depth(max_depth: int | None) -> int:
    return MAX_DEPTH if max_depth is None else min(max_depth, MAX_DEPTH)


def _subset_strategy(features: int | float | str | None, width: int) -> str:
    """Convert a count, fraction, ``sqrt``, ``log2`` or None (all) to an MLlib subset strategy."""
    if features is None or isinstance(features, str):
        return features or "all"
    count = features if isinstance(features, int) else int(features * width)
    return str(max(count, 1)) if count < width else "all"


def _subset_size(features: int | float | str | None, width: int) -> int:
    """Return the number of features MLlib considers per split for the ``features`` setting."""
    strategy = _subset_strategy(features, width).lower()
    sqrt_width = math.sqrt(width)
    named_sizes = {
        "all": width,
        "auto": sqrt_width,
        "sqrt": sqrt_width,
        "log2": math.log2(width),
    }
    if (count := (named_sizes | {"onethird": width / 3}).get(strategy)) is None:
        count = int(strategy) if strategy.isdigit() else float(strategy) * width
    return max(1, math.ceil(count))


def _split_into_batches(trees: Sequence[int], max_size: int) -> list[list[int]]:
    return [
        batch.tolist()
        for batch in np.array_split(trees, math.ceil(len(trees) / max_size))
    ]


def _is_large_and_dense(training: TrainingSet, row_limit_factor: int = 1) -> bool:
    return (
        training.row_count > row_limit_factor * MAX_UNBINNED_ROWS
        and not training.is_sparse
    )


def _bin_synthetic_indicators(training: TrainingSet, df: DataFrame) -> DataFrame:
    """Prepare ``df`` for MLlib, mapping fractional indicator values in synthetic rows to one bin.

    Indicators in real rows are always 0 or 1, so the thresholds that separate the classes lie next
    to those values. Without this step, MLlib would spend 31 thresholds, and most of its time, on
    fractions that never occur at scoring time.
    """

    def bin_indicator(value: Column) -> Column:
        return F.when((value > 0) & (value < 1), 0.5).otherwise(value)

    if training.sizes != training.real_sizes:
        vector = get_vector_format(df).map_indicators(
            F.col("features"), training.continuous, bin_indicator
        )
        df = df.withColumn("features", vector)
    return training.for_mllib(df).withColumnRenamed("features", "_vector")


@dataclass(eq=False)
class TreeModel(Stage):
    """A trained MLlib ensemble."""

    ensemble: Model

    @classmethod
    def of(cls, ensemble: Model) -> "TreeModel":
        """Wrap ``ensemble`` and configure it to output only probabilities."""
        ensemble.setProbabilityCol("_chances")
        return cls(ensemble.setRawPredictionCol("").setPredictionCol(""))

    @staticmethod
    def with_input(df: DataFrame) -> DataFrame:
        """Add the ensemble's input column, containing ``features`` as an MLlib vector."""
        return df.withColumn(
            "_vector", get_vector_format(df).as_mllib_vector(F.col("features"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.ensemble.transform(self.with_input(dataset))
        probabilities = vector_to_array("_chances")
        if isinstance(self.ensemble, GBTClassificationModel):
            probabilities = F.transform(probabilities, steady_score)
        return with_probabilities(scored_df, probabilities).drop("_vector", "_chances")


@dataclass(eq=False)
class StoredForest(Stage):
    """A forest stored as ``batches`` of ``Tables``, with at most ``at_once`` loaded at a time.

    Scoring streaming DataFrames is not supported.
    """

    batches: Sequence[Tables]
    classes: int
    importances: Sequence[float]
    at_once: int

    def __post_init__(self):
        super().__post_init__()
        self.batches = [Tables(*batch) for batch in self.batches]

    def averaged(
        self,
        score: Callable[[TreeModel, DataFrame], DataFrame],
        df: DataFrame,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``df`` with the probabilities from ``score`` averaged over all trees.

        ``score`` applies one batch. It must preserve ``_row`` and return, for each input row, one
        row per value of ``by``.
        """
        indexed_df = checkpoint_dataframe(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        vote_cols = [f"_votes_{i}" for i in range(self.classes)]
        num_trees = self.size

        def compute_votes(batch: Tables) -> DataFrame:
            scored_df = score(
                TreeModel.of(batch.load(RandomForestClassificationModel)), indexed_df
            )
            votes = {
                name: F.col("probabilities")[i] * batch.size
                for i, name in enumerate(vote_cols)
            }
            # Scale to integers so the sum does not depend on aggregation order.
            scaled_votes = [
                F.rint(votes[name] * SCORE_STEPS).cast("bigint").alias(name)
                for name in vote_cols
            ]
            return materialize_to_parquet(scored_df.select("_row", *by, *scaled_votes))

        means_df = (
            union_by_name(
                run_concurrently(
                    df.sparkSession, compute_votes, self.batches, self.at_once
                )
            )
            .groupBy("_row", *by)
            .agg(
                F.array(
                    *[F.sum(name) / (num_trees * SCORE_STEPS) for name in vote_cols]
                ).alias("_mean")
            )
        )
        scored_df = with_probabilities(
            indexed_df.join(means_df, "_row"), F.col("_mean")
        )
        return scored_df.drop("_row", "_mean")

    @property
    def size(self) -> int:
        """The number of trees."""
        return sum(batch.size for batch in self.batches)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.averaged(TreeModel.transform, dataset)


def rank_feature_importances(
    model: Stage, names: Sequence[str]
) -> list[tuple[str, float, int]]:
    """Return each feature's name, importance (fraction of total split gain) and 1-based rank."""
    if isinstance(model, TreeModel):
        importances = model.ensemble.featureImportances.toArray()
    elif isinstance(model, (StoredForest, TreeTable)):
        importances = model.importances
    else:
        importances = [0.0] * len(names)
    ranked = sorted(
        zip(names, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    return [
        (name, float(importance), rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest for binary or multiclass classification.

    Attributes:
        trees: the number of trees.
        max_depth: the maximum depth, or None for the deepest supported.
        max_leaves: the maximum leaves per tree, or None. The minimum leaf weight is chosen so that
            trees just exceed this limit, and each tree is then pruned to its best splits.
        min_split: the minimum rows required to split a node; each child needs half as many.
        max_features: features considered per split: a count, fraction, ``sqrt``, ``log2``, or all.
        bootstrap: whether each tree is trained on its own bootstrap sample.
        pass_memory_mb: the per-task memory for the statistics of the nodes split in one pass.
        max_model_mb: the memory limit for the whole forest. If pilot trees show that it needs more,
            ``ForestTooLargeError`` is raised before training. With None, a forest that needs more
            than half of the heap becomes a ``StoredForest``, so only a single tree has to fit, and
            a forest trained on a large dataset becomes a ``TreeTable``.
    """

    reads_only_features = True

    trees: int = 100
    max_depth: int | None = 10
    max_leaves: int | None = None
    min_split: int = 2
    max_features: int | float | str | None = "sqrt"
    bootstrap: bool = True
    pass_memory_mb: int = 512
    max_model_mb: float | None = None
    seed: int = SEED

    def __post_init__(self):
        too_few_leaves = self.max_leaves is not None and self.max_leaves < 2
        if self.trees < 1 or _resolve_max_depth(self.max_depth) < 1 or too_few_leaves:
            raise ValueError(
                "a forest needs trees with a depth of 1 or more and 2 leaves or more"
            )

    @property
    def _leaf_rows(self) -> int:
        return math.ceil(self.min_split / 2)

    def _most_leaves(self, training: TrainingSet) -> float:
        """Return an upper bound on leaves per tree, given the depth limit and row count."""
        return min(
            2 ** _resolve_max_depth(self.max_depth),
            max(1, training.row_count / self._leaf_rows),
        )

    def _top_rung(self, training: TrainingSet) -> int:
        """Return the first size level at which any leaf meets the minimum weight fraction."""
        min_leaf_weight = self._leaf_rows * min(training.weights.values())
        return max(2, math.ceil(math.log2(training.total_weight / min_leaf_weight)))

    def _grow(
        self,
        training: TrainingSet,
        min_leaf_fraction: float,
        num_tasks: int | None = None,
    ) -> Model:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=_resolve_max_depth(self.max_depth),
            minInstancesPerNode=self._leaf_rows,
            minWeightFractionPerNode=min_leaf_fraction,
            featureSubsetStrategy=_subset_strategy(self.max_features, training.width),
            bootstrap=self.bootstrap,
            featuresCol="_vector",
            weightCol="weight",
            cacheNodeIds=True,
            checkpointInterval=10,
            maxMemoryInMB=self.pass_memory_mb,
            seed=self.seed,
        ).fit(
            _bin_synthetic_indicators(
                training, training.rows_in(num_tasks) if num_tasks else training.rows
            )
        )

    def _in_batches(
        self,
        training: TrainingSet,
        keep: Callable[[Model], Result],
        max_batch_size: int = TREES_PER_BATCH,
        max_concurrency: int = MAX_CONCURRENT_JOBS,
    ) -> list[Result]:
        """Train all trees in separately seeded batches and return the result of ``keep`` for each.

        Every task sends statistics for every node, so each batch uses a few large tasks, and
        batches run concurrently to saturate the cluster.
        """
        num_batches = math.ceil(self.trees / max_batch_size)
        rng = random.Random(self.seed)
        batches = [
            replace(
                self, trees=(self.trees + i) // num_batches, seed=rng.getrandbits(31)
            )
            for i in range(num_batches)
        ]
        min_leaf_fraction = self._leaf_share(training)
        num_tasks = training.tasks_of(MAX_ROWS_PER_TASK)

        def train_batch(batch: Forest) -> Result:
            return keep(batch._grow(training, min_leaf_fraction, num_tasks))

        concurrency = (
            math.ceil(training.spark.sparkContext.defaultParallelism / num_tasks) + 1
        )
        return run_concurrently(
            training.spark, train_batch, batches, min(concurrency, max_concurrency)
        )

    def _is_binned(self, training: TrainingSet) -> bool:
        return _is_large_and_dense(training) and not self.max_model_mb

    def _rule(self, training: TrainingSet, min_leaf_fraction: float) -> SplitCriterion:
        return SplitCriterion(
            BinnedRows.of(training, self.seed).bins,
            _resolve_max_depth(self.max_depth),
            _subset_size(self.max_features, training.width),
            min_leaf_weight=min_leaf_fraction * training.total_weight,
            min_leaf_rows=self._leaf_rows,
            class_weights=tuple(
                training.weights.get(label, 0.0) for label in range(training.classes)
            ),
        )

    def _train_binned(self, training: TrainingSet) -> TreeTable:
        """Train all trees on binned rows, in groups that share passes over the data.

        Each group shuffles in batches, which bounds the shuffle volume per row at any time.
        """
        spark = training.spark
        binned_rows = BinnedRows.of(training, self.seed)
        criterion = self._rule(training, self._leaf_share(training))
        batch_size = max(_MIN_TREES_PER_BATCH, MAX_SHUFFLED_ROWS // binned_rows.count)

        def finish_batch(
            partial_forest: PartialForest, batch: Sequence[int]
        ) -> DataFrame:
            with forest_trees(partial_forest, batch) as trees_rdd:
                return write_trees(spark, trees_rdd, criterion, self.max_leaves)

        def train_group(group: Sequence[int]) -> DataFrame:
            with forest_tops(
                binned_rows, group, criterion, self.bootstrap, self.seed
            ) as partial_forest:
                return union_by_name(
                    [
                        finish_batch(partial_forest, batch)
                        for batch in _split_into_batches(group, batch_size)
                    ]
                )

        groups = _split_into_batches(range(self.trees), TREES_PER_BATCH)
        concurrency = (
            math.ceil(spark.sparkContext.defaultParallelism / binned_rows.tasks) + 1
        )
        tree_dfs = run_concurrently(
            spark, train_group, groups, min(concurrency, MAX_CONCURRENT_JOBS)
        )
        return TreeTable(union_by_name(tree_dfs), binned_rows.bins.cuts)

    def _leaf_counts(
        self, training: TrainingSet, min_leaf_fraction: float, is_binned: bool
    ) -> list[int]:
        if not is_binned:
            return leaf_counts(self._grow(training, min_leaf_fraction))
        binned_rows = BinnedRows.of(training, self.seed)
        criterion = self._rule(training, min_leaf_fraction)
        with (
            forest_tops(
                binned_rows, range(self.trees), criterion, self.bootstrap, self.seed
            ) as partial_forest,
            forest_trees(partial_forest, range(self.trees)) as trees_rdd,
        ):
            return (
                trees_rdd.values().map(lambda tree: (len(tree.test) + 1) // 2).collect()
            )

    def _pilot_leaves(self, training: TrainingSet, size_level: int) -> float:
        """Return the median pilot leaf count at ``size_level``, cached per pilot configuration."""
        min_leaf_fraction = 2.0**-size_level
        min_rows_applies = (
            self._leaf_rows * max(training.weights.values())
            > min_leaf_fraction * training.total_weight
        )
        pilot = replace(
            self,
            trees=_PILOT_TREES,
            max_depth=_resolve_max_depth(self.max_depth),
            max_leaves=None,
            min_split=self.min_split if min_rows_applies else 2,
            max_features=_subset_strategy(self.max_features, training.width),
            max_model_mb=None,
        )
        is_binned = self._is_binned(training)
        count_leaves = partial(
            pilot._leaf_counts, training, min_leaf_fraction, is_binned
        )
        return median(training.once((pilot, size_level, is_binned), count_leaves))

    def _rung_for(self, training: TrainingSet, target_leaves: int) -> int:
        estimate_leaves = partial(self._pilot_leaves, training)
        return find_size_level(
            max(target_leaves, 4), self._top_rung(training), estimate_leaves
        )

    def _allowed_bytes(self, training: TrainingSet) -> float:
        return (
            self.max_model_mb * 2**20
            if self.max_model_mb
            else model_memory(training.spark)
        )

    def _held(self, training: TrainingSet) -> tuple[int, float, int]:
        """Return the in-memory tree count, estimated leaves per tree and leaf budget per tree."""
        leaf_budget = int(self._allowed_bytes(training) / (self.trees * BYTES_PER_LEAF))
        num_leaves = self._most_leaves(training)
        if num_leaves * MAX_CONCURRENT_JOBS > leaf_budget:
            size_level = self._rung_for(
                training, min(leaf_budget + 1, self.max_leaves or math.inf)
            )
            num_leaves = self._pilot_leaves(training, size_level)
        if num_leaves > leaf_budget and self.trees > 1 and not self.max_model_mb:
            return replace(self, trees=self.trees // 2)._held(training)
        return self.trees, num_leaves, leaf_budget

    def model_bytes(self, training: TrainingSet) -> int:
        """Estimate model memory from the upper bound if it is small, otherwise from pilot trees."""
        if self._is_binned(training):
            return _COPIES_OF_PART * PART_BYTES
        max_bytes, (num_trees, num_leaves, leaf_budget) = self._allowed_bytes(
            training
        ), self._held(training)
        if num_leaves > leaf_budget:
            raise ForestTooLargeError(
                f"{num_trees} trees would grow {num_leaves:.0f} leaves or more each, but "
                f"{max_bytes / 2**20:.0f} MB hold only {leaf_budget}; give max_leaves a value of "
                f"{leaf_budget // MAX_OVERGROWTH} or less, or use fewer trees or more memory"
            )
        return math.ceil(num_trees * num_leaves * BYTES_PER_LEAF)

    def _leaf_share(self, training: TrainingSet) -> float:
        """Return the minimum leaf weight fraction; 0 if trees cannot far exceed ``max_leaves``."""
        if self._most_leaves(training) <= MAX_OVERGROWTH * (
            self.max_leaves or math.inf
        ):
            return 0.0
        size_level = self._rung_for(training, self.max_leaves)
        return 2.0**-size_level if size_level < self._top_rung(training) else 0.0

    def _cut_back(
        self, training: TrainingSet, forest: Model, extra_pruner: TreePruner | None
    ) -> Model:
        may_exceed_limit = (
            self._most_leaves(training) > (self.max_leaves or math.inf) / MAX_OVERGROWTH
        )
        if may_exceed_limit and max(leaf_counts(forest)) > self.max_leaves:
            forest = prune_ensemble(training.spark, forest, TreePruner(self.max_leaves))
        return (
            prune_ensemble(training.spark, forest, extra_pruner)
            if extra_pruner
            else forest
        )

    def _stored(
        self,
        training: TrainingSet,
        trees_in_memory: int,
        extra_pruner: TreePruner | None,
    ) -> StoredForest:
        """Train and store the forest, holding at most ``trees_in_memory`` trees at a time."""

        def prune_and_store(ensemble: Model) -> tuple[Tables, np.ndarray]:
            batch = self._cut_back(training, ensemble, extra_pruner)
            num_split_trees = sum(num_leaves > 1 for num_leaves in leaf_counts(batch))
            gains = num_split_trees * batch.featureImportances.toArray()
            return Tables.of(training.spark, batch), gains

        concurrency = min(trees_in_memory, _BATCHES_IN_MEMORY)
        max_batch_size = min(trees_in_memory // concurrency, TREES_PER_BATCH)
        batches, gains = zip(
            *self._in_batches(training, prune_and_store, max_batch_size, concurrency),
            strict=True,
        )
        importances = sum(gains) / (np.sum(gains) or 1)
        return StoredForest(
            batches, training.classes, importances.tolist(), concurrency
        )

    def _train(
        self, training: TrainingSet, extra_pruner: TreePruner | None = None
    ) -> Stage:
        if self._is_binned(training):
            return self._train_binned(training)
        estimated_bytes = self.model_bytes(training)
        log.debug("%s may take %d MB", self, estimated_bytes >> 20)
        if (trees_in_memory := self._held(training)[0]) < self.trees:
            return self._stored(training, trees_in_memory, extra_pruner)
        if (
            self.trees > TREES_PER_BATCH
            and training.row_count * self.trees > MAX_ROW_TREES
        ):
            batches = self._in_batches(training, partial(Tables.of, training.spark))
            forest = joined(batches).load(RandomForestClassificationModel)
        else:
            forest = self._grow(training, self._leaf_share(training))
        return TreeModel.of(self._cut_back(training, forest, extra_pruner))


@dataclass(frozen=True)
class _MLlibForest(Forest):
    """A forest that is always trained by MLlib, because pruning it reads MLlib's nodes."""

    def _is_binned(self, training: TrainingSet) -> bool:
        return False


@dataclass(frozen=True)
class PrunedForest(Forest):
    """A forest that is fully grown, then pruned to its depth, leaf count and split size limits.

    ``min_split`` is enforced exactly: a node with that many rows may split them in any proportion.
    Forests that differ only in these three limits are pruned from the same trees, so a search
    trains those once per fold and evaluates all pruned variants in one pass over the rows.

    Attributes:
        grown_leaves: the maximum leaves per tree before pruning, or None. On a large dataset, this
            keeps the unpruned forest within memory.
    """

    grown_leaves: int | None = None

    @property
    def whole(self) -> Forest:
        """The learner for the unpruned forest."""
        params = {field.name: getattr(self, field.name) for field in fields(Forest)}
        limits = {"max_depth": None, "max_leaves": self.grown_leaves, "min_split": 2}
        return _MLlibForest(**params | limits)

    @property
    def pruning(self) -> TreePruner:
        """The pruner applied to the fully grown forest."""
        return TreePruner(self.max_leaves, self.max_depth, self.min_split)

    def model_bytes(self, training: TrainingSet) -> int:
        try:
            return self.whole.model_bytes(training)
        except ForestTooLargeError as error:
            raise ForestTooLargeError(
                str(error).replace("max_leaves", "grown_leaves")
            ) from None

    def family(self, training: TrainingSet) -> Hashable:
        return replace(
            self.whole, max_features=_subset_strategy(self.max_features, training.width)
        )

    @staticmethod
    def predict_together(
        learners: Sequence["PrunedForest"], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        model = learners[0].whole.train(training)
        pruners = [learner.pruning for learner in learners]

        def score(
            trees: TreeModel, input_df: DataFrame, keep: Sequence[str] = ("_row",)
        ) -> DataFrame:
            return scores_under(
                trees.ensemble, pruners, trees.with_input(input_df), keep
            )

        if isinstance(model, StoredForest):
            return model.averaged(score, df, ["trial"])
        return score(model, df, ["split", "label"])

    def _train(self, training: TrainingSet) -> Stage:
        log.debug("%s may take %d MB", self, self.model_bytes(training) >> 20)
        return self.whole._train(training, self.pruning)


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees for binary classification.

    Attributes:
        trees: the number of trees.
        learning_rate: the weight of each tree after the first, in (0, 1].
        max_depth: the maximum depth, or None for the deepest supported.
        min_leaf_weight: the minimum total row weight of a leaf.
        min_gain: the minimum total loss reduction for a split. MLlib's effective threshold is lower
            for smaller nodes, so weaker splits are pruned after training. The first tree, which
            MLlib fits directly to the labels, requires four times this gain.
        feature_share: the fraction of features considered per split.
        row_share: the fraction of rows sampled for each tree.
        stop_tolerance: the early stopping tolerance, or None. Boosting stops at the first round
            that reduces the validation loss by less than this fraction, and keeps earlier rounds.
    """

    reads_only_features = True

    trees: int = 100
    learning_rate: float = 0.3
    max_depth: int | None = 5
    min_leaf_weight: float = 1.0
    min_gain: float = 0.0
    feature_share: float = 1.0
    row_share: float = 1.0
    stop_tolerance: float | None = None
    seed: int = SEED

    def __post_init__(self):
        if self.trees < 1 or _resolve_max_depth(self.max_depth) < 1:
            raise ValueError("boosting needs trees with a depth of 1 or more")
        if not all(
            0 < x <= 1 for x in (self.learning_rate, self.feature_share, self.row_share)
        ):
            raise ValueError(
                "the learning rate and both shares must be above 0 and at most 1"
            )

    def _can_merge(self, training: TrainingSet) -> bool:
        # For sparse vectors, only the full dataset's partitioning bounds the bins held per task.
        return self.row_share == 1 and not training.is_sparse

    def _is_binned(self, training: TrainingSet) -> bool:
        row_limit_factor = (
            _SHALLOW_ALLOWANCE
            if _resolve_max_depth(self.max_depth) <= _FEW_LEVELS
            else 1
        )
        return self.shares_passes(training) and _is_large_and_dense(
            training, row_limit_factor
        )

    def concurrent_fits(self, training: TrainingSet) -> int:
        if self._is_binned(training):
            # A fit is idle between its many short stages for about as long as it runs them.
            num_slots = training.spark.sparkContext.defaultParallelism
            concurrency = (
                2 * math.ceil(num_slots / BinnedRows.of(training, self.seed).tasks) + 1
            )
            return min(concurrency, MAX_CONCURRENT_JOBS)
        can_deduplicate = self._can_merge(training)
        return (
            training.concurrent_distinct_fits
            if can_deduplicate
            else training.concurrent_fits
        )

    def family(self, training: TrainingSet) -> Hashable:
        """Return the grouping key. Stumps without subsampling or synthetic rows share passes."""
        is_unsampled_stump = self.max_depth == self.feature_share == self.row_share == 1
        is_dense_and_real = (
            not training.is_sparse and training.sizes == training.real_sizes
        )
        if is_unsampled_stump and is_dense_and_real and self.stop_tolerance is None:
            return BoostedTrees(self.trees, max_depth=1, seed=self.seed)
        return self

    @staticmethod
    def predict_together(
        learners: Sequence["BoostedTrees"], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        stump_params = [
            StumpParams(
                learner.learning_rate,
                learner.min_leaf_weight,
                _VARIANCE_PER_LOSS * learner.min_gain,
            )
            for learner in learners
        ]
        first = learners[0]
        margins = fit_boosted_margins(
            training.distinct_rows, stump_params, first.trees, first.seed
        )
        trials_df = df.select("*", F.posexplode(margins).alias("trial", "_margin"))
        probability = steady_score((1 + F.tanh("_margin")) / 2)
        return with_probabilities(
            trials_df, F.array(1 - probability, probability)
        ).drop("_margin")

    def shares_passes(self, training: TrainingSet) -> bool:
        is_supported = self.stop_tolerance is None and training.classes == 2
        return is_supported and _is_large_and_dense(training)

    def _boosting(self, training: TrainingSet) -> BoostingConfig:
        criterion = SplitCriterion(
            BinnedRows.of(training, self.seed).bins,
            _resolve_max_depth(self.max_depth),
            _subset_size(float(self.feature_share), training.width),
            self.min_leaf_weight,
            min_gain=_VARIANCE_PER_LOSS * self.min_gain / training.total_weight,
            least_weight=min(training.weights.values()),
        )
        return BoostingConfig(
            training,
            criterion,
            self.trees,
            self.learning_rate,
            self.row_share,
            self.seed,
        )

    @staticmethod
    def train_together(
        fits: Sequence[tuple["BoostedTrees", TrainingSet]],
    ) -> list[Stage]:
        spark = fits[0][1].spark
        configs = run_concurrently(
            spark, lambda fit: BoostedTrees._boosting(*fit), fits
        )

        def build_tree_row(fit_idx: int, tree_idx: int, tree: Tree) -> tuple:
            min_gain = _VARIANCE_PER_LOSS * fits[fit_idx][0].min_gain
            config = configs[fit_idx]
            pruned_tree = tree.keeping(
                (tree.gain >= min_gain) | (config.rule.max_depth == 1)
            )
            margin_updates = compute_margin_updates(
                pruned_tree, config.weight(tree_idx)
            )
            return fit_idx, *serialize_tree(
                tree_idx, pruned_tree, margin_updates, config.rule.bins
            )

        rounds = enumerate(fit_boosted_trees(configs))
        rows = (
            build_tree_row(fit_idx, tree_idx, tree)
            for tree_idx, trees in rounds
            for fit_idx, tree in trees.items()
        )
        return BoostedTable.of(spark, rows, [config.rule.bins for config in configs])

    def _train(self, training: TrainingSet) -> Stage:
        if self._is_binned(training):
            return self.train_together([(self, training)])[0]
        min_leaf_fraction = self.min_leaf_weight / training.total_weight
        can_split = min_leaf_fraction < 0.5
        estimator = GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=_resolve_max_depth(self.max_depth) if can_split else 0,
            minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
            minInfoGain=_VARIANCE_PER_LOSS * self.min_gain / training.total_weight,
            featureSubsetStrategy=_subset_strategy(
                float(self.feature_share), training.width
            ),
            subsamplingRate=self.row_share,
            featuresCol="_vector",
            weightCol="weight",
            seed=self.seed,
        )
        can_deduplicate = self._can_merge(training)
        df = _bin_synthetic_indicators(
            training, training.distinct_rows if can_deduplicate else training.rows
        )
        if self.stop_tolerance is not None:
            estimator.setParams(
                validationIndicatorCol="is_held", validationTol=self.stop_tolerance
            )
            validation_df = _bin_synthetic_indicators(
                training, training.validation_rows
            ).withColumn("is_held", F.lit(True))
            df = df.withColumn("is_held", F.lit(False)).union(validation_df)
        ensemble = estimator.fit(df)
        if self.min_gain > 0 and estimator.getMaxDepth() > 1:
            pruner = TreePruner(
                min_total_gain=_VARIANCE_PER_LOSS * self.min_gain, is_regression=True
            )
            ensemble = prune_ensemble(training.spark, ensemble, pruner)
        return TreeModel.of(ensemble)
