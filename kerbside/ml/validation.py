"""Holdout validation and cross-validation.

Preprocessing and class balancing are fitted within each fold, on its training rows only. They do
not depend on a learner's hyperparameters, so each fold is prepared once and reused for all trials.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from kerbside.ml.balancing import BalancingStrategy
from kerbside.ml.classifier import ClassificationProblem, to_feature_points, point_id
from kerbside.ml.fit_log import ConfusionCounts, FitResult, FitLog
from kerbside.ml.forest_size import model_memory
from kerbside.ml.packing import FeaturePacker, Tally
from kerbside.ml.preprocessing import PreprocessorModel
from kerbside.ml.stages import Stage
from kerbside.ml.training import ROWS_PER_CHEAP_TASK, Learner, TrainingSet
from kerbside.ml.tree_table import TreeTable
from kerbside.operators.metrics import binary_metrics, confusion_counts, macro_averages
from kerbside.operators.profiling import level_counts
from kerbside.operators.sampling import with_stratified_folds
from kerbside.sources.tables import create_summary_table
from kerbside.workspace import materialize_to_parquet

TRAIN_TEST_SPLITS = ("train", "test")

# If training already deduplicated the points, deduplicating by bin pays off from this many trees.
MANY_TREES = 200

# Fits that share data passes are cached together, up to roughly this many rows per core.
MAX_SHARED_ROWS_PER_SLOT = 3_200_000

_COUNTS_SCHEMA = (
    "fold int, trial int, split string, label int, prediction int, cases bigint"
)

# A fold index and the learners evaluated on that fold from a single fit.
Task = tuple[int, list[Learner]]


class Metric(NamedTuple):
    """A ``column`` that ``measure`` computes from confusion counts; higher is better.

    A hyperparameter search optimizes that column and also reports the ``companions`` columns.
    """

    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    column: str
    companions: tuple[str, ...] = ()


HARD_AUC = Metric(binary_metrics, "hard_auc", ("f1",))
PRECISION = Metric(binary_metrics, "precision", ("recall", "f1"))
MACRO_F1 = Metric(macro_averages, "macro_f1", ("accuracy",))


@dataclass(frozen=True)
class Fold:
    """One assignment of rows to splits, prepared for training and scoring.

    ``points`` holds the real rows of every ``split``, with their key, ``label`` and ``features``;
    ``training`` holds the balanced ``train`` split, and ``tally`` holds the deduplicated points.
    """

    preprocessor: PreprocessorModel
    points: DataFrame
    training: TrainingSet
    balancing: BalancingStrategy
    tally: Tally

    @classmethod
    def of(
        cls,
        problem: ClassificationProblem,
        df: DataFrame,
        balancing: BalancingStrategy,
        counts: DataFrame | None = None,
        values: DataFrame | None = None,
    ) -> "Fold":
        """Build a fold from a labelled DataFrame with a ``split`` column.

        ``counts`` and ``values`` are optional training row aggregates, passed to ``Preprocessor``.
        """
        is_training = F.col("split") == "train"
        estimator = replace(problem.preprocessor(), counts=counts, values=values)
        preprocessor = estimator.fit(df.filter(is_training))
        packer = FeaturePacker(preprocessor)
        passthrough_cols = [*problem.key, "split", F.col(problem.label).alias("label")]
        packed_df = materialize_to_parquet(
            packer.packed(
                to_feature_points(df, preprocessor, problem.key), passthrough_cols
            )
        )
        indexed_df = packed_df.withColumn("id", point_id(problem.key))
        points_df = packer.unpacked(indexed_df).select(
            *problem.key, "split", "id", "label", "features"
        )
        tally = Tally(packer, indexed_df)
        return cls._balanced(preprocessor, points_df, tally, problem.classes, balancing)

    @classmethod
    def _balanced(
        cls,
        preprocessor: PreprocessorModel,
        points_df: DataFrame,
        tally: Tally,
        classes: int,
        balancing: BalancingStrategy,
    ) -> "Fold":
        train_df = points_df.filter(F.col("split") == "train")
        num_features = preprocessor.width
        training = TrainingSet.of(
            train_df, classes, num_features, balancing, preprocessor.continuous
        )
        if (
            training.sizes == training.real_sizes
            and training.row_count > ROWS_PER_CHEAP_TASK
        ):
            training = replace(training, tally=partial(tally.of, "train"))
        validation_df = points_df.filter(F.col("split") == "validation")
        return cls(
            preprocessor,
            points_df,
            replace(training, held_out=validation_df),
            balancing,
            tally,
        )

    @property
    def feature_names(self) -> Sequence[str]:
        """The name of each element of ``features``."""
        return self.preprocessor.feature_names(self.spark)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``points`` belongs to."""
        return self.points.sparkSession

    @property
    def fingerprint(self) -> str:
        """A hash of the points, their split assignments and the class balancing."""
        training = self.training

        def compute_digest() -> str:
            row_hash = F.xxhash64("split", "id", "label", "features").cast(
                "decimal(28, 0)"
            )
            (checksum,) = self.points.agg(F.sum(row_hash)).first()
            hash_inputs = (
                checksum,
                training.sizes,
                training.weights,
                self.balancing.search,
            )
            return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]

        return training.once("fingerprint", compute_digest)

    def rebalanced(self, balancing: BalancingStrategy) -> "Fold":
        """Return this fold with a different balancing strategy, reusing its preprocessing."""
        classes = self.training.classes
        return self._balanced(
            self.preprocessor, self.points, self.tally, classes, balancing
        )

    def split(self, *names: str) -> DataFrame:
        """Return the points in the named splits."""
        return self.points.filter(F.col("split").isin(*names))

    def told_apart(self, model: TreeTable, splits: Sequence[str]) -> DataFrame:
        """Return the points deduplicated by the bins of ``model``, cached by bin thresholds."""
        cache_key = ("told apart", *map(tuple, model.cuts))
        return self.training.once(cache_key, partial(self.tally.binned, model.cuts)).of(
            *splits
        )

    def counts(self, model: Stage, splits: Sequence[str]) -> DataFrame:
        """Return the confusion counts of ``model`` per split."""
        return confusion_counts(model.transform(self.split(*splits)), ["split"])


def prepare_folds(
    problem: ClassificationProblem,
    df: DataFrame,
    balancing: BalancingStrategy,
    folds: int,
) -> list[Fold]:
    """Build one :class:`Fold` per ``fold`` value in ``df``, using those rows as its test split.

    Level and value counts are computed once, and each fold is fitted on the other folds' counts.
    """
    preprocessor = problem.preprocessor()
    features = problem.features
    counted_cols = preprocessor.counted
    needs_medians = features.impute and features.quantities
    level_counts_df = (
        materialize_to_parquet(level_counts(df, counted_cols, ["fold"]))
        if counted_cols
        else None
    )
    value_counts_df = (
        materialize_to_parquet(preprocessor.value_counts(df, ["fold"]))
        if needs_medians
        else None
    )

    def sum_training_counts(is_training: Column) -> DataFrame:
        train_counts_df = level_counts_df.filter(is_training)
        return train_counts_df.groupBy("feature", "level").agg(
            F.sum("cases").alias("cases")
        )

    def prepare_fold(fold_idx: int) -> Fold:
        is_training = ~F.col("fold").eqNullSafe(fold_idx)
        split = F.when(is_training, "train").otherwise("test")
        counts = sum_training_counts(is_training) if counted_cols else None
        values = value_counts_df.filter(is_training) if needs_medians else None
        return Fold.of(
            problem, df.withColumn("split", split), balancing, counts, values
        )

    return run_concurrently(df.sparkSession, prepare_fold, range(folds))


@dataclass(frozen=True)
class Study:
    """Stratified training ``folds`` for tuning, and a ``holdout`` for final evaluation."""

    folds: Sequence[Fold]
    holdout: Fold

    @classmethod
    def of(
        cls,
        problem: ClassificationProblem,
        df: DataFrame,
        balancing: BalancingStrategy,
        folds: int,
    ) -> "Study":
        """Build a study from a labelled DataFrame with a ``split`` column."""

        def build_tuning_folds() -> list[Fold]:
            train_df = df.filter(F.col("split") == "train").select(
                *problem.key, problem.label, *problem.features.inputs
            )
            stratified_df = materialize_to_parquet(
                with_stratified_folds(train_df, problem.label, problem.key, folds)
            )
            return prepare_folds(problem, stratified_df, balancing, folds)

        steps = [build_tuning_folds, lambda: Fold.of(problem, df, balancing)]
        return cls(*run_concurrently(df.sparkSession, lambda step: step(), steps))

    def rebalanced(self, balancing: BalancingStrategy) -> "Study":
        """Return this study with a different balancing strategy, reusing its preprocessing."""
        *folds, holdout = run_concurrently(
            self.holdout.spark,
            lambda fold: fold.rebalanced(balancing),
            [*self.folds, self.holdout],
        )
        return Study(folds, holdout)


def _evaluate_distinct_points(
    fold: Fold, model: Stage, splits: Sequence[str]
) -> ConfusionCounts:
    """Return confusion counts, scoring duplicates once. ``model`` must read only the features."""
    use_bins = isinstance(model, TreeTable)
    if use_bins and fold.training.tally:
        use_bins = model.trees.count() >= MANY_TREES
    distinct_df = fold.told_apart(model, splits) if use_bins else fold.tally.of(*splits)
    counts_df = confusion_counts(model.transform(distinct_df), ["split"], "copies")
    return list(map(tuple, counts_df.collect()))


def _evaluate_learner_group(
    fold: Fold, learners: Sequence[Learner], splits: Sequence[str]
) -> list[ConfusionCounts]:
    """Return the confusion counts for each learner in a group that shares one fit."""
    if len(learners) == 1 and learners[0].reads_only_features:
        return [
            _evaluate_distinct_points(fold, learners[0].train(fold.training), splits)
        ]
    learner_cls = type(learners[0]) if len(learners) > 1 else Learner
    predictions_df = learner_cls.predict_together(
        learners, fold.training, fold.split(*splits)
    )
    counts = [[] for _ in learners]
    for trial, *cell in confusion_counts(predictions_df, ["trial", "split"]).collect():
        counts[trial].append(tuple(cell))
    return counts


def _group_learners_by_fit(
    fold: Fold, learners: Sequence[Learner]
) -> list[list[Learner]]:
    """Group learners that share a fit. With single-class data, there is no fit to share."""
    training = fold.training
    groups = defaultdict(list)
    for learner in learners:
        groups[learner.family(training) if len(training.sizes) > 1 else learner].append(
            learner
        )
    return list(groups.values())


def _max_concurrent_fits(fold: Fold, learners: Sequence[Learner]) -> int:
    """Return the concurrency that the cluster and model memory allow. Oversized models raise."""
    training = fold.training
    if len(training.sizes) < 2:
        return training.concurrent_fits
    model_sizes = run_concurrently(
        fold.spark, lambda learner: learner.model_bytes(training), learners
    )
    max_models = model_memory(fold.spark) // max([1, *model_sizes])
    return max(
        1,
        min([max_models, *(learner.concurrent_fits(training) for learner in learners)]),
    )


def _shares_passes(fold: Fold, learners: Sequence[Learner]) -> bool:
    learner, training = learners[0], fold.training
    is_eligible = (
        len(learners) == 1 and learner.reads_only_features and len(training.sizes) > 1
    )
    return is_eligible and learner.shares_passes(training)


def _batch_shared_pass_tasks(
    folds: Sequence[Fold], tasks: Sequence[Task]
) -> list[list[Task]]:
    """Group tasks that can share data passes by learner type, in batches that fit in the cache."""
    tasks_by_type = defaultdict(list)
    for fold_idx, learners in tasks:
        if _shares_passes(folds[fold_idx], learners):
            tasks_by_type[type(learners[0])].append((fold_idx, learners))
    row_budget = (
        folds[0].spark.sparkContext.defaultParallelism * MAX_SHARED_ROWS_PER_SLOT
    )
    batch_size = min(
        max(row_budget // max(folds[0].training.row_count, 1), 2), MAX_CONCURRENT_JOBS
    )
    return [
        group[i : i + batch_size]
        for group in tasks_by_type.values()
        for i in range(0, len(group), batch_size)
    ]


def fit_all_folds(
    folds: Sequence[Fold],
    learners: Sequence[Learner],
    splits: Sequence[str] = TRAIN_TEST_SPLITS,
    log: FitLog | None = None,
) -> list[list[FitResult]]:
    """Fit every learner on every fold and return the results, indexed by learner and then fold.

    Fits already in ``log`` are skipped, and new ones are recorded there as they finish.
    """
    spark = folds[0].spark
    fold_indices = range(len(folds))
    fold_ids = (
        run_concurrently(spark, lambda fold: fold.fingerprint, folds)
        if log
        else fold_indices
    )
    log = log or FitLog()

    def make_key(learner: Learner, fold_idx: int) -> str:
        return f"{learner} on {fold_ids[fold_idx]}, judged on {' and '.join(splits)}"

    def fit_and_evaluate(task: Task) -> None:
        fold_idx, group = task
        counts = _evaluate_learner_group(folds[fold_idx], group, splits)
        log.add(
            dict(
                zip(
                    (make_key(learner, fold_idx) for learner in group),
                    counts,
                    strict=True,
                )
            )
        )

    def evaluate_model(task_and_model: tuple[Task, Stage]) -> None:
        (fold_idx, (learner,)), model = task_and_model
        log.add(
            {
                make_key(learner, fold_idx): _evaluate_distinct_points(
                    folds[fold_idx], model, splits
                )
            }
        )

    tasks = []
    for fold_idx, fold in enumerate(folds):
        pending = [
            learner
            for learner in dict.fromkeys(learners)
            if not log.get(make_key(learner, fold_idx))
        ]
        tasks += [(fold_idx, group) for group in _group_learners_by_fit(fold, pending)]
    tasks.sort(key=lambda task: learners.index(task[1][0]))
    for batch in (
        _batch_shared_pass_tasks(folds, tasks) if len(folds) * len(learners) > 1 else []
    ):
        fits = [(learner, folds[fold_idx].training) for fold_idx, (learner,) in batch]
        run_concurrently(
            spark,
            evaluate_model,
            zip(batch, fits[0][0].train_together(fits), strict=True),
        )
        tasks = [task for task in tasks if task not in batch]
    run_concurrently(
        spark,
        fit_and_evaluate,
        tasks,
        _max_concurrent_fits(folds[0], list({group[0] for _, group in tasks})),
    )
    return [
        [log.get(make_key(learner, fold_idx)) for fold_idx in fold_indices]
        for learner in learners
    ]


def build_counts_table(
    spark: SparkSession, fits: Sequence[Sequence[FitResult]]
) -> DataFrame:
    """Tabulate the confusion counts from :func:`fit_all_folds`, with 0-based folds and trials."""
    rows = [
        (fold_idx, trial, *cell)
        for trial, trial_fits in enumerate(fits)
        for fold_idx, fit in enumerate(trial_fits)
        for cell in fit.counts
    ]
    return create_summary_table(spark, rows, _COUNTS_SCHEMA)


def cross_validate(
    folds: Sequence[Fold],
    learners: Sequence[Learner],
    splits: Sequence[str] = TRAIN_TEST_SPLITS,
) -> DataFrame:
    """Cross-validate the learners; return confusion counts by ``fold``, ``trial`` and ``split``."""
    return build_counts_table(folds[0].spark, fit_all_folds(folds, learners, splits))


def mean_scores(
    counts: DataFrame, metric: Metric
) -> dict[tuple[int, str, str], float | None]:
    """Average scores over the :func:`cross_validate` folds, by trial, metric column and split."""
    metric_cols = [metric.column, *metric.companions]
    fold_scores_df = metric.measure(counts, ["trial", "split", "fold"])
    means_df = fold_scores_df.groupBy("trial", "split").agg(
        *[F.round(F.avg(name), 12) for name in metric_cols]
    )
    return {
        (trial, name, split): score
        for trial, split, *scores in means_df.collect()
        for name, score in zip(metric_cols, scores, strict=True)
    }
