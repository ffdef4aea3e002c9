"""Shared hyperparameter ranges and search reporting helpers for the tuning jobs.

Trials use the same model size as the final model. A search persists each completed fit to its
``fits`` output. A later run given that directory as ``fits_dir`` reuses those fits, whether it
resumes an interrupted search or extends a completed one. The best learner is written to ``winner``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.ml.fit_log import FitLog, StoredFitLog
from kerbside.ml.search import Trial, best_trial, evenly_spaced
from kerbside.ml.training import Learner
from kerbside.ml.validation import HARD_AUC, Fold, Metric
from kerbside.plans.reports import (
    write_confusion,
    write_parameter_effects,
    write_trial_scores,
    write_best_learner,
)
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import create_summary_table

# Meaningfully different tree depths, up to the MLlib maximum; None adds no explicit limit.
BOOSTED_DEPTHS = (2, 3, 4, 5, 6, 8, 11, 15, 21, 30)
FOREST_DEPTHS = (10, 12, 15, 19, 24, None)

# Random forest search space for features with an indicator column for every category level.
EVERY_LEVEL_GRID = {
    "min_split": evenly_spaced(20, 100, 10),
    "max_features": [*map(str, evenly_spaced(50, 160, 10)), "sqrt", "log2", None],
    "max_depth": [*evenly_spaced(50, 500, 15), None],
}
EVERY_LEVEL_COLUMNS = "min_split int, max_features string, max_depth int"


def open_fit_log(outputs: Outputs, fits_dir: str | None) -> FitLog:
    """Open the fit log for a new search run in ``fits_dir``, defaulting to the ``fits`` output."""
    return StoredFitLog(outputs.spark, fits_dir or outputs.path("fits"))


def holdout_score(
    outputs: Outputs, fold: Fold, learner: Learner, metric: Metric
) -> float | None:
    """Fit on the full training set, write the test ``confusion`` matrix and return its score."""
    counts = fold.counts(learner.train(fold.training), ["test"])
    confusion = write_confusion(outputs, counts, range(fold.training.classes))
    return metric.measure(confusion, []).first()[metric.column]


def build_trial_table(
    spark: SparkSession, trials: Sequence[Trial], param_schema: str
) -> DataFrame:
    """Return one row per cross-validated trial; ``param_schema`` is the hyperparameter DDL."""
    best = best_trial(trials)
    rows = [
        (
            trial_no,
            *trial.setting.values(),
            *map(trial.scores.get, ("train", "test")),
            trial is best,
        )
        for trial_no, trial in enumerate(trials, start=1)
    ]
    schema = f"trial_no int, {param_schema}, mean_train double, mean_test double, is_best boolean"
    return create_summary_table(spark, rows, schema)


def report_random_search(
    outputs: Outputs,
    holdout: Fold,
    trials: Sequence[Trial],
    metric: Metric,
    param_schema: str,
) -> DataFrame:
    """Return :func:`build_trial_table` with the ``holdout_score`` of the refitted best learner.

    Writes ``winner``, ``confusion``, ``parameter_effects`` and ``trial_scores``.
    """
    spark = outputs.spark
    best_learner = best_trial(trials).learner
    steps = [
        lambda: holdout_score(outputs, holdout, best_learner, metric),
        lambda: write_best_learner(outputs, best_learner),
        lambda: write_parameter_effects(spark, outputs, trials),
        lambda: write_trial_scores(outputs, trials),
    ]
    score = F.lit(run_concurrently(spark, lambda step: step(), steps)[0]).cast("double")
    trials_df = build_trial_table(spark, trials, param_schema)
    return trials_df.withColumn("holdout_score", F.when(F.col("is_best"), score))


def report_adaptive_search(
    outputs: Outputs, fold: Fold, trials: Sequence[Trial], param_schema: str
) -> DataFrame:
    """Return one row per adaptive search trial, with a ``test_score`` for the best trial.

    ``param_schema`` is the DDL for the hyperparameter columns. Writes ``winner``, its ``confusion``
    matrix and ``trial_scores``.
    """
    best = best_trial(trials, "validation")
    score = holdout_score(outputs, fold, best.learner, HARD_AUC)
    write_best_learner(outputs, best.learner)
    write_trial_scores(outputs, trials)
    rows = [
        (trial_no, trial.batch, *trial.setting.values(), trial.scores["validation"])
        + ((True, score) if trial is best else (False, None))
        for trial_no, trial in enumerate(trials, start=1)
    ]
    score_schema = "validation_score double, is_best boolean, test_score double"
    return create_summary_table(
        fold.spark, rows, f"trial_no int, round_no int, {param_schema}, {score_schema}"
    )
