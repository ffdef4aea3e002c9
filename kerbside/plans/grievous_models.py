"""Jobs that predict whether an injury is grievous: serious or fatal rather than slight."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.domain import CASE_KEY, CASUALTY_KEY
from kerbside.functions.numeric import exceeds_threshold
from kerbside.functions.severity import grievous
from kerbside.ml.balancing import (
    CLASS_WEIGHTS,
    OVERSAMPLING,
    POSITIVE_WEIGHT,
    UNBALANCED,
    BalancingStrategy,
)
from kerbside.ml.baselines import STRATEGIES, Baseline, guess
from kerbside.ml.classifier import ClassificationProblem
from kerbside.ml.logistic import Logistic
from kerbside.ml.search import (
    adaptive_search,
    best_trial,
    evenly_spaced,
    random_search,
    run_trials,
)
from kerbside.ml.search_space import (
    Category,
    Choice,
    LogUniform,
    ConditionalRange,
    Uniform,
)
from kerbside.ml.svm import KERNEL_MAPS, KERNELS, MaximumMargin
from kerbside.ml.training import Learner
from kerbside.ml.trees import BoostedTrees, Forest
from kerbside.ml.validation import (
    TRAIN_TEST_SPLITS,
    HARD_AUC,
    Fold,
    Study,
    cross_validate,
)
from kerbside.ml.voting import WEIGHTINGS, NeighbourVote
from kerbside.operators.columns import union_by_name
from kerbside.operators.metrics import (
    OUTCOMES,
    binary_metrics,
    complete_confusion_matrix,
    ranking_metrics,
)
from kerbside.operators.modelling import is_training_year
from kerbside.operators.sampling import with_holdout_split
from kerbside.operators.trials import effects_by_value
from kerbside.plans.inputs import read_labelled_cases
from kerbside.plans.matrices import (
    GRIEVOUS,
    RARE_GRIEVOUS,
    split_by_year,
    load_study_rows,
)
from kerbside.plans.reports import build_trial_log
from kerbside.plans.tuning import (
    BOOSTED_DEPTHS,
    FOREST_DEPTHS,
    report_adaptive_search,
    open_fit_log,
    report_random_search,
)
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import create_summary_table
from kerbside.workspace import materialize_to_parquet

TEST_SHARE = 0.2

SLOW_BOOSTING = BoostedTrees(learning_rate=0.05, max_depth=4, min_leaf_weight=20)
LOGISTIC = Logistic(c=0.2)
RADIAL_SVM = MaximumMargin(c=1.0, kernel="radial")
POLYNOMIAL_SVM = MaximumMargin(c=0.05, kernel="polynomial", degree=8)

CANDIDATE_MODELS = {
    "most_frequent": (Baseline("most_frequent"), UNBALANCED),
    "forest": (Forest(min_split=200), CLASS_WEIGHTS),
    "boosted": (SLOW_BOOSTING, POSITIVE_WEIGHT),
    "neighbours": (NeighbourVote(neighbours=5), OVERSAMPLING),
    "svm": (RADIAL_SVM, CLASS_WEIGHTS),
    "logistic": (LOGISTIC, CLASS_WEIGHTS),
}

BOOSTED_SPACE = {
    "max_depth": Choice(BOOSTED_DEPTHS),
    "learning_rate": LogUniform(math.exp(-5), math.exp(-2)),
    "row_share": Uniform(0.5, 1),
    "min_gain": Uniform(0, 200),
    "min_leaf_weight": Uniform(0, 20),
}
KNN_SPACE = {
    "neighbours": Choice(range(1, 11)),
    "minkowski_p": Uniform(1, 10),
    "weighting": ConditionalRange(
        "neighbours", range(2, 11), Category(WEIGHTINGS), otherwise="uniform"
    ),
}
SVM_SPACE = {
    "c": LogUniform(0.01, 100),
    "kernel": Category(KERNELS),
    "degree": ConditionalRange("kernel", ["polynomial"], Choice(range(1, 10))),
}

_FOREST_COLUMNS = "min_split int, max_features int, max_depth int"
_BOOSTED_SEARCH_COLUMNS = """
    stage int, trial_no int, learning_rate double, min_gain double, mean_train_auc double,
    mean_test_auc double, mean_train_f1 double, mean_test_f1 double, is_best boolean,
    holdout_auc double, holdout_f1 double"""
_NOT_BEST = (False, None, None)


def baseline_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate no-skill baseline predictions for the test years, to benchmark the learners."""
    cases_df = read_labelled_cases(spark, data_dir).withColumn("grievous", grievous())
    (positive_rate,) = (
        cases_df.filter(is_training_year()).agg(F.avg("grievous")).first()
    )
    class_priors = (
        [1.0, 0.0] if positive_rate is None else [1 - positive_rate, positive_rate]
    )
    return cases_df.filter(~is_training_year()).select(
        *CASE_KEY,
        "grievous",
        F.lit(positive_rate).cast("double").alias("prior_score"),
        guess("most_frequent", class_priors, CASE_KEY).alias("most_frequent"),
        guess("uniform", class_priors, CASE_KEY).alias("uniform_draw"),
        guess("stratified", class_priors, CASE_KEY).alias("stratified_draw"),
    )


def _train_and_score_casualties(
    spark: SparkSession, data_dir: str, learner: Learner, balancing: BalancingStrategy
) -> DataFrame:
    """Train on the training years and score the complete cases of all years."""
    fold = Fold.of(
        GRIEVOUS, split_by_year(load_study_rows(spark, data_dir, GRIEVOUS)), balancing
    )
    scores_df = learner.train(fold.training).transform(fold.points)
    label = F.col("label").alias("grievous")
    return scores_df.select(*CASUALTY_KEY, label, "split", "score", "prediction")


def weighted_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every casualty with boosted trees, weighting grievous cases to balance the classes."""
    scores_df = _train_and_score_casualties(
        spark, data_dir, SLOW_BOOSTING, POSITIVE_WEIGHT
    )
    return scores_df.withColumn("prediction", exceeds_threshold(F.col("score"), 0.5))


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every casualty with class-weighted, L2-regularised logistic regression."""
    return _train_and_score_casualties(spark, data_dir, LOGISTIC, CLASS_WEIGHTS).drop(
        "prediction"
    )


def _compute_svm_margins(
    spark: SparkSession, data_dir: str, learner: MaximumMargin
) -> DataFrame:
    scores_df = _train_and_score_casualties(spark, data_dir, learner, CLASS_WEIGHTS)
    return scores_df.withColumnRenamed("score", "margin")


def svm_radial(
    spark: SparkSession, data_dir: str, kernel_map: str = "landmarks"
) -> DataFrame:
    """Compute each casualty's margin using a class-weighted SVM with an RBF kernel."""
    return _compute_svm_margins(
        spark, data_dir, replace(RADIAL_SVM, kernel_map=kernel_map)
    )


def svm_polynomial(
    spark: SparkSession, data_dir: str, kernel_map: str = "landmarks"
) -> DataFrame:
    """Compute each casualty's margin using a class-weighted, degree-8 polynomial SVM."""
    return _compute_svm_margins(
        spark, data_dir, replace(POLYNOMIAL_SVM, kernel_map=kernel_map)
    )


def compare_kernel_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking metrics for the landmark and random-feature approximations of each kernel.

    Returns one row per ``kernel``, ``kernel_map`` and ``split`` (training years or later years).
    """
    fold = Fold.of(
        GRIEVOUS,
        split_by_year(load_study_rows(spark, data_dir, GRIEVOUS)),
        CLASS_WEIGHTS,
    )
    param_names = ["kernel", "kernel_map"]

    def compute_margins(learner: MaximumMargin) -> DataFrame:
        scores_df = learner.train(fold.training).transform(
            fold.tally.of(*TRAIN_TEST_SPLITS)
        )
        param_cols = [F.lit(getattr(learner, name)).alias(name) for name in param_names]
        return materialize_to_parquet(
            scores_df.select(*param_cols, "split", "label", "score", "copies")
        )

    base_svms = (RADIAL_SVM, POLYNOMIAL_SVM)
    learners = [
        replace(svm, kernel_map=kernel_map)
        for svm in base_svms
        for kernel_map in KERNEL_MAPS
    ]
    score_dfs = run_concurrently(
        spark, compute_margins, learners, RADIAL_SVM.concurrent_fits(fold.training)
    )
    return ranking_metrics(union_by_name(score_dfs), [*param_names, "split"], "copies")


def _compare_models(
    spark: SparkSession,
    data_dir: str,
    contenders: Mapping[str, tuple[Learner, BalancingStrategy]],
) -> DataFrame:
    """Return each model's confusion counts, F1 and AUC on the same random 20% holdout set."""
    df = with_holdout_split(
        load_study_rows(spark, data_dir, GRIEVOUS), CASUALTY_KEY, TEST_SHARE
    )
    unbalanced_fold = Fold.of(GRIEVOUS, df, UNBALANCED)

    def evaluate_model(name: str) -> DataFrame:
        learner, balancing = contenders[name]
        fold = (
            unbalanced_fold
            if balancing is UNBALANCED
            else unbalanced_fold.rebalanced(balancing)
        )
        return cross_validate([fold], [learner], ["test"]).withColumn(
            "learner", F.lit(name)
        )

    counts_df = union_by_name(run_concurrently(spark, evaluate_model, contenders))
    test_row_count = sum(map(F.col, OUTCOMES)).alias("test_rows")
    return binary_metrics(counts_df, ["learner"]).select(
        "learner", test_row_count, *OUTCOMES, "f1", "hard_auc"
    )


def grievous_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four baseline strategies on the test set used for the learner comparison."""
    return _compare_models(
        spark, data_dir, {name: (Baseline(name), UNBALANCED) for name in STRATEGIES}
    )


def grievous_learner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five learners and a baseline on the same random 20% holdout set."""
    return _compare_models(spark, data_dir, CANDIDATE_MODELS)


def _build_weighted_study(spark: SparkSession, data_dir: str, folds: int) -> Study:
    df = split_by_year(load_study_rows(spark, data_dir, GRIEVOUS))
    return Study.of(GRIEVOUS, df, CLASS_WEIGHTS, folds)


def random_search_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    trials: int = 5,
    folds: int = 3,
    trees: int = 500,
    max_leaves: int | None = None,
) -> DataFrame:
    """Tune a class-weighted forest by cross-validated random search and test it on later years.

    Set ``max_leaves`` to limit memory use on large tables. Writes the best trial's
    ``confusion`` matrix, the ``parameter_effects``, and ``trial_scores`` with F1.
    """
    study = _build_weighted_study(spark, data_dir, folds)
    grid = {
        "min_split": evenly_spaced(50, 400, 50),
        "max_features": range(5, 31),
        "max_depth": FOREST_DEPTHS,
    }
    outputs = Outputs(spark, "random_search_forest", output_dir)
    forest = Forest(trees, max_leaves=max_leaves)
    fit_log = open_fit_log(outputs, fits_dir)
    trial_results = random_search(
        study.folds, forest, grid, trials, HARD_AUC, log=fit_log
    )
    return report_random_search(
        outputs, study.holdout, trial_results, HARD_AUC, _FOREST_COLUMNS
    )


def build_oversampled_study(
    spark: SparkSession, data_dir: str, problem: ClassificationProblem, folds: int
) -> Study:
    """Build oversampled cross-validation folds from 80% of the casualties, holding out the rest."""
    df = with_holdout_split(
        load_study_rows(spark, data_dir, problem), CASUALTY_KEY, TEST_SHARE
    )
    return Study.of(problem, df, OVERSAMPLING, folds)


def oversampled_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    trials: int = 3,
    folds: int = 10,
    trees: int = 500,
    max_leaves: int | None = None,
    impute: bool = False,
) -> DataFrame:
    """Tune a forest on rare-level features with oversampling and test it on a random 20% holdout.

    With ``impute``, rows with missing values are imputed rather than dropped. Set ``max_leaves``
    to limit memory use on large tables. Writes the best trial's ``confusion`` matrix, the
    ``parameter_effects``, and ``trial_scores`` with F1.
    """
    problem = replace(
        RARE_GRIEVOUS, features=replace(RARE_GRIEVOUS.features, impute=impute)
    )
    study = build_oversampled_study(spark, data_dir, problem, folds)
    grid = {
        "min_split": evenly_spaced(20, 100, 10),
        "max_features": range(4, study.holdout.training.width + 1),
        "max_depth": FOREST_DEPTHS,
    }
    outputs = Outputs(spark, "oversampled_forest_search", output_dir)
    forest = Forest(trees, max_leaves=max_leaves)
    fit_log = open_fit_log(outputs, fits_dir)
    trial_results = random_search(
        study.folds, forest, grid, trials, HARD_AUC, log=fit_log
    )
    return report_random_search(
        outputs, study.holdout, trial_results, HARD_AUC, _FOREST_COLUMNS
    )


def grievous_boosted_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    folds: int = 3,
    trees: int = BoostedTrees.trees,
    max_depth: int = 1,
) -> DataFrame:
    """Tune weighted boosted trees by two-stage grid search: learning rate, then minimum gain.

    Each trial is scored by AUC and F1. Each stage's best trial by AUC is refitted and tested on a
    random 20% holdout. Writes their ``confusion`` matrices and the ``parameter_effects``, by stage.
    """
    grids = {
        1: [{"learning_rate": step / 19, "min_gain": 0.0} for step in range(1, 20)],
        2: [
            {"learning_rate": 0.05, "min_gain": gain}
            for gain in evenly_spaced(20.0, 150.0, 20)
        ],
    }
    df = with_holdout_split(
        load_study_rows(spark, data_dir, GRIEVOUS), CASUALTY_KEY, TEST_SHARE
    )
    study = Study.of(GRIEVOUS, df, POSITIVE_WEIGHT, folds)
    learner = replace(SLOW_BOOSTING, trees=trees, max_depth=max_depth)
    outputs = Outputs(spark, "grievous_boosted_search", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trials_by_stage = {
        stage: run_trials(study.folds, learner, grids[stage], HARD_AUC, log=fit_log)
        for stage in grids
    }
    best_trials = {
        stage: best_trial(trials) for stage, trials in trials_by_stage.items()
    }

    trial_logs = [
        build_trial_log(spark, trials_by_stage[stage]).withColumn("stage", F.lit(stage))
        for stage in trials_by_stage
    ]
    outputs.table(
        "parameter_effects", effects_by_value(union_by_name(trial_logs), ["stage"])
    )
    counts_df = cross_validate(
        [study.holdout], [best.learner for best in best_trials.values()], ["test"]
    )
    stage_counts_df = counts_df.withColumn("stage", F.col("trial") + 1)
    confusion_df = outputs.table(
        "confusion", complete_confusion_matrix(stage_counts_df, (0, 1), ["stage"])
    )
    metric_rows = binary_metrics(confusion_df, ["stage"]).collect()
    holdout_metrics = {row.stage: (row.hard_auc, row.f1) for row in metric_rows}

    summary_rows = [
        (stage, trial_no, *trial.setting.values())
        + (*trial.measures["hard_auc"].values(), *trial.measures["f1"].values())
        + (
            (True, *holdout_metrics.get(stage, (None, None)))
            if trial is best_trials[stage]
            else _NOT_BEST
        )
        for stage, trials in trials_by_stage.items()
        for trial_no, trial in enumerate(trials, start=1)
    ]
    return create_summary_table(spark, summary_rows, _BOOSTED_SEARCH_COLUMNS)


def logistic_penalty_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    trials: int = 30,
    folds: int = 3,
) -> DataFrame:
    """Tune the regularisation of class-weighted logistic regression and test it on later years.

    Writes the best trial's ``confusion``, the ``parameter_effects``, and ``trial_scores`` with F1.
    """
    study = _build_weighted_study(spark, data_dir, folds)
    grid = {"c": evenly_spaced(0.0001, 0.2, 50)}
    outputs = Outputs(spark, "logistic_penalty_search", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trial_results = random_search(
        study.folds, LOGISTIC, grid, trials, HARD_AUC, log=fit_log
    )
    return report_random_search(
        outputs, study.holdout, trial_results, HARD_AUC, "c double"
    )


def svm_penalty_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    trials: int = 10,
    folds: int = 3,
) -> DataFrame:
    """Tune the regularisation of the degree-8 polynomial SVM and test it on later years.

    Writes the best trial's ``confusion``, the ``parameter_effects``, and ``trial_scores`` with F1.
    """
    study = _build_weighted_study(spark, data_dir, folds)
    grid = {"c": evenly_spaced(0.01, 0.5, 50)}
    outputs = Outputs(spark, "svm_penalty_search", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trial_results = random_search(
        study.folds, POLYNOMIAL_SVM, grid, trials, HARD_AUC, log=fit_log
    )
    return report_random_search(
        outputs, study.holdout, trial_results, HARD_AUC, "c double"
    )


def build_train_validation_test_fold(
    spark: SparkSession, data_dir: str, balancing: BalancingStrategy
) -> Fold:
    """Split the complete cases into training (81%), validation (9%) and test (10%) sets."""
    df = with_holdout_split(
        load_study_rows(spark, data_dir, GRIEVOUS), CASUALTY_KEY, 0.1, 0.1
    )
    return Fold.of(GRIEVOUS, df, balancing)


def adaptive_search_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    batches: Sequence[int] = (4, 3, 3),
    trees: int = 100,
) -> DataFrame:
    """Tune weighted boosted trees in ``batches`` of trials, each guided by the best results so far.

    Writes the best trial's ``confusion`` matrix on the held-out test set.
    """
    param_schema = (
        "max_depth int, learning_rate double, row_share double, min_gain double, "
        "min_leaf_weight double"
    )
    fold = build_train_validation_test_fold(spark, data_dir, POSITIVE_WEIGHT)
    outputs = Outputs(spark, "adaptive_search_boosted", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trials = adaptive_search(
        fold, BoostedTrees(trees), BOOSTED_SPACE, batches, HARD_AUC, log=fit_log
    )
    return report_adaptive_search(outputs, fold, trials, param_schema)


def adaptive_search_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    batches: Sequence[int] = (4, 2, 2),
) -> DataFrame:
    """Tune a k-nearest neighbours classifier on oversampled rows, in ``batches`` of trials.

    Writes the best trial's ``confusion`` matrix on the held-out test set.
    """
    param_schema = "neighbours int, minkowski_p double, weighting string"
    fold = build_train_validation_test_fold(spark, data_dir, OVERSAMPLING)
    outputs = Outputs(spark, "adaptive_search_knn", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trials = adaptive_search(
        fold, NeighbourVote(), KNN_SPACE, batches, HARD_AUC, log=fit_log
    )
    return report_adaptive_search(outputs, fold, trials, param_schema)


def adaptive_search_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_dir: str | None = None,
    batches: Sequence[int] = (4, 3, 3),
) -> DataFrame:
    """Tune the regularisation, kernel and degree of a class-weighted SVM.

    ``degree`` applies only to the polynomial kernel. Writes the best trial's ``confusion`` matrix
    on the held-out test set.
    """
    param_schema = "c double, kernel string, degree int"
    fold = build_train_validation_test_fold(spark, data_dir, CLASS_WEIGHTS)
    outputs = Outputs(spark, "adaptive_search_svm", output_dir)
    fit_log = open_fit_log(outputs, fits_dir)
    trials = adaptive_search(
        fold, MaximumMargin(), SVM_SPACE, batches, HARD_AUC, log=fit_log
    )
    return report_adaptive_search(outputs, fold, trials, param_schema)
