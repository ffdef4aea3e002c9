"""Summary tables that modelling jobs write alongside their main output."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kerbside.ml.search import Params, Trial
from kerbside.ml.stages import Stage
from kerbside.ml.training import Learner
from kerbside.ml.trees import rank_feature_importances
from kerbside.operators.metrics import complete_confusion_matrix
from kerbside.operators.sampling import ClassSizes
from kerbside.operators.trials import effects_by_value
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import create_summary_table

IMPORTANCES_SCHEMA = "feature string, importance double, place int"


def write_class_sizes(outputs: Outputs, before: ClassSizes, after: ClassSizes) -> None:
    """Write ``class_sizes``: row counts per severity before and after rebalancing."""
    rows = [(severity, size, after[severity]) for severity, size in before.items()]
    outputs.summary(
        "class_sizes", rows, "casualty_severity string, before bigint, after bigint"
    )


def write_confusion(
    outputs: Outputs, counts: DataFrame, classes: Sequence
) -> DataFrame:
    """Write and return ``confusion``: the confusion matrix, including zero-count cells."""
    return outputs.table("confusion", complete_confusion_matrix(counts, classes))


def write_importances(outputs: Outputs, model: Stage, features: Sequence[str]) -> None:
    """Write ``importances``: a tree model's feature importances, in descending order."""
    outputs.summary(
        "importances", rank_feature_importances(model, features), IMPORTANCES_SCHEMA
    )


def write_best_trial(outputs: Outputs, best_trial: Trial) -> None:
    """Write ``best_trial``: the best hyperparameters as JSON, with mean scores across folds."""
    row = (
        json.dumps(best_trial.setting),
        best_trial.scores["train"],
        best_trial.scores["test"],
    )
    outputs.summary(
        "best_trial", [row], "setting string, mean_train double, mean_test double"
    )


def write_best_learner(
    outputs: Outputs, learner: Learner, threshold: float | None = None
) -> None:
    """Write ``winner``: all hyperparameters of the best learner, and its threshold if any."""
    row = (type(learner).__name__, json.dumps(asdict(learner)), threshold)
    outputs.summary("winner", [row], "learner string, setting string, threshold double")


def read_best_learner(
    spark: SparkSession, search_dir: str, learner_cls: type[Learner]
) -> tuple[Learner, float | None]:
    """Load the best learner and its threshold from ``search_dir``.

    Raises ``ValueError`` unless the learner's class is ``learner_cls`` or a direct subclass.
    """
    class_name, params_json, threshold = spark.read.parquet(
        f"{search_dir}/winner"
    ).first()
    classes_by_name = {
        cls.__name__: cls for cls in (learner_cls, *learner_cls.__subclasses__())
    }
    if class_name not in classes_by_name:
        raise ValueError(
            f"the search in {search_dir} tuned {class_name}, not {learner_cls.__name__}"
        )
    return classes_by_name[class_name](**json.loads(params_json)), threshold


def _stringify_params(params: Params) -> list[tuple[str, str | None]]:
    return [
        (name, None if value is None else str(value)) for name, value in params.items()
    ]


def build_trial_log(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Convert cross-validated ``trials`` to a DataFrame in the search log format."""
    rows = [
        (
            trial_id,
            _stringify_params(trial.setting),
            trial.scores["train"],
            trial.scores["test"],
        )
        for trial_id, trial in enumerate(trials, start=1)
    ]
    params_type = "array<struct<param_name: string, param_value: string>>"
    schema = (
        f"trial_id bigint, params {params_type}, mean_train double, mean_test double"
    )
    return create_summary_table(spark, rows, schema)


def write_parameter_effects(
    spark: SparkSession, outputs: Outputs, trials: Sequence[Trial]
) -> None:
    """Write ``parameter_effects``: mean scores and the train-test gap per hyperparameter value."""
    outputs.table("parameter_effects", effects_by_value(build_trial_log(spark, trials)))


def write_trial_scores(outputs: Outputs, trials: Sequence[Trial]) -> None:
    """Write ``trial_scores``: the mean score per trial, metric and split."""
    rows = [
        (trial_no, metric, split, score)
        for trial_no, trial in enumerate(trials, start=1)
        for metric, scores in trial.measures.items()
        for split, score in scores.items()
    ]
    outputs.summary(
        "trial_scores", rows, "trial_no int, metric string, split string, mean double"
    )
