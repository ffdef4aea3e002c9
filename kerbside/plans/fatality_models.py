"""Jobs that train, evaluate and save the final fatality classifiers.

Each job fits its model once. ``search_dir`` can point to the output of a tuning job, whose best
trial then replaces the default configuration. ``setting`` overrides individual hyperparameters.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.domain import CASUALTY_KEY
from kerbside.functions.numeric import exceeds_threshold
from kerbside.ml.balancing import (
    CLASS_WEIGHTS,
    OVERSAMPLING,
    POSITIVE_WEIGHT,
    BalancingStrategy,
)
from kerbside.ml.classifier import AlertModel, ClassifierModel, ClassificationProblem
from kerbside.ml.imputation import CategoryImputer, MedianImputer
from kerbside.ml.search import Params
from kerbside.ml.stages import Stage
from kerbside.ml.trees import BoostedTrees, Forest, rank_feature_importances
from kerbside.ml.validation import Fold
from kerbside.operators.metrics import (
    binary_metrics,
    confusion_counts,
    no_skill_metrics,
    precision_recall_points,
)
from kerbside.operators.modelling import MEDIAN_GROUPS
from kerbside.operators.sampling import with_holdout_split
from kerbside.plans.casualties import modelling_table_complete
from kerbside.plans.matrices import FATALITY_ONE_HOT, FATALITY_TARGET
from kerbside.plans.reports import (
    IMPORTANCES_SCHEMA,
    read_best_learner,
    write_importances,
)
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import create_summary_table

TEST_SHARE = 0.1


@dataclass(frozen=True)
class FinalModel:
    """Configuration of a tuned model.

    A case is predicted fatal if its score is above ``threshold``, or equal to it if ``inclusive``.
    """

    name: str
    problem: ClassificationProblem
    balancing: BalancingStrategy
    learner: BoostedTrees | Forest
    threshold: float
    inclusive: bool = False

    def tuned(self, setting: Params | None) -> "FinalModel":
        """Return a copy with the hyperparameter overrides in ``setting`` applied."""
        return replace(self, learner=replace(self.learner, **(setting or {})))

    def sized(self, trees: int | None) -> "FinalModel":
        """Return a copy with the number of ``trees`` overridden, if given."""
        return self.tuned({"trees": trees or self.learner.trees})

    def searched(self, spark: SparkSession, search_dir: str | None) -> "FinalModel":
        """Return the configuration with a tuning job's best learner and its threshold, if any."""
        if search_dir is None:
            return self
        learner, threshold = read_best_learner(spark, search_dir, type(self.learner))
        if threshold is None:
            return replace(self, learner=learner)
        return replace(self, learner=learner, threshold=threshold, inclusive=True)

    def train(self, df: DataFrame) -> tuple[Fold, Stage]:
        """Train on the ``train`` split of ``df`` and return the fold and fitted model."""
        fold = Fold.of(self.problem, df, self.balancing)
        return fold, self.learner.train(fold.training)

    def for_new_rows(self, df: DataFrame, fold: Fold, model: Stage) -> AlertModel:
        """Package the result of ``train`` for inference, with imputers fitted on the same split."""
        features = self.problem.features
        train_df = df.filter(F.col("split") == "train")
        imputers = [
            CategoryImputer(features.categories, self.problem.key),
            MedianImputer({name: MEDIAN_GROUPS[name] for name in features.quantities}),
        ]
        fitted_imputers = run_concurrently(
            fold.spark, lambda imputer: imputer.fit(train_df), imputers
        )
        classifier = ClassifierModel(self.problem.key, fold.preprocessor, model)
        decision_rule = (self.threshold, self.inclusive)
        return AlertModel(
            fitted_imputers,
            features.inputs,
            classifier,
            *decision_rule,
            asdict(self.learner),
        )

    def report(
        self, outputs: Outputs, df: DataFrame, fold: Fold, model: Stage
    ) -> DataFrame:
        """Write and return ``scores`` for all rows of ``df``, with ``split`` and ``prediction``.

        Also writes the ``model`` for ``AlertModel.load`` and the feature ``importances``.
        For the test split, writes ``test_metrics`` with the confusion counts and precision, the
        same for a random baseline as ``no_skill_metrics``, and the ``precision_recall_curve``.
        """
        prediction = exceeds_threshold(
            F.col("score"), self.threshold, self.inclusive
        ).alias("prediction")
        columns = [
            *CASUALTY_KEY,
            F.col("label").alias("fatality"),
            "split",
            "score",
            prediction,
        ]
        scores_df = outputs.table(
            "scores", model.transform(fold.points).select(*columns)
        )
        test_df = select_labelled_split(scores_df, "test")
        write_tasks = [
            lambda: self.for_new_rows(df, fold, model).save(outputs.path("model")),
            lambda: outputs.table(
                "test_metrics", binary_metrics(confusion_counts(test_df))
            ),
            lambda: outputs.table("no_skill_metrics", no_skill_metrics(test_df)),
            lambda: outputs.table(
                "precision_recall_curve", precision_recall_points(test_df)
            ),
            lambda: write_importances(outputs, model, fold.feature_names),
        ]
        run_concurrently(fold.spark, lambda write: write(), write_tasks)
        return scores_df


# MLlib's boosting neither regularises small leaves nor takes Newton steps, so 100 rounds of deep
# trees overfit. Of the depths tried, 2 gives the best ranking on the validation set.
BOOSTED_ONE_HOT = FinalModel(
    "fatality_boosted_one_hot",
    FATALITY_ONE_HOT,
    OVERSAMPLING,
    BoostedTrees(
        learning_rate=0.12, max_depth=2, min_leaf_weight=60, feature_share=0.65
    ),
    threshold=0.75,
)
FOREST_ONE_HOT = FinalModel(
    "fatality_forest_one_hot",
    FATALITY_ONE_HOT,
    OVERSAMPLING,
    Forest(trees=750, max_depth=40, max_leaves=100, min_split=60, max_features=0.4),
    threshold=0.75,
)
BOOSTED_TARGET = FinalModel(
    "fatality_boosted_target_encoded",
    FATALITY_TARGET,
    POSITIVE_WEIGHT,
    BoostedTrees(
        learning_rate=0.3, max_depth=2, min_leaf_weight=0, feature_share=0.927
    ),
    threshold=0.03,
)
FOREST_TARGET = FinalModel(
    "fatality_forest_target_encoded",
    FATALITY_TARGET,
    CLASS_WEIGHTS,
    Forest(trees=250, max_depth=115, max_leaves=1000, min_split=18, max_features="all"),
    threshold=0.5,
)
FINAL_MODELS = (BOOSTED_ONE_HOT, FOREST_ONE_HOT, BOOSTED_TARGET, FOREST_TARGET)


def with_test_split(complete_cases_df: DataFrame) -> DataFrame:
    """Add the train/test ``split`` column shared by all final models."""
    return with_holdout_split(complete_cases_df, CASUALTY_KEY, TEST_SHARE)


def build_shared_folds(
    final_models: Sequence[FinalModel], df: DataFrame
) -> dict[str, Fold]:
    """Return folds keyed by model name, computing shared preprocessing and balancing only once."""

    def build_problem_folds(problem: ClassificationProblem) -> dict[str, Fold]:
        problem_models = [final for final in final_models if final.problem == problem]
        base_strategy, *other_strategies = dict.fromkeys(
            final.balancing for final in problem_models
        )
        folds = {base_strategy: Fold.of(problem, df, base_strategy)}
        folds |= {
            balancing: folds[base_strategy].rebalanced(balancing)
            for balancing in other_strategies
        }
        return {final.name: folds[final.balancing] for final in problem_models}

    problems = [final.problem for final in final_models]
    distinct_problems = [
        problem for i, problem in enumerate(problems) if problem not in problems[:i]
    ]
    folds_per_problem = run_concurrently(
        df.sparkSession, build_problem_folds, distinct_problems
    )
    return {name: fold for folds in folds_per_problem for name, fold in folds.items()}


def train_and_save_models(
    final_models: Sequence[FinalModel], df: DataFrame, models_dir: str
) -> None:
    """Train each model on its shared fold and save it to ``<name>/model`` for inference."""
    folds = build_shared_folds(final_models, df)

    def train_and_save(final: FinalModel) -> None:
        fold = folds[final.name]
        model = final.for_new_rows(df, fold, final.learner.train(fold.training))
        model.save(f"{models_dir}/{final.name}/model")

    run_concurrently(df.sparkSession, train_and_save, final_models)


def select_labelled_split(scores_df: DataFrame, split: str) -> DataFrame:
    """Filter scores to one split and rename ``fatality`` to ``label``, as the metrics expect."""
    return scores_df.filter(F.col("split") == split).withColumnRenamed(
        "fatality", "label"
    )


def train_and_score(
    spark: SparkSession, data_dir: str, final: FinalModel, output_dir: str | None
) -> DataFrame:
    """Train on 90% of the complete cases and run :meth:`FinalModel.report` on all of them."""
    df = with_test_split(modelling_table_complete(spark, data_dir))
    return final.report(Outputs(spark, final.name, output_dir), df, *final.train(df))


def fatality_boosted_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_dir: str | None = None,
    setting: Params | None = None,
) -> DataFrame:
    """Score casualties with boosted trees trained on oversampled one-hot features."""
    final = BOOSTED_ONE_HOT.searched(spark, search_dir).tuned(setting)
    return train_and_score(spark, data_dir, final, output_dir)


def fatality_forest_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_dir: str | None = None,
    setting: Params | None = None,
) -> DataFrame:
    """Score casualties with a random forest trained on oversampled one-hot features."""
    final = FOREST_ONE_HOT.searched(spark, search_dir).tuned(setting)
    return train_and_score(spark, data_dir, final, output_dir)


def fatality_boosted_target_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_dir: str | None = None,
    setting: Params | None = None,
) -> DataFrame:
    """Score casualties with boosted trees trained on weighted target-encoded features."""
    final = BOOSTED_TARGET.searched(spark, search_dir).tuned(setting)
    return train_and_score(spark, data_dir, final, output_dir)


def fatality_forest_target_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_dir: str | None = None,
    setting: Params | None = None,
) -> DataFrame:
    """Score casualties with a class-weighted random forest trained on target-encoded features."""
    final = FOREST_TARGET.searched(spark, search_dir).tuned(setting)
    return train_and_score(spark, data_dir, final, output_dir)


def feature_importances(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Rank features by importance in the target-encoded random forest and boosted models."""
    final_models = {"forest": FOREST_TARGET, "boosted": BOOSTED_TARGET}
    df = with_test_split(modelling_table_complete(spark, data_dir))
    folds = build_shared_folds(list(final_models.values()), df)

    def rank_features(name: str) -> list[tuple]:
        fold = folds[final_models[name].name]
        model = final_models[name].sized(trees).learner.train(fold.training)
        return [
            (name, *row) for row in rank_feature_importances(model, fold.feature_names)
        ]

    rankings = [
        row
        for ranking in run_concurrently(spark, rank_features, final_models)
        for row in ranking
    ]
    return create_summary_table(
        spark, rankings, f"learner string, {IMPORTANCES_SCHEMA}"
    )
