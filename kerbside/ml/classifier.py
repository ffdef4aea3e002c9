"""An estimator that combines preprocessing, class balancing and a learner."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numeric import exceeds_threshold
from kerbside.ml.balancing import UNBALANCED, BalancingStrategy
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.preprocessing import Preprocessor, PreprocessorModel
from kerbside.ml.stages import Fitter, Stage
from kerbside.ml.training import Learner, TrainingSet
from kerbside.operators.cleaning import require_complete
from kerbside.operators.columns import get_existing_columns
from kerbside.workspace import checkpoint_dataframe


def point_id(key_columns: Sequence[str]) -> Column:
    """Hash the key columns into the numeric row ID used by models."""
    return F.xxhash64(*key_columns)


def to_feature_points(
    df: DataFrame, preprocessor: PreprocessorModel, key_columns: Sequence[str]
) -> DataFrame:
    """Preprocess ``df`` and add the model inputs: a numeric ``id`` and the ``features`` vector."""
    if conflicts := get_existing_columns(df, ["id", "features"]):
        raise ValueError(
            f"models use the column names {conflicts}; rename those columns first"
        )
    return preprocessor.transform(df).withColumns(
        {"id": point_id(key_columns), "features": preprocessor.vector()}
    )


@dataclass(frozen=True)
class ClassificationProblem:
    """The features, key and target of a task. The ``label`` column holds 0-based class indices."""

    features: FeatureSet
    key: Sequence[str]
    label: str
    classes: int = 2

    def preprocessor(self) -> Preprocessor:
        """Return an unfitted preprocessor for this problem's features."""
        return Preprocessor(self.features, self.key, self.label)


@dataclass(eq=False)
class Classifier(Fitter):
    """Fits on the labelled rows. Balancing is part of fitting, so scoring returns each row once."""

    problem: ClassificationProblem
    learner: Learner
    balancing: BalancingStrategy = UNBALANCED

    def _fit(self, dataset: DataFrame) -> "ClassifierModel":
        problem = self.problem
        dataset = dataset.filter(F.col(problem.label).isNotNull())
        preprocessor = problem.preprocessor().fit(dataset)
        features_df = to_feature_points(dataset, preprocessor, problem.key).select(
            "id", F.col(problem.label).alias("label"), "features"
        )
        training_args = (
            problem.classes,
            preprocessor.width,
            self.balancing,
            preprocessor.continuous,
        )
        training = TrainingSet.of(checkpoint_dataframe(features_df), *training_args)
        return ClassifierModel(problem.key, preprocessor, self.learner.train(training))


@dataclass(eq=False)
class ClassifierModel(Stage):
    """A fitted preprocessor and a trained model, saved and loaded together."""

    key: Sequence[str]
    preprocessor: PreprocessorModel
    model: Stage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = to_feature_points(dataset, self.preprocessor, self.key)
        return self.model.transform(features_df).drop("id", "features")


@dataclass(eq=False)
class AlertModel(Stage):
    """A classifier that requires complete inputs, saved with everything needed for inference.

    ``fillers`` impute missing values in ``inputs``; any that remain raise an error. A row's
    ``prediction`` is 1 if its ``score`` is above ``threshold``, or equal to it if ``inclusive``.
    ``setting`` records the learner configuration used for training.
    """

    fillers: Sequence[Stage]
    inputs: Sequence[str]
    classifier: ClassifierModel
    threshold: float
    inclusive: bool = False
    setting: dict | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for imputer in self.fillers:
            dataset = imputer.transform(dataset)
        scored_df = self.classifier.transform(require_complete(dataset, self.inputs))
        prediction = exceeds_threshold(F.col("score"), self.threshold, self.inclusive)
        return scored_df.withColumn("prediction", prediction)
