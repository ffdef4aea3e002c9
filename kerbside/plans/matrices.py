"""Datasets and feature matrices for each study, with preprocessing fitted on the training years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.domain import CASUALTY_KEY
from kerbside.functions.missing import null_count
from kerbside.functions.severity import is_labelled, severity_index
from kerbside.ml import feature_sets
from kerbside.ml.classifier import ClassificationProblem
from kerbside.operators.cleaning import complete_cases
from kerbside.operators.modelling import is_training_year
from kerbside.plans.casualties import modelling_table_all, modelling_table_complete
from kerbside.workspace import materialize_to_parquet

SEVERITY = ClassificationProblem(
    feature_sets.SEVERITY_FEATURES, CASUALTY_KEY, "severity", classes=3
)
COMPLETE_SEVERITY = ClassificationProblem(
    feature_sets.COMPLETE_SEVERITY_FEATURES, CASUALTY_KEY, "severity", classes=3
)
GRIEVOUS = ClassificationProblem(
    feature_sets.GRIEVOUS_FEATURES, CASUALTY_KEY, "grievous"
)
RARE_GRIEVOUS = ClassificationProblem(
    feature_sets.RARE_GRIEVOUS_FEATURES, CASUALTY_KEY, "grievous"
)
EVERY_LEVEL_GRIEVOUS = ClassificationProblem(
    feature_sets.COMPLETE_SEVERITY_FEATURES, CASUALTY_KEY, "grievous"
)
FATALITY_ONE_HOT = ClassificationProblem(
    feature_sets.FATALITY_ONE_HOT_FEATURES, CASUALTY_KEY, "fatality"
)
FATALITY_TARGET = ClassificationProblem(
    feature_sets.FATALITY_TARGET_FEATURES, CASUALTY_KEY, "fatality"
)
FATALITY_IMPUTED = ClassificationProblem(
    feature_sets.FATALITY_IMPUTED_FEATURES, CASUALTY_KEY, "fatality"
)


def load_study_rows(
    spark: SparkSession, data_dir: str, problem: ClassificationProblem
) -> DataFrame:
    """Load labelled casualties with the input columns of ``problem``, materialized for reuse.

    If the problem does not use imputation, rows with a missing input or speed limit are dropped.
    """
    input_cols = problem.features.inputs
    labelled_df = modelling_table_all(spark, data_dir).filter(is_labelled())
    df = labelled_df.withColumn("severity", severity_index())
    if not problem.features.impute:
        df = complete_cases(df, [*input_cols, "speed_limit"])
    return materialize_to_parquet(
        df.select(
            *CASUALTY_KEY,
            "accident_year",
            "casualty_severity",
            problem.label,
            *input_cols
        )
    )


def split_by_year(df: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``train`` for the training years and ``test`` for later years."""
    return df.withColumn("split", F.when(is_training_year(), "train").otherwise("test"))


def _build_feature_matrix(
    df: DataFrame, problem: ClassificationProblem, passthrough_cols: Sequence[str]
) -> DataFrame:
    preprocessor = problem.preprocessor().fit(df.filter(is_training_year()))
    with_null_count_df = df.withColumn(
        "drawn_count", null_count(problem.features.categories)
    )
    return preprocessor.transform(with_null_count_df).select(
        *CASUALTY_KEY, *passthrough_cols, *preprocessor.columns
    )


def severity_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-class severity matrix with imputation, scaling and one-hot encoding."""
    df = load_study_rows(spark, data_dir, SEVERITY)
    return _build_feature_matrix(df, SEVERITY, ["casualty_severity", "drawn_count"])


def grievous_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serious-or-fatal matrix from complete cases: scaled age and 29 indicators."""
    return _build_feature_matrix(
        load_study_rows(spark, data_dir, GRIEVOUS),
        GRIEVOUS,
        ["accident_year", "grievous"],
    )


def fatality_one_hot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fatality matrix from complete cases: scaled numerics, risk flags and indicators."""
    df = modelling_table_complete(spark, data_dir)
    return _build_feature_matrix(df, FATALITY_ONE_HOT, ["accident_year", "fatality"])


def fatality_target_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fatality matrix with categories target-encoded as smoothed fatality rates."""
    return _build_feature_matrix(
        modelling_table_complete(spark, data_dir), FATALITY_TARGET, ["fatality"]
    )


def fatality_imputed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fatality matrix from all labelled casualties, imputing missing values."""
    df = load_study_rows(spark, data_dir, FATALITY_IMPUTED)
    return _build_feature_matrix(df, FATALITY_IMPUTED, ["fatality", "drawn_count"])
