"""Jobs for holdout splits, cross-validation folds, class weighting and undersampling."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import CASE_KEY, FATAL, SERIOUS
from kerbside.functions.draws import SEED
from kerbside.functions.severity import is_labelled
from kerbside.operators import sampling
from kerbside.sources.tables import read_table

FOLDS = 5

_CLASS_COLUMN = "casualty_severity"


def _read_case_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cyclist_cases").select(
        *CASE_KEY, "accident_year"
    )


def _read_case_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = read_table(spark, data_dir, "cyclist_cases")
    return cases.filter(is_labelled()).select(*CASE_KEY, _CLASS_COLUMN)


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the cases as a reproducible random test set."""
    return sampling.with_holdout_split(
        _read_case_years(spark, data_dir), CASE_KEY, test_share, seed=seed
    )


def train_validation_test_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split the cases into training (81%), validation (9%) and test (10%) sets."""
    return sampling.with_holdout_split(
        _read_case_years(spark, data_dir), CASE_KEY, 0.1, 0.1, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign the labelled cases to folds stratified by severity, without random shuffling."""
    return sampling.with_stratified_folds(
        _read_case_classes(spark, data_dir), _CLASS_COLUMN, CASE_KEY, folds
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class-balancing weights for the severity, fatal and fatal-or-serious targets."""
    cases = _read_case_classes(spark, data_dir)
    class_sizes = sampling.class_sizes(cases, _CLASS_COLUMN)
    weights = {
        "balanced_weight": sampling.balanced_weights(class_sizes),
        "fatal_weight": sampling.positive_weights(class_sizes, [FATAL]),
        "grievous_weight": sampling.positive_weights(class_sizes, [FATAL, SERIOUS]),
    }
    return cases.withColumns(
        {name: sampling.per_class(_CLASS_COLUMN, weights[name]) for name in weights}
    )


def undersample_classes(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Flag the cases kept after undersampling larger classes to the size of the serious class."""
    cases = _read_case_classes(spark, data_dir)
    class_sizes = sampling.class_sizes(cases, _CLASS_COLUMN)
    target_size = class_sizes.get(SERIOUS, 0)
    class_limits = {
        severity: target_size
        for severity, size in class_sizes.items()
        if size > target_size
    }
    is_kept = sampling.build_undersampling_filter(
        cases, _CLASS_COLUMN, CASE_KEY, class_limits, seed
    )
    return cases.withColumn("is_kept", is_kept)
