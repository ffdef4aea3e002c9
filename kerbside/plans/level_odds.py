"""Odds ratios of serious or fatal injury for each level of each categorical feature."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.domain import CASE_KEY
from kerbside.functions.severity import grievous
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.classifier import Classifier, ClassifierModel, ClassificationProblem
from kerbside.ml.feature_sets import ALL_LEVEL_FEATURES
from kerbside.ml.logistic import Logistic, LogisticModel
from kerbside.operators.modelling import is_training_year
from kerbside.operators.profiling import levels
from kerbside.plans.inputs import read_labelled_cases
from kerbside.sources.outputs import Outputs
from kerbside.workspace import materialize_to_parquet

ALL_LEVELS = ClassificationProblem(ALL_LEVEL_FEATURES, CASE_KEY, "grievous")


def _with_odds_ratios(
    level_counts_df: DataFrame, totals_df: DataFrame, classifier: ClassifierModel
) -> DataFrame:
    spark = level_counts_df.sparkSession
    model = classifier.model
    if not isinstance(model, LogisticModel):
        return level_counts_df.unionByName(totals_df).withColumn(
            "odds_ratio", F.lit(None).cast("double")
        )
    odds_ratios = np.exp(model.coefficients)
    slot_odds_df = spark.createDataFrame(
        pa.table({"slot": np.arange(len(odds_ratios)), "odds_ratio": odds_ratios})
    )
    level_odds_df = (
        classifier.preprocessor.slots.vocabulary(spark)
        .join(slot_odds_df, "slot")
        .drop("slot")
    )
    return level_counts_df.join(level_odds_df, ["feature", "level"]).unionByName(
        totals_df.withColumn("odds_ratio", F.exp(F.lit(model.intercept)))
    )


def grievous_level_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 0.2
) -> DataFrame:
    """Estimate every level's odds ratio, including home areas, in one class-weighted regression.

    Every level seen in the training years is one-hot encoded, however rare. Regularisation
    (stronger for smaller ``c``) shrinks rare levels towards a ratio of 1. The ``intercept`` row
    holds the baseline odds, with all indicators at zero. Ratios are null if a class is absent.
    Writes the ``model`` for ``ClassifierModel.load``.
    """
    features = ALL_LEVELS.features.one_hot
    train_df = read_labelled_cases(spark, data_dir).filter(is_training_year())
    cases_df = materialize_to_parquet(
        train_df.select(*CASE_KEY, grievous().alias("grievous"), *features)
    )
    classifier = Classifier(ALL_LEVELS, Logistic(c), CLASS_WEIGHTS).fit(cases_df)
    classifier.save(Outputs(spark, "grievous_level_odds", output_dir).path("model"))

    count_exprs = [
        F.count("*").alias("cases"),
        F.expr("count_if(grievous = 1) AS grievous_cases"),
    ]
    levels_df = levels(cases_df, features, ["grievous"]).filter(
        F.col("level").isNotNull()
    )
    intercept_cols = [
        F.lit("intercept").alias("feature"),
        F.lit(None).cast("string").alias("level"),
    ]
    totals_df = cases_df.select(*intercept_cols, *count_exprs)
    return _with_odds_ratios(
        levels_df.groupBy("feature", "level").agg(*count_exprs), totals_df, classifier
    )
