"""Select valid rows from a model score log, in the schema that the metrics expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.domain import SCORE_KEY
from kerbside.functions.missing import is_number
from kerbside.functions.severity import fatality, is_labelled
from kerbside.operators.copies import deduplicate_by_key


def get_fatality_scores(
    score_log_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated ``score`` rows with a known outcome; ``label`` is 1 for a fatal case."""
    valid_df = score_log_df.filter(
        is_labelled("actual_severity") & is_number(F.col("fatal_score"))
    )
    label = fatality("actual_severity").alias("label")
    score = F.col("fatal_score").alias("score")
    return deduplicate_by_key(
        valid_df.select(*SCORE_KEY, "model_name", label, score, *extra_cols), SCORE_KEY
    )


def get_severity_predictions(score_log_df: DataFrame) -> DataFrame:
    """Return deduplicated three-class ``prediction`` rows with a known outcome as ``label``."""
    rename_map = {"actual_severity": "label", "predicted_severity": "prediction"}
    valid_df = score_log_df.filter(
        is_labelled("actual_severity") & is_labelled("predicted_severity")
    )
    predictions_df = valid_df.select(
        *SCORE_KEY, "model_name", *rename_map
    ).withColumnsRenamed(rename_map)
    return deduplicate_by_key(predictions_df, SCORE_KEY)
