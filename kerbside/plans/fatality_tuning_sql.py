"""DuckDB SQL for the only exactly reproducible result of :mod:`kerbside.plans.fatality_tuning`."""

from kerbside.domain import FEATURE_CATEGORIES
from kerbside.plans.evaluation_sql import F1, CONFUSION_COUNTS, PRECISION
from kerbside.plans.inputs_sql import CASES, unpivot_sql, smoothed_encoding_sql
from kerbside.plans.splits_sql import STRATIFIED_FOLDS

_TRAINING_LABEL_OVER = "(label) FILTER (fold <> held_out) OVER"
_TRAINING_LABEL_OVER_LEVEL = (
    f"{_TRAINING_LABEL_OVER} (PARTITION BY held_out, feature, level)"
)
_ENCODING = smoothed_encoding_sql(
    f"count{_TRAINING_LABEL_OVER_LEVEL}",
    f"avg{_TRAINING_LABEL_OVER_LEVEL}",
    f"avg{_TRAINING_LABEL_OVER} (PARTITION BY held_out)",
)

CROSS_VALIDATE_TARGET_ENCODING = f"""
WITH dealt AS MATERIALIZED (
    SELECT * FROM ({CASES}) JOIN ({STRATIFIED_FOLDS}) USING (case_id, casualty_severity))
SELECT feature, held_out AS fold, side, {CONFUSION_COUNTS}, {PRECISION} AS fatal_precision, {F1} AS f1
FROM (
    SELECT feature, held_out, CASE fold WHEN held_out THEN 'test' ELSE 'train' END AS side, label,
        {_ENCODING} > 0.03 AS alert
    FROM ({unpivot_sql("dealt", FEATURE_CATEGORIES, "fold, fatality AS label")}),
        (SELECT DISTINCT fold AS held_out FROM dealt))
GROUP BY feature, held_out, side
"""
