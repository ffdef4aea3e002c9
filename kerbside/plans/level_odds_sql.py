"""DuckDB SQL for the counts in :mod:`kerbside.plans.level_odds`; SQL cannot fit the odds ratios."""

from kerbside.ml.feature_sets import ALL_LEVEL_FEATURES
from kerbside.plans.inputs_sql import TRAINING_CASES, unpivot_sql

# For each training case, one row per active one-hot indicator plus an intercept row.
CASE_LEVELS = f"""
WITH training AS MATERIALIZED (
    SELECT *, (casualty_severity <> 'Slight')::INT AS grievous
    FROM ({TRAINING_CASES}) WHERE fatality IS NOT NULL)
FROM ({unpivot_sql("training", ALL_LEVEL_FEATURES.one_hot, "case_id, grievous")})
WHERE level IS NOT NULL
UNION ALL SELECT case_id, grievous, 'intercept', NULL FROM training
"""

LEVEL_COUNTS = f"""
SELECT feature, level, count(*) AS cases, sum(grievous)::BIGINT AS grievous_cases
FROM ({CASE_LEVELS}) GROUP BY feature, level
"""
