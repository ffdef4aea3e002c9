"""DuckDB reference SQL for the :mod:`kerbside.plans.splits` jobs without random sampling."""

from kerbside.plans.inputs_sql import LABELLED_CASES

STRATIFIED_FOLDS = f"""
SELECT case_id, casualty_severity,
    (5 * (row_number() OVER (PARTITION BY casualty_severity ORDER BY case_id) - 1)
        // count(*) OVER (PARTITION BY casualty_severity))::INT AS fold
FROM ({LABELLED_CASES})
"""

CLASS_WEIGHTS = f"""
SELECT case_id, casualty_severity, n / (classes * class_size) AS balanced_weight,
    CASE casualty_severity WHEN 'Fatal' THEN (n - class_size) / class_size ELSE 1 END
        AS fatal_weight,
    CASE casualty_severity WHEN 'Slight' THEN 1 ELSE slight / (n - slight) END AS grievous_weight
FROM (
    SELECT *, count(*) OVER () AS n, count(DISTINCT casualty_severity) OVER () AS classes,
        count(*) OVER (PARTITION BY casualty_severity) AS class_size,
        count(*) FILTER (casualty_severity = 'Slight') OVER () AS slight
    FROM ({LABELLED_CASES}))
"""
