"""DuckDB reference SQL for the exact results of :mod:`kerbside.plans.profiles`."""

from kerbside.domain import FEATURE_CATEGORIES, MAIN_WEATHER, NUMERIC_FEATURES
from kerbside.plans.inputs_sql import (
    CASE_MEASURES,
    CASE_QUANTITIES,
    CASE_STRING_COLUMNS,
    CASES,
    LABELLED_CASES,
    expand_template,
    unpivot_sql,
)

_COLUMNS = (
    "case_id",
    "accident_year",
    "accident_date",
    *CASE_STRING_COLUMNS,
    *CASE_QUANTITIES,
    *CASE_MEASURES,
)

_COLUMN_PROFILE = """
SELECT '@' AS column_name, replace(lower(typeof(any_value(@))), 'varchar', 'string') AS data_type,
    count(DISTINCT @) AS distinct_count, count(*) - count(@) AS missing_count,
    100 * missing_count / count(*) AS missing_percent
FROM known"""

MISSINGNESS_PROFILE = f"""
WITH known AS MATERIALIZED ({CASES})
SELECT *, row_number() OVER (ORDER BY missing_count, column_name)::INT AS place
FROM ({expand_template(_COLUMN_PROFILE, _COLUMNS, " UNION ALL ")}) WHERE missing_count > 0
"""

_CELLS = "SELECT case_id, '@' AS name, @ IS NULL AS is_gap FROM known"

DROP_SPARSE_COLUMNS = f"""
WITH known AS MATERIALIZED ({CASES})
SELECT case_id, count(*)::INT AS kept_columns, (count(*) FILTER (is_gap))::INT AS gap_count,
    min(name) FILTER (is_gap) AS first_gap, gap_count = 0 AS is_complete
FROM (
    SELECT * FROM ({expand_template(_CELLS, _COLUMNS, " UNION ALL ")})
    QUALIFY 10 * sum(is_gap::INT) OVER (PARTITION BY name) < 3 * count(*) OVER (PARTITION BY name))
GROUP BY case_id
"""

CATEGORY_FREQUENCIES = f"""
WITH known AS MATERIALIZED ({CASES})
SELECT feature, level, count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM ({unpivot_sql("known", FEATURE_CATEGORIES, "case_id")})
WHERE level IS NOT NULL GROUP BY feature, level
"""

CLASS_COUNTS = """
SELECT scope, district_code, casualty_severity, count(*) AS cases,
    (sum(count(*)) OVER (PARTITION BY scope, district_code))::BIGINT AS total,
    cases / total AS share
FROM (
    SELECT 'district' AS scope, district_code, casualty_severity FROM cyclist_cases
    UNION ALL SELECT 'all', NULL, casualty_severity FROM cyclist_cases)
WHERE casualty_severity IN ('Fatal', 'Serious', 'Slight')
GROUP BY scope, district_code, casualty_severity
"""

CLASS_CONDITIONAL_SHARES = f"""
WITH known AS MATERIALIZED ({LABELLED_CASES})
SELECT feature, level, max(share) FILTER (casualty_severity = 'Fatal') AS fatal_share,
    max(share) FILTER (casualty_severity = 'Serious') AS serious_share,
    max(share) FILTER (casualty_severity = 'Slight') AS slight_share
FROM (
    SELECT feature, level, casualty_severity,
        count(*) / sum(count(*)) OVER (PARTITION BY feature, casualty_severity) AS share
    FROM ({unpivot_sql("known", FEATURE_CATEGORIES, "casualty_severity")})
    WHERE level IS NOT NULL GROUP BY feature, level, casualty_severity)
GROUP BY feature, level
"""

CLASS_CONDITIONAL_HISTOGRAMS = f"""
WITH known AS MATERIALIZED ({LABELLED_CASES}),
ranged AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM ({unpivot_sql("known", [*NUMERIC_FEATURES, *MAIN_WEATHER], "fatality", "x")}) WHERE x IS NOT NULL),
binned AS (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(floor(20 * (x - lo) / (hi - lo) + 1e-9), 19)::INT
        END AS bin_no
    FROM ranged)
SELECT feature, fatality, bin_no, round(lo + bin_no * (hi - lo) / 20, 9) AS bin_start,
    count(*) AS cases, count(*) / sum(count(*)) OVER (PARTITION BY feature, fatality) AS share
FROM binned GROUP BY feature, fatality, bin_no, lo, hi
"""
