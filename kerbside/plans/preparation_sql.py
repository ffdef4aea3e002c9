"""DuckDB reference SQL for the :mod:`kerbside.plans.preparation` jobs without random sampling."""

from kerbside.domain import FEATURE_CATEGORIES, MAIN_WEATHER, NUMERIC_FEATURES
from kerbside.plans.inputs_sql import (
    CASES,
    TRAINING_CASES,
    expand_template,
    unpivot_sql,
    minmax_scale_sql,
    smoothed_encoding_sql,
    target_encoded,
)

PROXY_TYPE = """
CASE vehicle_type
    WHEN 'Agricultural vehicle' THEN 'Goods over 3.5t. and under 7.5t'
    WHEN 'Goods vehicle - unknown weight' THEN 'Goods over 3.5t. and under 7.5t'
    WHEN 'Electric motorcycle' THEN 'Motorcycle 50cc and under'
    WHEN 'Motorcycle - unknown cc' THEN 'Motorcycle 125cc and under'
    WHEN 'Unknown vehicle type (self rep only)' THEN 'Car'
    ELSE vehicle_type END"""

FEATURE_MEDIANS = f"""
WITH training AS MATERIALIZED ({TRAINING_CASES}),
grouped AS (
    SELECT 'age_of_casualty' AS feature, towing_and_articulation AS group_level,
        age_of_casualty AS x FROM training
    UNION ALL SELECT 'age_of_driver', vehicle_type, age_of_driver FROM training
    UNION ALL SELECT 'engine_capacity_cc', {PROXY_TYPE}, engine_capacity_cc FROM training)
SELECT feature, group_level, count(x) AS value_count, median(x) AS median_value
FROM grouped WHERE group_level IS NOT NULL GROUP BY feature, group_level
UNION ALL {expand_template("SELECT '@', NULL, count(@), median(@) FROM training", NUMERIC_FEATURES, " UNION ALL ")}
"""


def _training_median_sql(column: str, condition: str = "true", window: str = "") -> str:
    return f"median({column}) FILTER (accident_year < 2022 AND {condition}) OVER ({window})"


def impute_median_sql(column: str, group_expr: str) -> str:
    """Build SQL to fill nulls with the group's training median, falling back to the global one."""
    group_median = _training_median_sql(
        column, f"{group_expr} IS NOT NULL", f"PARTITION BY {group_expr}"
    )
    return f"coalesce({column}, {group_median}, {_training_median_sql(column)})"


def impute_cycle_engine_sql(capacity_expr: str) -> str:
    """Build SQL to derive an equivalent engine capacity for pedal cycles from training medians.

    Other vehicle types use ``capacity_expr``.
    """
    car_median = _training_median_sql("engine_capacity_cc", f"{PROXY_TYPE} = 'Car'")
    cycle_capacity = (
        f"6.5e-4 * coalesce({car_median}, {_training_median_sql('engine_capacity_cc')})"
    )
    return f"CASE vehicle_type WHEN 'Pedal cycle' THEN {cycle_capacity} ELSE {capacity_expr} END"


IMPUTE_GROUPED_MEDIANS = f"""
SELECT case_id,
    {impute_median_sql("age_of_casualty", "towing_and_articulation")} AS age_of_casualty,
    {impute_median_sql("age_of_driver", "vehicle_type")} AS age_of_driver,
    {impute_cycle_engine_sql(impute_median_sql("engine_capacity_cc", PROXY_TYPE))} AS engine_capacity_cc,
    {expand_template("(known.@ IS NULL)::INT", NUMERIC_FEATURES, " + ")} AS filled_count
FROM ({CASES}) known
"""

_SCALED = (*NUMERIC_FEATURES, *MAIN_WEATHER)

MINMAX_SCALE_FEATURES = f"""
SELECT case_id, {expand_template("@", _SCALED)},
    CASE WHEN engine_capacity_cc + 1e-7 > 0 THEN ln(engine_capacity_cc + 1e-7) END
        AS log_engine_capacity_cc,
    longitude, latitude
FROM (SELECT * REPLACE ({expand_template(minmax_scale_sql("@") + " AS @", _SCALED)}) FROM ({CASES}))
"""

CATEGORY_VOCABULARY = f"""
WITH training AS MATERIALIZED ({TRAINING_CASES})
SELECT feature, level, feature || '_' || level AS indicator_name,
    (row_number() OVER (ORDER BY feature || '_' || level, feature) - 1)::INT AS slot
FROM ({unpivot_sql("training", FEATURE_CATEGORIES, "case_id")})
WHERE level IS NOT NULL GROUP BY feature, level
"""

ONE_HOT_ENCODE_CASES = f"""
WITH known AS MATERIALIZED ({CASES}), slots AS MATERIALIZED ({CATEGORY_VOCABULARY})
SELECT case_id, (SELECT count(*) FROM slots)::INT AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (count(level) - count(slot))::INT AS unseen_count
FROM ({unpivot_sql("known", FEATURE_CATEGORIES, "case_id")}) LEFT JOIN slots USING (feature, level)
GROUP BY case_id
"""

TARGET_ENCODING_TABLE = f"""
WITH training AS MATERIALIZED (
    SELECT *, avg(fatality) OVER () AS p FROM ({TRAINING_CASES}) WHERE fatality IS NOT NULL)
SELECT feature, level, count(*) AS cases, avg(fatality) AS fatal_rate,
    {smoothed_encoding_sql("cases", "fatal_rate", "p")} AS encoding
FROM ({unpivot_sql("training", FEATURE_CATEGORIES, "fatality, p")}) GROUP BY feature, level, p
"""

TARGET_ENCODE_AREAS = f"""
SELECT case_id, {target_encoded("district_code")} AS district_encoding,
    {target_encoded("lsoa_of_casualty")} AS casualty_area_encoding,
    {target_encoded("lsoa_of_driver")} AS driver_area_encoding
FROM ({CASES})
"""
