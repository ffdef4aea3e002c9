"""DuckDB SQL for :mod:`kerbside.plans.matrices`, excluding rows that need random imputation."""

from kerbside.ml import feature_sets
from kerbside.ml.feature_sets import FeatureSet
from kerbside.plans.casualties_sql import MODELLING_TABLE_ALL, MODELLING_TABLE_COMPLETE
from kerbside.plans.inputs_sql import expand_template, minmax_scale_sql, target_encoded
from kerbside.plans.preparation_sql import (
    PROXY_TYPE,
    impute_cycle_engine_sql,
    impute_median_sql,
)

_SEVERITY = feature_sets.SEVERITY_FEATURES
_GRIEVOUS = feature_sets.GRIEVOUS_FEATURES
_ONE_HOT = feature_sets.FATALITY_ONE_HOT_FEATURES
_TARGET = feature_sets.FATALITY_TARGET_FEATURES
_IMPUTED = feature_sets.FATALITY_IMPUTED_FEATURES

_LABELLED = f"SELECT * FROM ({MODELLING_TABLE_ALL}) WHERE fatality IS NOT NULL"


def _scaled_quantities_sql(features: FeatureSet) -> str:
    return expand_template(minmax_scale_sql("@") + " AS @", features.quantities)


def _indicators(features: FeatureSet) -> str:
    return ", ".join(
        f"({feature} = '{level}')::INT AS {name}"
        for name, feature, level in features.indicators
    )


def _all_not_null_sql(columns: list[str]) -> str:
    return expand_template("@ IS NOT NULL", columns, " AND ")


GRIEVOUS_FEATURE_MATRIX = f"""
SELECT accident_index, casualty_reference, accident_year, grievous, {_scaled_quantities_sql(_GRIEVOUS)},
    {_indicators(_GRIEVOUS)}
FROM ({_LABELLED}) WHERE {_all_not_null_sql([*_GRIEVOUS.inputs, "speed_limit"])}
"""

FATALITY_ONE_HOT_MATRIX = f"""
SELECT accident_index, casualty_reference, accident_year, fatality, {_scaled_quantities_sql(_ONE_HOT)},
    {expand_template("@", _ONE_HOT.flags)}, {_indicators(_ONE_HOT)}
FROM ({MODELLING_TABLE_COMPLETE})
"""

FATALITY_TARGET_MATRIX = f"""
SELECT accident_index, casualty_reference, fatality, {_scaled_quantities_sql(_TARGET)},
    {expand_template(target_encoded("complete.@") + " AS @", _TARGET.target_encoded)}
FROM ({MODELLING_TABLE_COMPLETE}) complete
"""


def _impute_and_scale_sql(age_group_key: str) -> str:
    """Return SQL for labelled casualties with numerics imputed and scaled by pre-imputation range."""
    min_expr, max_expr = (
        f"{agg}(@) FILTER (accident_year < 2022) OVER ()" for agg in ("min", "max")
    )
    scale_template = f"(filled_@ - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1) AS @"
    return f"""
    SELECT * REPLACE ({expand_template(scale_template, _SEVERITY.quantities)})
    FROM (
        SELECT * REPLACE ({impute_cycle_engine_sql("engine_capacity_cc")} AS engine_capacity_cc),
            {impute_median_sql("age_of_casualty", age_group_key)} AS filled_age_of_casualty,
            {impute_median_sql("age_of_driver", "vehicle_type")} AS filled_age_of_driver,
            {impute_cycle_engine_sql(impute_median_sql("engine_capacity_cc", PROXY_TYPE))}
                AS filled_engine_capacity_cc
        FROM ({_LABELLED}))"""


SEVERITY_ROWS_WITHOUT_RANDOM_IMPUTATION = f"""
SELECT accident_index, casualty_reference, casualty_severity, 0 AS drawn_count,
    {expand_template("@", _SEVERITY.quantities)}, {_indicators(_SEVERITY)}
FROM ({_impute_and_scale_sql("towing_and_articulation")}) WHERE {_all_not_null_sql(_SEVERITY.categories)}
"""

FATALITY_ROWS_WITHOUT_RANDOM_IMPUTATION = f"""
SELECT accident_index, casualty_reference, fatality, 0 AS drawn_count,
    {expand_template("@", _IMPUTED.quantities)},
    CASE WHEN engine_capacity_cc + 1e-7 > 0 THEN ln(engine_capacity_cc + 1e-7) END
        AS log_engine_capacity_cc,
    {expand_template("@", _IMPUTED.flags)}, {_indicators(_IMPUTED)}
FROM ({_impute_and_scale_sql("'everyone'")}) WHERE {_all_not_null_sql(_IMPUTED.categories)}
"""
