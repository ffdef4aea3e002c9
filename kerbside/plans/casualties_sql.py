"""DuckDB reference queries for :mod:`kerbside.plans.casualties`.

These queries select the counterpart by brute force, ranking every cyclist-candidate pair.
"""

from kerbside.domain import (
    CASUALTY_COLUMNS,
    MAIN_WEATHER,
    NUMERIC_FEATURES,
    SITE_CATEGORIES,
    VEHICLE_COLUMNS,
)
from kerbside.functions.flags import RISK_FLAGS
from kerbside.plans.casualties import (
    CLEAN_STRING_COLUMNS,
    MODEL_STRING_COLUMNS,
    REPORT_STRING_COLUMNS,
)
from kerbside.plans.inputs_sql import (
    CLASSES,
    ISO_DATE_PATTERN,
    expand_template,
    nullify_nan,
    nullify_missing_text,
    unpivot_sql,
    parse_hour_sql,
    cast_if_matches,
    parse_number_sql,
)

VEHICLE_SUBTYPE = """
CASE WHEN upper(vehicle_type) IN
        ('VAN / GOODS 3.5 TONNES MGW OR UNDER', 'MINIBUS (8 - 16 PASSENGER SEATS)') THEN '4. Van'
    WHEN contains(upper(vehicle_type), 'GOODS') THEN '1. HGV'
    WHEN upper(vehicle_type) = 'AGRICULTURAL VEHICLE' THEN '2. Agricultural vehicle'
    WHEN upper(vehicle_type) = 'BUS OR COACH (17 OR MORE PASS SEATS)' THEN '3. Bus'
    WHEN contains(upper(vehicle_type), 'CAR') THEN '5. Car'
    WHEN contains(upper(vehicle_type), 'MOTORCYCLE') THEN '6. Motorbike'
    WHEN upper(vehicle_type) = 'PEDAL CYCLE' THEN '7. Bike'
    ELSE '8. Unknown' END"""

_PERIOD_START = f"({parse_hour_sql('own.accident_time')} // 4 * 4)"
TIME_PERIOD = f"{_PERIOD_START} || ':00 - ' || ({_PERIOD_START} + 4) || ':00'"

IS_COUNTERPART = """
row_number() OVER (
    PARTITION BY own.accident_index, own.casualty_reference
    ORDER BY vehicle_subtype, other.vehicle_reference, other.casualty_reference NULLS FIRST) = 1"""


def pairs(extract_table: str) -> str:
    """Build a FROM clause joining each cyclist (``own``) to every candidate (``other``)."""
    return f"""
    (SELECT * FROM {extract_table} WHERE vehicle_type = 'Pedal cycle' AND casualty_reference IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY accident_index, casualty_reference ORDER BY vehicle_reference) = 1) own
    JOIN (SELECT DISTINCT *, {VEHICLE_SUBTYPE} AS vehicle_subtype FROM {extract_table}) other
    ON own.accident_index = other.accident_index AND (other.number_of_vehicles = 1 OR (
        other.number_of_vehicles > 1
        AND other.casualty_reference IS DISTINCT FROM own.casualty_reference))"""


COUNTERPART_CANDIDATES = f"""
SELECT own.accident_index, own.casualty_reference,
    other.vehicle_reference AS candidate_vehicle_reference,
    other.casualty_reference AS candidate_casualty_reference, vehicle_subtype
FROM {pairs("cycle_extract")}
"""

CASUALTY_SURROGATE_IDS = """
SELECT *, row_number() OVER (ORDER BY accident_index, casualty_reference) - 1 AS case_no
FROM (
    SELECT DISTINCT accident_index, casualty_reference FROM cycle_extract
    WHERE vehicle_type = 'Pedal cycle' AND casualty_reference IS NOT NULL)
"""

_MONTH = f"month({cast_if_matches('own.accident_date_x', ISO_DATE_PATTERN, 'DATE')})"

CYCLIST_CASUALTY_TABLE = f"""
SELECT own.accident_index, own.casualty_reference, other.vehicle_reference AS counterpart_reference,
    own.accident_year, own.longitude_x AS longitude, own.latitude_x AS latitude, own.accident_time,
    {TIME_PERIOD} AS time_period,
    CASE WHEN {_MONTH} IN (3, 4, 5) THEN 'spring' WHEN {_MONTH} IN (6, 7, 8) THEN 'summer'
        WHEN {_MONTH} IN (9, 10, 11) THEN 'autumn' WHEN {_MONTH} IN (12, 1, 2) THEN 'winter'
    END AS season,
    {expand_template("own.@", ["speed_limit", *SITE_CATEGORIES, *MAIN_WEATHER, *CASUALTY_COLUMNS])},
    vehicle_subtype, {expand_template("other.@", VEHICLE_COLUMNS)}
FROM {pairs("cycle_extract")}
QUALIFY {IS_COUNTERPART}
"""

CLEAN_CASUALTY_TABLE = f"""
SELECT * REPLACE (
    CASE vehicle_type WHEN 'Pedal cycle' THEN 'Undefined' ELSE propulsion_code END
        AS propulsion_code,
    coalesce(junction_control, 'Not at or within 20 metres of junction') AS junction_control)
FROM (
    SELECT accident_index, casualty_reference, accident_year,
        {expand_template(nullify_nan("@") + " AS @", ["longitude", "latitude"])},
        {expand_template("nullif(" + parse_number_sql("@") + ", -1) AS @", NUMERIC_FEATURES)},
        {expand_template(nullify_missing_text("@::VARCHAR") + " AS @", CLEAN_STRING_COLUMNS)}
    FROM ({CYCLIST_CASUALTY_TABLE}))
"""

_FLAG_CONDITIONS = {
    "morning": "accident_hour BETWEEN 0 AND 12",
    "evening": "accident_hour BETWEEN 16 AND 22",
    "casualty_imd_decile_lessdeprived": "casualty_imd_decile LIKE '%Le%'",
    "casualty_imd_decile_moredeprived": "casualty_imd_decile LIKE '%Mo%'",
    "driver_imd_decile_lessdeprived": "driver_imd_decile LIKE '%Le%'",
    "driver_imd_decile_moredeprived": "driver_imd_decile LIKE '%Mo%'",
    "turning_left_or_right": "vehicle_manoeuvre LIKE '%Turning%'",
    "poor_lighting": "regexp_matches(light_conditions, 'lights un|no lighting')",
    "raining_no_high_wind": "weather_conditions = 'Raining no high winds'",
    "high_wind_or_fog": "regexp_matches(weather_conditions, '[+] high winds|Fog|Other')",
}

MODELLING_TABLE_ALL = f"""
SELECT accident_index, casualty_reference, accident_year,
    CASE WHEN casualty_severity IN {CLASSES} THEN (casualty_severity = 'Fatal')::INT END
        AS fatality,
    CASE WHEN casualty_severity IN {CLASSES} THEN (casualty_severity <> 'Slight')::INT END
        AS grievous,
    {expand_template("@", [*NUMERIC_FEATURES, *MODEL_STRING_COLUMNS])}, {parse_hour_sql("accident_time")} AS accident_hour,
    {", ".join(f"coalesce({condition}, false)::INT AS {name}" for name, condition in _FLAG_CONDITIONS.items())}
FROM ({CLEAN_CASUALTY_TABLE})
"""


def _complete_cases_sql(source_sql: str, string_cols: tuple[str, ...]) -> str:
    is_car = "vehicle_type IN ('Car', 'Unknown vehicle type (self rep only)')"
    return f"""
    SELECT *, ln(engine_capacity_cc + 1e-7) AS log_engine_capacity_cc
    FROM (
        SELECT * REPLACE (
            CASE vehicle_type WHEN 'Pedal cycle' THEN 6.5e-4 * coalesce(
                median(engine_capacity_cc) FILTER ({is_car}) OVER (),
                median(engine_capacity_cc) OVER ())
            ELSE engine_capacity_cc END AS engine_capacity_cc)
        FROM ({source_sql})
        WHERE casualty_severity IN {CLASSES} AND {expand_template("@ IS NOT NULL", string_cols, " AND ")})
    WHERE engine_capacity_cc + 1e-7 > 0 AND age_of_casualty + age_of_driver IS NOT NULL"""


MODELLING_TABLE_COMPLETE = f"""
SELECT accident_index, casualty_reference, accident_year, fatality, {expand_template("@", NUMERIC_FEATURES)},
    log_engine_capacity_cc, {expand_template("@", [*MODEL_STRING_COLUMNS, "accident_hour", *RISK_FLAGS])}
FROM ({_complete_cases_sql(MODELLING_TABLE_ALL, MODEL_STRING_COLUMNS)})
"""

FATALITY_FEATURE_REPORT = f"""
WITH complete AS MATERIALIZED (
    SELECT *, (casualty_severity = 'Fatal')::INT AS fatality
    FROM ({_complete_cases_sql(CLEAN_CASUALTY_TABLE, REPORT_STRING_COLUMNS)}))
SELECT feature, fatality, left(level, 20) AS level, count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY feature, fatality) AS share
FROM ({unpivot_sql("complete", REPORT_STRING_COLUMNS, "fatality")}) GROUP BY 1, 2, 3
UNION ALL BY NAME
SELECT feature, fatality, count(*) AS cases, min(x) AS smallest, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS largest
FROM ({unpivot_sql("complete", [*NUMERIC_FEATURES, "log_engine_capacity_cc"], "fatality", "x")})
GROUP BY 1, 2
"""
