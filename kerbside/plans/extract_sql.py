"""DuckDB reference queries for :mod:`kerbside.plans.extract`."""

from kerbside.plans.casualties_sql import VEHICLE_SUBTYPE
from kerbside.plans.inputs_sql import expand_template

COLLISION_SUMMARY_AUDIT = """
SELECT accident_index, max(number_of_vehicles) AS declared_vehicles,
    count(DISTINCT vehicle_reference) AS observed_vehicles,
    count(DISTINCT casualty_reference) AS casualty_count,
    declared_vehicles IS DISTINCT FROM observed_vehicles AS is_mismatch,
    casualty_count > 1 AS is_multi_casualty
FROM cycle_extract GROUP BY accident_index
"""

MULTI_CASUALTY_SHAPES = f"""
WITH mixes AS (
    SELECT accident_index, string_agg(subtype, ', ' ORDER BY subtype) AS vehicle_mix
    FROM (
        SELECT accident_index, min({VEHICLE_SUBTYPE}) AS subtype
        FROM cycle_extract GROUP BY accident_index, vehicle_reference)
    GROUP BY accident_index)
SELECT vehicle_mix, casualty_count, count(*) AS collision_count,
    min(accident_index) AS example_index
FROM mixes JOIN ({COLLISION_SUMMARY_AUDIT}) USING (accident_index)
WHERE is_multi_casualty GROUP BY vehicle_mix, casualty_count
"""

LARGEST_COLLISIONS = """
SELECT district_code, row_number() OVER (
        PARTITION BY district_code ORDER BY casualty_count DESC, vehicle_count DESC, accident_index
    )::INT AS place,
    accident_index, casualty_count, vehicle_count
FROM (
    SELECT district_code, accident_index, count(DISTINCT casualty_reference) AS casualty_count,
        count(DISTINCT vehicle_reference) AS vehicle_count
    FROM cycle_extract GROUP BY district_code, accident_index)
QUALIFY place <= 5
"""

_NULLIFY_CSV_MISSING = "nullif(nullif(@, ''), 'NA')"
_LABELS = (
    "carriageway_hazards",
    "vehicle_type",
    "engine_capacity_cc",
    "casualty_severity",
)

EXTRACT_CSV_ROUND_TRIP = f"""
SELECT {expand_template(_NULLIFY_CSV_MISSING, ["accident_index"])} AS accident_index, vehicle_reference,
    casualty_reference, longitude_x AS longitude, latitude_x AS latitude,
    {expand_template(_NULLIFY_CSV_MISSING, ["accident_date_x"])} AS accident_date,
    {expand_template(_NULLIFY_CSV_MISSING, ["accident_time"])} AS accident_time, speed_limit,
    {expand_template(_NULLIFY_CSV_MISSING + " AS @", _LABELS)}, t2m, {expand_template(_NULLIFY_CSV_MISSING, ["site_note"])} AS site_note
FROM cycle_extract
"""
