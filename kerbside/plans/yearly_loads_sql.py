"""DuckDB SQL equivalents of the jobs in :mod:`kerbside.plans.yearly_loads`."""

from kerbside.plans.inputs_sql import expand_template, parse_number_sql
from kerbside.plans.registers_sql import BUILD_CYCLE_EXTRACT
from kerbside.plans.vehicle_files_sql import LOAD_VEHICLE_YEARS

_NULLIFY_MISSING_TEXT = "CASE WHEN @ NOT IN ('', 'NA') THEN @ END AS @"
_PARSE_NUMBER = parse_number_sql("@") + " AS @"
_SITE_STRING_COLUMNS = ("weather_conditions", "site_note")

LOAD_REGISTER_YEARS = f"""
SELECT register_name, {expand_template(_NULLIFY_MISSING_TEXT, ["accident_index"])}, vehicle_reference, casualty_reference,
    accident_year::BIGINT AS accident_year, coalesce(origin, 'register') AS origin,
    {expand_template(_NULLIFY_MISSING_TEXT, ["district_code"])},
    {expand_template(_PARSE_NUMBER, ["location_easting", "location_northing", "longitude", "latitude"])},
    {expand_template(_NULLIFY_MISSING_TEXT, ["accident_date", "accident_time"])},
    number_of_vehicles::BIGINT AS number_of_vehicles, speed_limit::BIGINT AS speed_limit,
    {expand_template(_NULLIFY_MISSING_TEXT, [*_SITE_STRING_COLUMNS, "vehicle_type", "propulsion_code"])},
    engine_capacity_cc, age_of_driver, age_of_vehicle,
    {expand_template(_NULLIFY_MISSING_TEXT, ["lsoa_of_driver", "casualty_severity"])}, {expand_template(_PARSE_NUMBER, ["age_of_casualty"])},
    {expand_template(_NULLIFY_MISSING_TEXT, ["lsoa_of_casualty"])}
FROM (
    SELECT DISTINCT 'accidents' AS register_name, * FROM accidents
    UNION ALL BY NAME SELECT 'vehicles' AS register_name, * FROM ({LOAD_VEHICLE_YEARS})
    UNION ALL BY NAME SELECT DISTINCT 'casualties' AS register_name, * FROM casualties)
WHERE accident_year BETWEEN 2019 AND 2022
"""

_MEASUREMENTS = ("engine_capacity_cc", "age_of_driver")
_VALUES = (
    "accident_year",
    "vehicle_type",
    "propulsion_code",
    *_MEASUREMENTS,
    "casualty_severity",
)

_COMPARED_EXTRACT = f"""
SELECT accident_index, vehicle_reference, casualty_reference, e.accident_year, e.vehicle_type,
    e.propulsion_code, {expand_template(f"nullif({parse_number_sql('coded.@')}, -1) AS @", _MEASUREMENTS)},
    casualty_severity
FROM ({BUILD_CYCLE_EXTRACT}) e
JOIN (SELECT DISTINCT * FROM vehicles) coded USING (accident_index, vehicle_reference)
"""

REFRESH_CYCLE_EXTRACT = f"""
WITH corrected AS MATERIALIZED (
    SELECT * REPLACE ({expand_template("@::DECIMAL(38, 15)::VARCHAR AS @", _MEASUREMENTS)})
    FROM ({LOAD_VEHICLE_YEARS})),
earlier AS MATERIALIZED ({_COMPARED_EXTRACT}),
later AS MATERIALIZED (WITH vehicles AS (FROM corrected) {_COMPARED_EXTRACT})
SELECT {expand_template("coalesce(later.@, earlier.@) AS @", ["accident_index", "vehicle_reference"])},
    coalesce(later.casualty_reference, earlier.casualty_reference) AS casualty_reference,
    {expand_template("CASE WHEN later.accident_index IS NULL THEN earlier.@ ELSE later.@ END AS @", _VALUES)},
    CASE WHEN earlier.accident_index IS NULL THEN 'inserted'
        WHEN later.accident_index IS NULL THEN 'deleted'
        WHEN {expand_template("earlier.@ IS DISTINCT FROM later.@", _VALUES, " OR ")} THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM earlier FULL JOIN later ON earlier.accident_index = later.accident_index
    AND earlier.vehicle_reference = later.vehicle_reference
    AND earlier.casualty_reference IS NOT DISTINCT FROM later.casualty_reference
"""
