"""DuckDB reference SQL for the results of :mod:`kerbside.plans.registers`."""

from kerbside.domain import (
    CASUALTY_CATEGORIES,
    CASUALTY_COLUMNS,
    MAIN_WEATHER,
    SITE_CATEGORIES,
    VEHICLE_CATEGORIES,
    VEHICLE_COLUMNS,
    WEATHER_MEASURES,
)
from kerbside.plans.casualties_sql import IS_COUNTERPART, TIME_PERIOD, pairs
from kerbside.plans.inputs_sql import (
    TIME_PATTERN,
    expand_template,
    unpivot_sql,
    parse_hour_sql,
    cast_if_matches,
    parse_integer_sql,
    parse_number_sql,
)

_DECODED = """coalesce((
    SELECT code_label FROM code_labels WHERE variable_name = '@' AND code_value = coded.@::VARCHAR
    ORDER BY entry_no LIMIT 1), coded.@::VARCHAR)"""


def _decode_register_sql(table: str, columns: tuple[str, ...]) -> str:
    decode_exprs = expand_template(f"{_DECODED} AS @", columns)
    return (
        f"SELECT * REPLACE ({decode_exprs}) FROM (SELECT DISTINCT * FROM {table}) coded"
    )


def _dst_transition_sql(month: int) -> str:
    last_day = f"make_date(year(local_time), {month}, 31)"
    return f"({last_day} - dayofweek({last_day})::INT + TIME '02:00')"


DECODED_VEHICLES = _decode_register_sql("vehicles", VEHICLE_COLUMNS[:-1])
DECODED_CASUALTIES = _decode_register_sql("casualties", CASUALTY_COLUMNS[:-1])

_COORDINATES = ("location_easting", "location_northing", "longitude", "latitude")

# British Summer Time (UTC+1) runs from the last Sunday in March to the last Sunday in October.
_ACCIDENTS = f"""
SELECT *, CASE
    WHEN local_time >= {_dst_transition_sql(3)} AND local_time < {_dst_transition_sql(10)}
    THEN local_time - INTERVAL 1 HOUR ELSE local_time END AS occurred_at
FROM (
    SELECT *, accident_date + {cast_if_matches("accident_time", TIME_PATTERN, "TIME")} AS local_time
    FROM (
        SELECT * REPLACE (
            {expand_template(parse_number_sql("@") + " AS @", _COORDINATES)},
            {parse_integer_sql("speed_limit", "INT")} AS speed_limit,
            CASE WHEN regexp_full_match(accident_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                THEN try_strptime(accident_date, '%d/%m/%Y')::DATE END AS accident_date)
        FROM ({_decode_register_sql("accidents", ("speed_limit", *SITE_CATEGORIES))})))
"""

FORMAT_ACCIDENTS = f"""
SELECT accident_index, accident_year, district_code, {expand_template("@", _COORDINATES)}, accident_date,
    accident_time, occurred_at, number_of_vehicles, speed_limit, {expand_template("@", SITE_CATEGORIES)}
FROM ({_ACCIDENTS})
"""

_JOINED = f"""
({_ACCIDENTS}) a JOIN ({DECODED_VEHICLES}) v USING (accident_index)
LEFT JOIN ({DECODED_CASUALTIES}) c USING (accident_index, vehicle_reference)
"""

JOIN_DECODED_REGISTERS = f"""
SELECT accident_index, vehicle_reference, casualty_reference,
    a.accident_year AS accident_year_accidents, v.accident_year AS accident_year_vehicles,
    c.accident_year AS accident_year_casualties, district_code, accident_date, accident_time,
    number_of_vehicles, speed_limit,
    {expand_template("@", [*SITE_CATEGORIES, *VEHICLE_CATEGORIES, *CASUALTY_CATEGORIES])}
FROM {_JOINED}
"""
JOIN_BUCKETED_REGISTERS = JOIN_DECODED_REGISTERS

COUNTERPART_FATALITY_BY_PERIOD = f"""
WITH joined AS MATERIALIZED ({JOIN_DECODED_REGISTERS})
SELECT vehicle_subtype, time_period, count(*) AS casualty_count,
    count(*) FILTER (casualty_severity = 'Fatal') AS fatal_count,
    fatal_count / casualty_count AS fatal_share
FROM (
    SELECT vehicle_subtype, {TIME_PERIOD} AS time_period, own.casualty_severity
    FROM {pairs("joined")} QUALIFY {IS_COUNTERPART})
GROUP BY vehicle_subtype, time_period
"""


def _codes(table: str, columns: tuple[str, ...]) -> str:
    return unpivot_sql(
        f"(SELECT DISTINCT * FROM {table})", columns, f"'{table}' AS register"
    )


UNDECODED_CODES = f"""
SELECT register AS register_name, feature AS column_name, level AS code_value,
    CASE WHEN entry_no IS NULL THEN 'no_entry' ELSE 'null_label' END AS reason,
    count(*) AS row_count
FROM (
    {_codes("accidents", SITE_CATEGORIES)} UNION ALL {_codes("vehicles", VEHICLE_CATEGORIES)}
    UNION ALL {_codes("casualties", CASUALTY_CATEGORIES)})
LEFT JOIN (
    SELECT * FROM code_labels
    QUALIFY row_number() OVER (PARTITION BY variable_name, code_value ORDER BY entry_no) = 1
) ON variable_name = feature AND code_value = level
WHERE level IS NOT NULL AND code_label IS NULL
GROUP BY 1, 2, 3, 4
"""

JOIN_KEY_VIOLATIONS = """
SELECT violation, accident_index, count(*) AS row_count FROM (
    SELECT 'repeated_accident' AS violation, accident_index
    FROM accidents SEMI JOIN vehicles USING (accident_index)
    QUALIFY count(*) OVER (PARTITION BY accident_index) > 1
    UNION ALL SELECT 'repeated_vehicle', accident_index
    FROM vehicles SEMI JOIN casualties USING (accident_index, vehicle_reference)
    QUALIFY count(*) OVER (PARTITION BY accident_index, vehicle_reference) > 1
    UNION ALL SELECT 'accident_without_vehicle', accident_index
    FROM accidents ANTI JOIN vehicles USING (accident_index)
    UNION ALL SELECT 'vehicle_without_accident', accident_index
    FROM vehicles ANTI JOIN accidents USING (accident_index)
    UNION ALL SELECT 'casualty_without_vehicle', accident_index
    FROM casualties ANTI JOIN vehicles USING (accident_index, vehicle_reference))
GROUP BY violation, accident_index
"""

_LOCATED = f"""
SELECT accident_index, accident_date AS reading_date, {parse_hour_sql("accident_time")} AS reading_hour,
    floor(latitude / 0.25)::BIGINT AS cell_y, floor(longitude / 0.25)::BIGINT AS cell_x
FROM ({_ACCIDENTS})
"""
_READINGS = "(SELECT DISTINCT *, true AS is_reading FROM weather_hours)"
_WEATHER = "count(is_reading) AS reading_count, " + expand_template(
    "round(avg(@) FILTER (NOT isnan(@) AND @ <> -999), 9) AS @", WEATHER_MEASURES
)

COLLISION_WEATHER_DAILY = f"""
SELECT accident_index, reading_date AS accident_date, cell_y, cell_x, {_WEATHER}
FROM ({_LOCATED}) JOIN {_READINGS} USING (cell_y, cell_x, reading_date)
WHERE accident_index IN (
    SELECT accident_index FROM ({DECODED_VEHICLES}) WHERE vehicle_type = 'Pedal cycle')
GROUP BY 1, 2, 3, 4
"""

COLLISION_WEATHER_HOURLY = f"""
SELECT accident_index, {_WEATHER}
FROM ({_LOCATED}) LEFT JOIN {_READINGS} USING (cell_y, cell_x, reading_date, reading_hour)
GROUP BY accident_index
"""

BUILD_CYCLE_EXTRACT = f"""
SELECT accident_index, vehicle_reference, casualty_reference, a.accident_year, district_code,
    longitude AS longitude_x, latitude AS latitude_x, a.accident_date::VARCHAR AS accident_date_x,
    accident_time, number_of_vehicles, speed_limit,
    {expand_template("@", [*SITE_CATEGORIES, *MAIN_WEATHER, "site_note", *VEHICLE_COLUMNS, *CASUALTY_COLUMNS])}
FROM {_JOINED} JOIN ({COLLISION_WEATHER_DAILY}) USING (accident_index)
"""
