"""DuckDB SQL equivalents of the jobs in :mod:`kerbside.plans.vehicle_files`."""

from kerbside.domain import VEHICLE_CATEGORIES
from kerbside.plans.inputs_sql import (
    TIME_PATTERN,
    ISO_DATE_PATTERN,
    expand_template,
    cast_if_matches,
    parse_integer_sql,
    parse_number_sql,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_CATEGORIES = expand_template("@", VEHICLE_CATEGORIES)

_LINE_FIELDS = f"""
SELECT file_name, line_no, line_text, field_no, len(fields) AS width,
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
FROM (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_no
    FROM (
        SELECT *, regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1) AS fields
        FROM vehicle_file_lines
        WHERE regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')))
"""

VEHICLE_FILE_SCHEMAS = f"""
WITH named AS (
    SELECT file_name, field_no, text AS raw_name,
        replace(replace(trim(regexp_replace(lower(text), '[^a-z0-9]+', '_', 'g'), '_'),
            '1st', 'first'), '2nd', 'second') AS column_name
    FROM ({_LINE_FIELDS}) WHERE line_no = 1 AND line_text <> ''),
declared AS (
    SELECT variable_name AS column_name, type_name AS declared_type FROM variable_types
    QUALIFY row_number() OVER (PARTITION BY variable_name ORDER BY entry_no) = 1)
SELECT file_name, field_no, raw_name, column_name, declared_type,
    CASE declared_type WHEN 'numeric' THEN 'double' WHEN 'integer' THEN 'bigint'
        WHEN 'logical' THEN 'boolean' WHEN 'date' THEN 'date' WHEN 'datetime' THEN 'timestamp_ntz'
        ELSE 'string' END AS read_as,
    count(*) OVER (PARTITION BY file_name, column_name) > 1 AS is_clash
FROM named LEFT JOIN declared USING (column_name)
"""

_FILE_COLUMNS = (
    "accident_index",
    "vehicle_reference",
    "accident_year",
    *VEHICLE_CATEGORIES,
    "engine_capacity_cc",
    "age_of_driver",
    "age_of_vehicle",
    "lsoa_of_driver",
    "was_checked",
    "checked_on",
    "keyed_at",
    "clerk_note",
)

_TEXT_OF_COLUMN = "max(text) FILTER (column_name = '@' AND text NOT IN ('', 'NA')) AS @"

_TYPED_NUMBERS = f"""
    {parse_number_sql("engine_capacity_cc")} AS engine_capacity_cc,
    {parse_number_sql("age_of_driver")} AS age_of_driver,
    {parse_integer_sql("age_of_vehicle")} AS age_of_vehicle"""

READ_VEHICLE_FILES = f"""
WITH headers AS (
    SELECT file_name, field_no, column_name, count(*) OVER (PARTITION BY file_name) AS width
    FROM ({VEHICLE_FILE_SCHEMAS}) QUALIFY NOT bool_or(is_clash) OVER (PARTITION BY file_name)),
texts AS (
    SELECT file_name, line_no, {expand_template(_TEXT_OF_COLUMN, _FILE_COLUMNS)}
    FROM ({_LINE_FIELDS}) JOIN headers USING (file_name, field_no, width)
    WHERE line_no > 1 GROUP BY file_name, line_no)
SELECT * REPLACE (
    {parse_integer_sql("vehicle_reference")} AS vehicle_reference,
    {parse_integer_sql("accident_year")} AS accident_year, {_TYPED_NUMBERS},
    {cast_if_matches("was_checked", "TRUE|FALSE", "BOOLEAN")} AS was_checked,
    {cast_if_matches("checked_on", ISO_DATE_PATTERN, "DATE")} AS checked_on,
    {cast_if_matches("keyed_at", ISO_DATE_PATTERN + " " + TIME_PATTERN + ":[0-5][0-9]", "TIMESTAMP")} AS keyed_at)
FROM texts
"""

_REGISTER = f"SELECT DISTINCT * REPLACE ({_TYPED_NUMBERS}) FROM vehicles"
_VALUES = (
    f"{_CATEGORIES}, engine_capacity_cc, age_of_driver, age_of_vehicle, lsoa_of_driver"
)


def _latest_records_sql(condition: str) -> str:
    return f"""
    SELECT * REPLACE (try_cast(accident_year AS INT) AS accident_year) FROM ({READ_VEHICLE_FILES})
    WHERE accident_index IS NOT NULL AND vehicle_reference IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY accident_index, vehicle_reference ORDER BY file_name DESC, line_no DESC) = 1"""


LOAD_VEHICLE_YEARS = f"""
SELECT * FROM (
    SELECT accident_index, vehicle_reference, accident_year, 'register' AS origin, {_VALUES}
    FROM ({_REGISTER}) WHERE accident_year IN (2019, 2021, 2022)
    UNION ALL
    SELECT accident_index, vehicle_reference, accident_year, 'file', {_VALUES}
    FROM ({_latest_records_sql("accident_year = 2020")}))
QUALIFY row_number() OVER (PARTITION BY accident_index, vehicle_reference ORDER BY origin) = 1
"""

_COMPARED_COLUMNS = (
    "accident_year",
    "vehicle_type",
    "propulsion_code",
    "engine_capacity_cc",
    "age_of_driver",
)

UPSERT_REISSUED_VEHICLES = f"""
SELECT accident_index, vehicle_reference,
    {expand_template("CASE WHEN file_name IS NULL THEN kept.@ ELSE reissue.@ END AS @", _COMPARED_COLUMNS)},
    CASE WHEN file_name IS NULL THEN 'untouched' WHEN received_at IS NULL THEN 'inserted'
        WHEN {expand_template("kept.@ IS DISTINCT FROM reissue.@", _COMPARED_COLUMNS, " OR ")} THEN 'updated'
        ELSE 'confirmed' END AS outcome
FROM ({_REGISTER}) kept
FULL JOIN ({_latest_records_sql("true")}) reissue USING (accident_index, vehicle_reference)
"""
