"""DuckDB reference SQL for the final results of :mod:`kerbside.plans.streams`."""

from kerbside.plans.casualties_sql import CYCLIST_CASUALTY_TABLE
from kerbside.plans.evaluation_sql import SCORES
from kerbside.plans.inputs_sql import CASES, target_encoded
from kerbside.plans.preparation_sql import IMPUTE_GROUPED_MEDIANS
from kerbside.plans.registers_sql import (
    DECODED_CASUALTIES,
    DECODED_VEHICLES,
    FORMAT_ACCIDENTS,
)

STREAM_ACCIDENT_INGEST = f"""
SELECT district_code, date_trunc('month', accident_date)::DATE AS accident_month, light_conditions,
    count(*) AS collision_count
FROM ({FORMAT_ACCIDENTS}) GROUP BY 1, 2, 3
"""

STREAM_CYCLIST_CASUALTIES = f"""
SELECT accident_index, casualty_reference, vehicle_reference, casualty_severity,
    greatest(v.received_at, c.received_at) AS complete_at
FROM ({DECODED_VEHICLES}) v JOIN ({DECODED_CASUALTIES}) c USING (accident_index, vehicle_reference)
WHERE vehicle_type = 'Pedal cycle'
"""

STREAM_COUNTERPART_UPSERT = f"""
SELECT accident_index, casualty_reference, casualty_severity, counterpart_reference, vehicle_type,
    vehicle_subtype
FROM ({CYCLIST_CASUALTY_TABLE})
"""

STREAM_PREPARE_CASES = f"""
SELECT * EXCLUDE (filled_count) FROM ({IMPUTE_GROUPED_MEDIANS}) JOIN (
    SELECT case_id, {target_encoded("vehicle_type")} AS vehicle_type_encoding,
        {target_encoded("speed_limit")} AS speed_limit_encoding
    FROM ({CASES})) USING (case_id)
"""

STREAM_MODEL_PRECISION = f"""
SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS cases,
    count(*) FILTER (fatal_score > 0.75) AS alerts,
    count(*) FILTER (fatal_score > 0.75 AND label = 1) AS tp,
    coalesce(tp / nullif(alerts, 0), 0) AS fatal_precision
FROM ({SCORES}) GROUP BY 1, 2
"""
