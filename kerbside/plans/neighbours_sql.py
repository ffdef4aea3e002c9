"""DuckDB reference SQL for the exact results of :mod:`kerbside.plans.neighbours`.

These brute-force queries compare all pairs, so only use them to validate results on small tables.
"""

from kerbside.domain import NUMERIC_FEATURES
from kerbside.plans.inputs_sql import LABELLED_CASES, expand_template, minmax_scale_sql
from kerbside.plans.neighbours import AREAS, WIDE_CATEGORIES


def _points_sql(fit_condition: str) -> str:
    return f"""
    SELECT case_id, accident_year, casualty_severity, {expand_template("@", [*WIDE_CATEGORIES, *AREAS])},
        (casualty_severity <> 'Slight')::INT AS grievous,
        {expand_template(minmax_scale_sql("@", fit_condition) + " AS @", NUMERIC_FEATURES)},
        coalesce(urban_or_rural_area = 'Rural', false)::DOUBLE AS rural
    FROM ({LABELLED_CASES}) WHERE {expand_template("@ IS NOT NULL", NUMERIC_FEATURES, " AND ")}"""


POINTS = _points_sql("true")

_SQUARED_DISTANCE = expand_template(
    "pow(here.@ - there.@, 2)", [*NUMERIC_FEATURES, "rural"], " + "
)
_DISTANCE = f"sqrt({_SQUARED_DISTANCE})"
_ONE_HOT_MISMATCHES = expand_template(
    "if(here.@ IS DISTINCT FROM there.@, (here.@ NOTNULL)::INT + (there.@ NOTNULL)::INT, 0)",
    [*WIDE_CATEGORIES, *AREAS],
    " + ",
)


def _neighbour_rank_sql(distance_expr: str) -> str:
    order_by = f"round({distance_expr}, 9), there.case_id"
    return f"row_number() OVER (PARTITION BY here.case_id ORDER BY {order_by})"


def _minority_pairs_sql(distance_expr: str) -> str:
    return f"""
    WITH points AS MATERIALIZED ({POINTS})
    SELECT here.case_id, {_neighbour_rank_sql(distance_expr)}::INT AS place, casualty_severity,
        there.case_id AS neighbour_id, {distance_expr} AS distance
    FROM points here JOIN points there USING (casualty_severity)
    WHERE here.grievous = 1 AND here.case_id <> there.case_id
    QUALIFY place <= 5"""


MINORITY_NEIGHBOURS = _minority_pairs_sql(_DISTANCE)
AREA_NEIGHBOURS = _minority_pairs_sql(
    f"sqrt({_SQUARED_DISTANCE} + ({_ONE_HOT_MISMATCHES}))"
)

KNN_CLASSIFY = f"""
WITH points AS MATERIALIZED ({_points_sql("accident_year < 2022")})
SELECT case_id, grievous, avg(vote) AS uniform_share,
    coalesce(avg(vote) FILTER (distance = 0), sum(vote / distance) / sum(1 / distance))
        AS weighted_share,
    (uniform_share > 0.5)::INT AS prediction
FROM (
    SELECT here.case_id, here.grievous, there.grievous AS vote, {_DISTANCE} AS distance
    FROM points here JOIN points there ON here.accident_year >= 2022 AND there.accident_year < 2022
    QUALIFY {_neighbour_rank_sql(_DISTANCE)} <= 5)
GROUP BY case_id, grievous
"""
