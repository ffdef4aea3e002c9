"""Test column expressions against manually computed values."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.functions import calendar, flags, parsing, severity, vehicles
from kerbside.functions.draws import random_fraction, random_index
from kerbside.functions.missing import is_missing, known_value
from kerbside.functions.names import canonical_header, canonical_name
from kerbside.functions.numeric import exceeds_threshold, log_feature
from kerbside.sources.tables import create_summary_table
from tests.helpers import to_pandas


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps each dict key to its value."""

    def check_mapping(expression, expected, data_type="string"):
        df = create_summary_table(
            spark, [(value,) for value in expected], f"x {data_type}"
        )
        results = [row[0] for row in df.select(expression(F.col("x"))).collect()]
        assert results == list(expected.values())

    return check_mapping


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "double",
            {" -1.5 ": -1.5, "07": 7.0},
            ["1e3", "+1", ".5", "1.", "NaN", "1d", "1\n", "٣"],
        ),
        ("int", {"-1": -1, " 30 ": 30}, ["1.0", "2147483648", "", "3 0"]),
        ("boolean", {"TRUE": True, "FALSE": False}, ["true", "1", " TRUE"]),
        (
            "date",
            {"2020-02-29": dt.date(2020, 2, 29)},
            ["2021-02-29", "2021-2-3", "2021"],
        ),
        (
            "timestamp_ntz",
            {"2021-03-28 01:30:00": dt.datetime(2021, 3, 28, 1, 30)},
            ["2021-03-28", "2021-03-28T01:30:00", "2021-03-28 24:00:00"],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(check, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    check(lambda x: parsing.parse_as(x, data_type), expected)


def test_day_first_dates(check):
    valid_dates = dict.fromkeys(["1/2/2022", "01/02/2022"], dt.date(2022, 2, 1))
    invalid_dates = dict.fromkeys(
        ["31/02/2022", "1/2/22", "2022-02-01", "1/13/2022", None]
    )
    check(parsing.parse_day_first_date, {**valid_dates, **invalid_dates})


def test_time_period_start_is_inclusive(check):
    expected = {"00:00": "0:00 - 4:00", "03:59": "0:00 - 4:00", "04:00": "4:00 - 8:00"}
    check(
        calendar.time_period,
        {**expected, "23:59": "20:00 - 24:00", "8:15": None, "24:00": None},
    )


def test_seasons(check):
    names = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )
    expected = {
        dt.date(2021, month, 1): name for month, name in enumerate(names, start=1)
    }
    check(calendar.season, {**expected, None: None}, "date")


def test_local_to_utc_handles_dst_transitions(check):
    dst_start = dt.date(2022, 3, 27)
    dst_end = dt.date(2022, 10, 30)
    summer = dt.date(2022, 7, 1)
    expected = {
        dst_start: dt.datetime(2022, 3, 27, 1, 30),
        dst_end: dt.datetime(2022, 10, 30, 0, 30),
        summer: dt.datetime(2022, 7, 1, 0, 30),
    }
    check(
        lambda x: calendar.local_to_utc(x, F.lit("01:30")),
        {**expected, None: None},
        "date",
    )


def test_vehicle_subtype_uses_first_matching_rule(check):
    expected = {
        "Van / Goods 3.5 tonnes mgw or under": "4. Van",
        "Van / Goods 3.5 tonnes mgw or under ": "1. HGV",
        "Minibus (8 - 16 passenger seats)": "4. Van",
        "Goods car": "1. HGV",
        "agricultural vehicle": "2. Agricultural vehicle",
        "Bus or coach (17 or more pass seats)": "3. Bus",
        "Motorcycle with sidecar": "5. Car",
        "Electric motorcycle": "6. Motorbike",
        "PEDAL CYCLE": "7. Bike",
        "Horse and rider": "8. Unknown",
        None: "8. Unknown",
    }
    check(vehicles.vehicle_subtype, expected)


def test_types_without_engine_sizes_have_a_proxy(check):
    expected = {
        "Electric motorcycle": "Motorcycle 50cc and under",
        "Car": "Car",
        None: None,
    }
    check(vehicles.proxy_vehicle_type, expected)


def test_labels_are_null_for_unknown_severity(check):
    def build_labels(_):
        return F.array(
            severity.fatality("x"), severity.grievous("x"), severity.severity_index("x")
        )

    valid_labels = {"Fatal": [1, 1, 0], "Serious": [0, 1, 1], "Slight": [0, 0, 2]}
    check(build_labels, {**valid_labels, "fatal": [None] * 3, None: [None] * 3})


def test_dayparts(check):
    expected = {
        0: [1, 0],
        12: [1, 0],
        13: [0, 0],
        16: [0, 1],
        22: [0, 1],
        23: [0, 0],
        None: [0, 0],
    }
    check(lambda x: F.array(*flags.daypart_flags(x).values()), expected, "int")


def test_weather_flags(check):
    expected = {
        "Raining no high winds": [1, 0],
        "Fine no high winds": [0, 0],
        "Snowing + high winds": [0, 1],
        "Fog or haze": [0, 1],
        None: [0, 0],
    }
    check(lambda x: F.array(*flags.weather_flags(x).values()), expected)


def test_missing_value_rules_are_column_specific(spark):
    values = [("Unknown", -1.0, -1.0), ("unknown", math.nan, math.nan), ("", None, 3.0)]
    df = create_summary_table(
        spark, values, "`a.b` string, age_of_driver double, t2m double"
    )
    cleaned_rows = df.select(*map(known_value, df.schema)).collect()
    assert cleaned_rows == [
        (None, None, -1.0),
        ("unknown", None, None),
        ("", None, 3.0),
    ]
    missing_flags = df.select(*map(is_missing, df.schema)).collect()
    assert missing_flags == [
        tuple(value is None for value in row) for row in cleaned_rows
    ]


def test_score_threshold_is_exclusive(check):
    check(
        lambda x: exceeds_threshold(x, 0.75),
        {0.75: 0, 0.76: 1, math.nan: None, None: None},
        "double",
    )


def test_log_feature_is_null_unless_shifted_value_is_positive(check):
    check(log_feature, {0.0: math.log(1e-7), -1e-7: None, -3.0: None}, "double")


def test_canonical_header_matches_canonical_name(check):
    expected = {
        "Engine_Capacity_(CC)": "engine_capacity_cc",
        "1st_Point_of_Impact": "first_point_of_impact",
        " 2ND  Road--Class?\n": "second_road_class",
        "?": "",
    }
    check(canonical_header, expected)
    assert {name: canonical_name(name) for name in expected} == expected


def test_random_values_are_uniform_and_independent(spark):
    samples = to_pandas(
        spark.range(20_000).select(
            "id",
            random_fraction(["id"], "one").alias("one"),
            random_fraction(["id"], "other").alias("other"),
            random_fraction(["id"], "one", seed=7).alias("reseeded"),
            random_index(["id"], "die", 6).alias("die"),
        )
    )
    assert samples["one"].between(0, 1, inclusive="left").all()
    assert np.abs(samples.corr() - np.eye(5)).max(axis=None) < 0.03
    assert np.bincount(samples["die"]) / len(samples) == pytest.approx(
        [1 / 6] * 6, abs=0.01
    )
