"""Tests for approximate profile error bounds and for cleaning incomplete tables."""

import math

from kerbside.domain import MISSING_MARKERS, NUMERIC_FEATURES
from kerbside.operators.cleaning import clean_casualties, dense_columns
from kerbside.operators.columns import numeric_features, text_features
from kerbside.operators.quantiles import QUARTILES
from kerbside.plans import profiles
from kerbside.sources.tables import read_table, create_summary_table
from tests.helpers import to_pandas, rows


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    cases = to_pandas(read_table(spark, data_dir, "cyclist_cases")).fillna(
        {"district_code": "none"}
    )
    values = (
        cases.melt("district_code", NUMERIC_FEATURES, "feature")
        .dropna()
        .query("value != -1")
    )
    groups = dict(list(values.groupby(["district_code", "feature"])["value"]))
    result = to_pandas(profiles.approximate_quartiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result.fillna({"district_code": "none"}).to_dict("records"):
        observed = groups[row["district_code"], row["feature"]]
        assert row["value_count"] == len(observed)
        assert observed.min() <= row["q1"] <= row["q2"] <= row["q3"] <= observed.max()
        for name, probability in QUARTILES.items():
            assert (observed < row[name]).sum() <= math.ceil(
                (probability + 0.01) * len(observed)
            )
            assert (observed > row[name]).sum() <= math.ceil(
                (1.01 - probability) * len(observed)
            )


def test_distinct_estimates_are_within_tolerance_and_missing_counts_are_exact(
    spark, data_dir
):
    extract = to_pandas(read_table(spark, data_dir, "cycle_extract"))
    extract_by_year = dict(list(extract.groupby("accident_year")))
    result = rows(profiles.approximate_distinct_profile(spark, data_dir))
    assert len(result) == len(extract_by_year) * 47
    for year, column, row_count, missing_count, estimate in result:
        values = extract_by_year[year][column]
        observed = values[values.notna() & ~values.isin(MISSING_MARKERS)]
        assert (row_count, missing_count) == (len(values), len(values) - len(observed))
        assert abs(estimate - observed.nunique()) <= max(2, 0.05 * observed.nunique())


def test_drops_column_exactly_at_missing_value_threshold(spark):
    records = [("-1" if n < 3 else "a", None if n < 2 else 1.0) for n in range(10)]
    assert dense_columns(
        create_summary_table(spark, records, "three string, two double")
    ) == ["two"]


def test_complete_cases_are_written_with_retained_columns(spark, small_dir, tmp_path):
    result = profiles.drop_sparse_columns(spark, small_dir, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/complete_cases")
    assert len(written.columns) == result.first()["kept_columns"] < 54
    assert rows(written.select("case_id")) == rows(
        result.where("is_complete").select("case_id")
    )


def test_cleaning_handles_partial_schema(spark):
    schema = """vehicle_type string, propulsion_code string, age_of_driver string, speed_limit int,
        lsoa_of_driver string"""
    records = [
        ("Pedal cycle", "Petrol", " 41 ", 30, "Z1"),
        ("Car", "Undefined", "-1.0", -1, "Z2"),
    ]
    cleaned = clean_casualties(create_summary_table(spark, records, schema))
    assert rows(cleaned) == [
        ("Car", None, None, None),
        ("Pedal cycle", "Undefined", 41.0, "30"),
    ]
    assert text_features(cleaned) == ["vehicle_type", "propulsion_code", "speed_limit"]
    assert numeric_features(cleaned) == ["age_of_driver"]
