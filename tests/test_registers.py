"""Tests for decoding, joining and validating registers, and for the related job outputs."""

import datetime as dt

import pytest

from kerbside.operators import lookups
from kerbside.operators.columns import normalize_column_names
from kerbside.operators.dictionaries import build_code_lookup, decode_codes
from kerbside.operators.joins import (
    find_cardinality_violations,
    left_join_one_to_many,
    skew_join,
)
from kerbside.plans import casualties, traffic, vehicle_files
from kerbside.sources.csv_files import read_csv
from kerbside.sources.tables import SCHEMAS, read_table, create_summary_table
from tests.helpers import rows


@pytest.fixture
def code_labels(spark):
    entries = [
        (2, "road_type", "1", "later"),
        (1, "road_type", "1", "first"),
        (3, "road_type", "2", None),
        (4, "road_type", "2", "too late"),
        (5, "road_type", None, "no code"),
        (6, "speed_limit", "-1", "Not known"),
    ]
    return create_summary_table(spark, entries, SCHEMAS["code_labels"])


@pytest.mark.parametrize("inline_rows", [2_000, 1], ids=["literal", "joined"])
def test_decoding_uses_first_lookup_entry_per_code(
    spark, code_labels, monkeypatch, inline_rows
):
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", inline_rows)
    records = [(1, "1", 30), (2, "2", -1), (3, "01", None), (4, None, 99)]
    df = create_summary_table(
        spark, records, "id int, road_type string, speed_limit int"
    )
    decoded = decode_codes(
        df, build_code_lookup(code_labels), ["road_type", "speed_limit"]
    )
    assert decoded.dtypes == df.dtypes
    assert rows(decoded) == [
        (1, "first", 30),
        (2, "2", None),
        (3, "01", None),
        (4, None, 99),
    ]


def test_rejects_duplicate_normalized_column_names(spark):
    with pytest.raises(ValueError, match="first_road"):
        normalize_column_names(
            create_summary_table(spark, [], "`1st Road` int, first_road int")
        )


def test_joins_match_across_integer_widths_but_never_on_null(spark):
    left = create_summary_table(spark, [(1,), (2,), (None,)], "id int")
    right = create_summary_table(
        spark, [(1, "a"), (None, "b"), (2**40, "c")], "id bigint, name string"
    )
    assert rows(skew_join(left, right, ["id"], "left")) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


def test_left_join_keeps_unmatched_parents_and_drops_orphan_rows(spark):
    parents = create_summary_table(spark, [(1,), (2,)], "id int")
    children = create_summary_table(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "id int, c string"
    )
    assert rows(left_join_one_to_many(parents, children, ["id"])) == [
        (1, "a"),
        (1, "b"),
        (2, None),
    ]


def test_cardinality_check_ignores_unmatched_keys(spark):
    left = create_summary_table(spark, [(1,), (1,), (2,), (3,), (3,)], "id int")
    right = create_summary_table(spark, [(1,), (2,), (2,), (4,), (4,)], "id int")
    assert rows(find_cardinality_violations(left, right, ["id"])) == [(1, 2, 1)]
    assert rows(find_cardinality_violations(left, right, ["id"], "one-to-one")) == [
        (1, 2, 1),
        (2, 1, 2),
    ]


def test_every_data_line_is_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    key_cols = ["file_name", "line_no"]
    records = vehicle_files.read_vehicle_files(
        spark, awkward_dir, str(tmp_path)
    ).select(*key_cols)
    rejected = spark.read.parquet(f"{tmp_path}/quarantine").select(*key_cols)
    lines = read_table(spark, awkward_dir, "vehicle_file_lines").filter("line_no > 1")
    assert rows(records.union(rejected)) == rows(lines.select(*key_cols))


def test_traffic_count_sites_are_written_with_header(spark, small_dir, tmp_path):
    sites = traffic.traffic_count_sites(spark, small_dir, str(tmp_path))
    written = read_csv(spark, f"{tmp_path}/sites", sites.schema)
    assert rows(written.drop("a")) == rows(sites.drop("a"))
