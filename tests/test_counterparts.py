"""Tests for pairing cyclists with their counterpart vehicles."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.operators.collisions import (
    multi_casualty_collisions,
    vehicle_count_mismatches,
)
from kerbside.operators.counterparts import (
    list_counterpart_candidates,
    select_pairing_rows,
    pair_with_counterpart,
)
from kerbside.sources.tables import create_summary_table
from tests.helpers import assert_same_rows, rows

SCHEMA = """accident_index string, vehicle_reference bigint, casualty_reference bigint,
    number_of_vehicles int, vehicle_type string"""

CYCLE = "Pedal cycle"
CAR = "Car"
MOTORBIKE = "Large motorcycle"
HORSE = "Horse and rider"
VAN = "Minibus (8 - 16 passenger seats)"
HGV = "Goods 7.5 tonnes mgw and over"
SUBTYPES = {CYCLE: "7. Bike", CAR: "5. Car", HGV: "1. HGV", None: "8. Unknown"}

# Per collision: the declared vehicle count, each vehicle's type and casualty references, and the
# expected counterpart vehicle reference for each cyclist.
COLLISIONS = {
    "unhurt car": (2, [(CYCLE, 1), (CAR,)], {1: 2}),
    "lone tandem": (1, [(CYCLE, 1, 2)], {1: 1, 2: 1}),
    "hurt motorcyclist": (2, [(CYCLE, 1), (MOTORBIKE, 2)], {1: 2}),
    "car before motorbike": (3, [(CYCLE, 1), (MOTORBIKE, 2), (CAR,)], {1: 3}),
    "two cycles": (2, [(CYCLE, 1), (CYCLE, 2)], {1: 2, 2: 1}),
    "two cycles and a van": (3, [(CYCLE, 1), (CYCLE, 2), (VAN,)], {1: 3, 2: 3}),
    "tied cars": (3, [(CYCLE, 1), (CAR,), (CAR,)], {1: 2}),
    "unhurt cyclist": (2, [(CYCLE,), (CAR, 1)], {}),
    "tandem before unknown": (2, [(CYCLE, 1, 2), (HORSE,)], {1: 1, 2: 1}),
    "lost vehicle": (2, [(CYCLE, 1)], {}),
    "danger before order": (3, [(CYCLE, 1), (VAN,), (HGV,)], {1: 3}),
    "undeclared": (None, [(CYCLE, 1), (CAR,)], {}),
}


@pytest.fixture(scope="module")
def extract(spark):
    records = [
        (name, vehicle_ref, casualty_ref, vehicle_count, vehicle_type)
        for name, (vehicle_count, vehicles, _) in COLLISIONS.items()
        for vehicle_ref, (vehicle_type, *casualty_refs) in enumerate(vehicles, start=1)
        for casualty_ref in casualty_refs or [None]
    ]
    return create_summary_table(spark, records * 2, SCHEMA)


@pytest.mark.parametrize(
    "hot_rows", [5_000, 5, 1], ids=["none hot", "some hot", "all hot"]
)
def test_pairs_cyclists_with_expected_counterparts(extract, hot_rows):
    paired_df = pair_with_counterpart(extract, [], hot_rows=hot_rows).drop(
        "vehicle_subtype"
    )
    expected = [
        (name, *pair)
        for name, (*_, pairs) in COLLISIONS.items()
        for pair in pairs.items()
    ]
    assert_same_rows(rows(paired_df), expected)


def test_audits_detect_count_mismatches_and_multi_casualty_collisions(extract):
    assert [row[0] for row in rows(vehicle_count_mismatches(extract))] == [
        "lost vehicle",
        "undeclared",
    ]
    assert multi_casualty_collisions(extract).count() == 6


RANDOM_EXTRACTS = st.dictionaries(
    st.tuples(
        st.sampled_from("abcd"), st.integers(1, 4), st.sampled_from([None, 1, 2, 3])
    ),
    st.tuples(
        st.sampled_from([None, 0, 1, 2, 2, 3]),
        st.sampled_from([CYCLE, CYCLE, *SUBTYPES]),
    ),
    min_size=12,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(RANDOM_EXTRACTS)
def test_pairing_matches_brute_force(spark, records):
    input_rows = [(*key, *values) for key, values in records.items()]
    cyclists = {
        (accident_index, casualty_ref)
        for accident_index, _, casualty_ref, _, vehicle_type in input_rows
        if vehicle_type == CYCLE and casualty_ref
    }
    pairs = [
        (accident_index, cyclist_ref, vehicle_ref, casualty_ref, SUBTYPES[vehicle_type])
        for accident_index, cyclist_ref in cyclists
        for other_index, vehicle_ref, casualty_ref, vehicle_count, vehicle_type in input_rows
        if other_index == accident_index
        and vehicle_count
        and (vehicle_count == 1 or casualty_ref != cyclist_ref)
    ]
    best_pairs = {}
    for accident_index, cyclist_ref, vehicle_ref, _, subtype in sorted(
        pairs, key=lambda pair: (pair[4], pair[2])
    ):
        best_pairs.setdefault(
            (accident_index, cyclist_ref),
            (accident_index, cyclist_ref, vehicle_ref, subtype),
        )
    extract_df = create_summary_table(spark, input_rows * 2, SCHEMA)
    assert_same_rows(rows(list_counterpart_candidates(extract_df, lane_size=1)), pairs)
    assert_same_rows(
        rows(pair_with_counterpart(extract_df, [], hot_rows=9)),
        list(best_pairs.values()),
    )
    first_batch, second_batch = (
        select_pairing_rows(create_summary_table(spark, input_rows[offset::2], SCHEMA))
        for offset in (0, 1)
    )
    assert_same_rows(
        rows(pair_with_counterpart(first_batch.union(second_batch), [])),
        list(best_pairs.values()),
    )
