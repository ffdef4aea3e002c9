"""Tests for the suffix array kernel and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import repeats
from kerbside.llm.burrows_wheeler import lcp_array, suffix_array
from kerbside.llm.queries import repeated_passages
from kerbside.llm.relays import Route, unpack_bundles
from kerbside.llm.repeats import remove_repeats
from tests.helpers import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)


def brute_force(docs, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[offset : offset + window_size], doc_id)
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1) if doc_id is not None else ():
            if first_doc_ids[data[offset : offset + window_size]] < doc_id:
                mask[offset : offset + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, mask) if not removed
        )


def assert_equals_brute_force(result, docs, window_size):
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(docs, window_size))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 3, 257]), max_size=200), st.integers(1, 12)
)
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    symbols = [*symbols, *symbols[:30], 0]
    text = np.array(symbols, np.uint16)
    order = suffix_array(text)
    suffixes = [symbols[offset:] for offset in order]
    assert suffixes == sorted(symbols[offset:] for offset in range(len(symbols)))
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(text[order - 1], limit).tolist() == [
        0,
        *np.minimum(prefix_lengths, limit),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 60_000, "crowd_bytes": 300},
        {"shard_bytes": 45_000, "fan_out": 3},
    ],
)
def test_deduplicates_edge_cases_and_frequent_passages(spark, monkeypatch, options):
    monkeypatch.setattr(repeats, "_MAX_TASKS", 3 if options else 100)
    line = generate_text("common line", 25)
    exact = "x" + "0123456789ABCDEFGHIJKLMN" * 2 + "y"
    rows = EDGE_CASE_DOCUMENTS + [
        (n, f"{generate_text(n, 9)} {line} {generate_text(-n, 9)}")
        for n in range(100, 300)
    ]
    rows += [(n, generate_text("copy", 50)) for n in range(300, 340)]
    rows += [
        (1, f"({exact})"),
        (2, f"[{exact}]"),
        (3, f"<{exact[:-1]}>"),
        (4, exact[:25]),
    ]
    rows += [
        (5, exact[25:]),
        (6, "a" * 9_000),
        (7, "a" * 49),
        (8, "b" + "a" * 70),
        (9, "\0" * 80),
    ]
    rows += [
        (10, "\0" * 60),
        (11, generate_text("no id", 40)),
        (12, generate_text("very long", 60_000)[-500:]),
    ]
    rows += [
        (13, 2 * generate_text("only within", 30)),
        (14, "é" * 30 + "è"),
        (15, "é" * 30 + "ê"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "shard", "kept", "receiver")
    assert_equals_brute_force(remove_repeats(docs, **options), rows, 50)


@pytest.mark.parametrize("length", [8, 21])
def test_removes_overlapping_repeats_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(300)))) for n in range(120)]
    result = remove_repeats(documents(spark, rows), length, crowd_bytes=2_000)
    assert_equals_brute_force(result, rows, length)


@pytest.mark.parametrize("crowd_bytes", [300, 1 << 20])
def test_removes_only_previously_seen_part_of_each_occurrence(spark, crowd_bytes):
    passage = generate_text("refrain", 40)
    text = "".join(f"{passage} {generate_text(line_no, 12)}\n" for line_no in range(30))
    rows = [
        (1, passage[60:130]),
        (2, text),
        (2, text),
        (3, passage[:200]),
        (4, "ab" * 4_000),
    ]
    result = remove_repeats(documents(spark, rows), crowd_bytes=crowd_bytes)
    assert_equals_brute_force(result, rows, 50)


def test_periodic_text_emits_each_window_once():
    steps = repeats._DedupSteps(50, buckets=1, crowd_bytes=300)
    shard = pa.table({"doc_id": [1, 1, 2], "text": ["ab" * 20_000] * 3})
    shared_anchors = steps.find_shared_anchors(0, steps.count_anchors(0, shard))
    (offsets,) = steps.send_pieces(0, shard, shared_anchors)["places"].to_pylist()
    assert sorted(offsets) == [0, 1]


def test_bundling_bounds_rows_per_shard_with_million_buckets():
    steps = repeats._DedupSteps(50, 10**6, 300, bundled=True)
    route = Route.between(10**6, fan_out=4_096)
    messages = steps.count_anchors(
        77, pa.table({"doc_id": [1], "text": [generate_text(1, 100_000)]})
    )
    bundles = route.bundled(77, messages, messages.schema, hop=0)
    assert route.hops == 2 and len(bundles) == 1_000 < len(messages) / 30
    assert unpack_bundles(bundles, messages.schema).sort_by("receiver") == messages
    relayed = unpack_bundles(bundles[5:6], messages.schema)
    delivered = route.bundled(
        bundles["receiver"][5].as_py(), relayed, messages.schema, hop=1
    )
    assert delivered["receiver"] == relayed["receiver"]


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = (
        [(7, "same")] * 800
        + [(None, "same")] * 800
        + [(n, "same") for n in range(100, 900)]
    )
    shard_counts = (
        repeats._assign_shards(documents(spark, rows), 12).groupBy("shard").count()
    )
    sizes = [size for _, size in shard_counts.collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 300


def test_audit_matches_brute_force_and_scans_input_once(spark, tiny_dir):
    reference = brute_force(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference
    ]
    audit = repeated_passages(spark, tiny_dir)
    assert sort_rows(audit.collect()) == sort_rows(expected)
    assert executed_plan(audit).count("FileScan") == 1


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_tables_with_no_full_window(spark, rows):
    for fan_out in (3, 4_096):
        assert_equals_brute_force(
            remove_repeats(documents(spark, rows), fan_out=fan_out), rows, 50
        )
