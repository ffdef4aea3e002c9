"""WARC round-trip and recovery tests, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import itertools
import random
import tracemalloc
from codecs import BOM_UTF8

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.queries import archived_pages
from kerbside.llm.warc import (
    filter_valid_records,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from kerbside.llm.warc_format import (
    MAX_GAP_BYTES,
    gzip_member,
    serialize_record,
    scan_archive,
)
from tests import helpers
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"


def record(record_id):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"}
    return serialize_record(fields, generate_text(record_id, 30).encode())


EDGE_CASE_PAGES = [
    (1, "http://a.test/", "<p>é</p>"),
    (2, "http://a.test/ x\r\nWARC-Type: forged", "<p>é</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "http://a.test/quoting", record(1).decode()),
    (6, "http://a.test/twice", "repeated row\n"),
    (6, "http://a.test/twice", "repeated row\n"),
    (None, "http://a.test/nameless", "repeated row\n"),
    (None, "http://a.test/alone", "no id"),
    (-7, "http://a.test/long", "<br>" * 4_500_000),
]


def expected_records(pages):
    max_id_by_html = {}
    for page_id, _, html in sorted(page for page in pages if page[0] is not None):
        max_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html.get(html or "")
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def test_edge_case_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    pages = add_conflicting_columns(
        table(spark, EDGE_CASE_PAGES, SCHEMA), "payload", "content", "original"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = archived_pages(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sort_rows(actual) == sort_rows(expected_records(EDGE_CASE_PAGES))
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 0
    archives = (tmp_path / "out/archives").glob("part*.warc.gz")
    content = b"".join(gzip.decompress(path.read_bytes()) for path in archives)
    assert content.count(b"\r\nWARC-Target-URI: ") == len(EDGE_CASE_PAGES)
    assert content.count("<p>é</p>".encode()) == 1


def test_stored_pages_round_trip(spark, small_dir):
    expected = expected_records(
        read_stored_rows(small_dir, "pages", "page_id", "url", "html")
    )
    assert sort_rows(archived_pages(spark, small_dir).collect()) == sort_rows(expected)


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_records_after_corruption_and_quarantines_gaps(
    spark, tmp_path, compress
):
    pages = [
        (n, f"http://a.test/{n}", generate_text(n, 200) if n < 8 else "tiny")
        for n in range(10)
    ]
    write_archives(
        table(spark, pages, SCHEMA).coalesce(1), f"{tmp_path}/whole", 5, compress
    )
    intact = (
        filter_valid_records(read_archives(spark, f"{tmp_path}/whole"))
        .orderBy("start")
        .collect()
    )
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in intact) == pages
    )

    (archive,) = (tmp_path / "whole").glob("part*")
    data = bytearray(archive.read_bytes()[:-20])
    data[intact[3].end - 30] ^= 0xFF
    (tmp_path / "damaged.warc").write_bytes(data)
    entries = read_archives(spark, f"{tmp_path}/damaged.warc")
    recovered_ids = [
        row.page_id for row in filter_valid_records(entries).orderBy("start").collect()
    ]
    assert recovered_ids == [row.page_id for row in intact[:3] + intact[4:-1]]
    gaps = sorted(
        (row.start, row.end) for row in get_quarantined_gaps(entries).collect()
    )
    assert gaps == [(intact[3].start, intact[3].end), (intact[-1].start, len(data))]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 2_000),
    st.integers(0, 400),
    st.binary(max_size=30),
    st.integers(1, 5_000),
)
def test_corruption_drops_only_affected_records(
    compress, start, n_deleted, junk, chunk_size
):
    members = [gzip_member(record(n)) if compress else record(n) for n in range(8)]
    intact = b"".join(members)
    corrupted = intact[:start] + junk + intact[start + n_deleted :]
    segments = list(
        scan_archive(
            corrupted[offset : offset + chunk_size]
            for offset in range(0, len(corrupted), chunk_size)
        )
    )
    recovered = {s.record.payload.decode() for s in segments if s.record}
    assert {
        generate_text(n, 30) for n, member in enumerate(members) if member in corrupted
    } <= recovered
    assert recovered <= {generate_text(n, 30) for n in range(8)}
    assert [s.start for s in segments] + [len(corrupted)] == [0] + [
        s.end for s in segments
    ]
    assert all(s.skipped == corrupted[s.start : s.end] for s in segments if s.fault)


def test_reads_third_party_archive_layouts():
    folded_header = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <a>\r\nNote: one\r\n\ttwo\r\n"
    archive = gzip.compress(
        record(1) + folded_header + b"Content-Length: 0\r\n\r\n\r\n\r\n"
    ) + record(2)
    segments = list(scan_archive([archive]))
    assert [s.record.fields["warc-type"] for s in segments] == [
        "resource",
        "metadata",
        "resource",
    ]
    assert segments[1].record.fields["note"] == "one two"


def test_parses_very_long_header():
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<a>",
        "WARC-Target-URI": "u" * 300_000,
    }
    (segment,) = scan_archive([serialize_record(fields, b"body")])
    assert segment.record.fields["warc-target-uri"] == fields["WARC-Target-URI"]


@pytest.mark.parametrize(
    "length", [16_380, MAX_GAP_BYTES - 4, MAX_GAP_BYTES, MAX_GAP_BYTES + 1]
)
def test_long_gap_is_split_into_contiguous_segments(length):
    junk = bytes(length)
    segments = list(scan_archive([junk, record(1), junk]))
    gap_sizes = [
        min(length - offset, MAX_GAP_BYTES)
        for offset in range(0, length, MAX_GAP_BYTES)
    ]
    assert [s.end - s.start for s in segments] == [
        *gap_sizes,
        len(record(1)),
        *gap_sizes,
    ]
    assert b"".join(s.skipped for s in segments) == 2 * junk


def test_quarantines_oversized_content_length_and_gzip_bomb():
    oversized_record = record(1).replace(
        b"Content-Length: ", b"Content-Length: 99999999"
    )
    archive = [
        oversized_record,
        record(2),
        gzip_member(bytes(2_000_000)),
        gzip_member(record(3)),
    ]
    errors = [
        segment.fault for segment in scan_archive(archive, max_record_bytes=1_000_000)
    ]
    assert errors == ["oversized record", None, "oversized gzip member", None]


def test_peak_memory_is_bounded_for_large_archive():
    large_record = serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<a>"}, bytes(1 << 20)
    )
    parts = [
        itertools.repeat(chunk, 100)
        for chunk in (large_record, bytes(1 << 20), large_record)
    ]
    tracemalloc.start()
    try:
        n_records = sum(
            bool(segment.record) for segment in scan_archive(itertools.chain(*parts))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_records == 200 and peak_bytes < 6 * MAX_GAP_BYTES


def test_reader_preserves_bytes_regardless_of_file_extension(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        b"\x1f",
        b"\x8b",
        b"\x1f\x8b",
        b"WARC/",
        b"WAR",
        b"W",
        b"\r\n",
        b"\xff",
        b"\0",
    ]
    junk = b"".join(rng.choices(fragments, k=100_000))
    body = record(1) + junk + gzip_member(record(2))
    contents = [
        b"",
        b"WARC/",
        b"\x1f\x8b",
        body,
        *[fragment + body + fragment for fragment in fragments],
    ]
    files = {
        f"{index}{suffix}": content
        for index, content in enumerate(contents)
        for suffix in (".warc", ".warc.gz", ".open")
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "marked.warc").write_bytes(
        BOM_UTF8 + files.setdefault("marked.warc", record(3))
    )
    with helpers.settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        entries = read_archives(spark, str(tmp_path)).collect()
    actual = [
        (e.archive.rpartition("/")[2], e.start, e.end, e.payload) for e in entries
    ]
    expected = [
        (
            name,
            s.start,
            s.end,
            s.record.payload if s.record else content[s.start : s.end],
        )
        for name, content in files.items()
        for s in scan_archive([content])
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_table_returns_no_records(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_audit_raises_when_page_cannot_be_read_back(spark, tmp_path):
    pages = [
        (1, "http://a.test/", "short"),
        (2, "http://b.test/", generate_text("long", 2_000)),
    ]
    table(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(OSError, match="1 pages could not be read back"):
        archived_pages(spark, str(tmp_path), max_record_bytes=2_000)
