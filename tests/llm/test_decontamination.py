"""Tests for contamination detection against a brute-force reference, and row and span removal."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbside.llm import decontamination
from kerbside.llm.decontamination import (
    benchmark_windows,
    contamination_report,
    drop_contaminated,
    remove_contaminated_spans,
)
from kerbside.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    lower_ascii,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
    words,
)

QUESTION_WORDS = words("question", 14)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[2:12])),
    (2, "Zwölf Äpfel?"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
]
DOCS = EDGE_CASE_DOCUMENTS + [
    (1, f"Before. {', '.join(QUESTION_WORDS)}! After"),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, "(ZWöLF_ÄPFEL) and zwölf äpfel"),
    (4, f"{generate_text('long', 30_000)} {' '.join(QUESTION_WORDS[4:])}"),
    (5, "a nameless item"),
    (5, "a nameless item"),
    (5, "another text under the same id"),
    (None, "zwölf Äpfel"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


def brute_force(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + width])
                ):
                    matched_positions.update(range(start + 1, start + width + 1))
                    item_ids |= matched_ids
        yield doc_id, len(tokens), sorted(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_report_matches_brute_force_with_broadcast_or_bloom_filter(
    spark, broadcast_bytes
):
    docs = add_conflicting_columns(
        documents(spark, DOCS), "key", "words", "start", "hash", "item_ids"
    )
    report = contamination_report(
        docs, benchmark(spark), broadcast_bytes=broadcast_bytes
    )
    assert sort_rows(report.collect()) == sort_rows(brute_force(DOCS, BENCHMARK_ITEMS))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 48_000])
def test_report_scans_once_and_bloom_filter_prunes_candidates(spark, broadcast_bytes):
    items = table(
        spark,
        [(n, generate_text(n, 109)) for n in range(50)],
        "item_id bigint, text string",
    )
    texts = [(1, generate_text("clean", 20_000)), (2, generate_text(7, 12))]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id bigint, text string")
    report = contamination_report(docs, items, broadcast_bytes=broadcast_bytes)
    assert sorted(report.collect()) == [
        (1, 20_000, [], []),
        (2, 12, list(range(1, 13)), [7]),
    ]
    assert rows_scanned.value == len(texts)
    doc_windows = decontamination._document_windows(docs, [10])
    assert (
        decontamination._apply_bloom_filter(
            doc_windows, benchmark_windows(items), 1_000
        ).count()
        < 400
    )


def test_benchmark_overlap_matches_brute_force(spark, small_dir):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    matches = brute_force(
        docs, read_stored_rows(small_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (i, n, len(positions), len(ids), hash_ids(ids), bool(positions))
        for i, n, positions, ids in matches
    ]
    assert sort_rows(benchmark_overlap(spark, small_dir).collect()) == sort_rows(
        expected
    )
    assert any(row[-1] for row in expected)


def test_hash_collision_is_not_a_match(spark, monkeypatch):
    def build_colliding_windows(*args):
        return benchmark_windows(*args).withColumn("phrase", F.lit("other words"))

    monkeypatch.setattr(decontamination, "benchmark_windows", build_colliding_windows)
    assert drop_contaminated(documents(spark, DOCS), benchmark(spark)).count() == len(
        DOCS
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = add_conflicting_columns(documents(spark, DOCS), "key", "row")
    cleaned = drop_contaminated(docs, benchmark(spark))
    expected = [
        row
        for row, match in zip(DOCS, brute_force(DOCS, BENCHMARK_ITEMS), strict=True)
        if not match[2]
    ]
    assert cleaned.columns == docs.columns
    assert sort_rows(row[:2] for row in cleaned.collect()) == sort_rows(expected)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = add_conflicting_columns(documents(spark, DOCS), "places", "row")
    cleaned = remove_contaminated_spans(docs, benchmark(spark))
    texts = [
        "Before. After",
        DOCS[-7][1],
        "(and zwölf äpfel",
        generate_text("long", 30_000) + " ",
    ]
    texts += ["a ", "a ", DOCS[-2][1], ""]
    expected = EDGE_CASE_DOCUMENTS + [
        (row[0], text) for row, text in zip(DOCS[-8:], texts, strict=True)
    ]
    assert cleaned.columns == docs.columns
    assert sort_rows(row[:2] for row in cleaned.collect()) == sort_rows(expected)


def test_empty_tables(spark):
    assert contamination_report(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)
