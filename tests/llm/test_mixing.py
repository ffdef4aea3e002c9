"""Tests for source mixing: targets match exact arithmetic and sources interleave proportionally."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from kerbside.functions.draws import random_bits
from kerbside.llm.mixing import MixConfig, mix_report, mix_sources, named_weights
from kerbside.llm.queries import TRAINING_MIX, source_mix
from tests.helpers import NO_COALESCE_CONF, executed_plan, settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    split_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
DOC_COUNTS_BY_SOURCE = {"Zed": 12, "big": 300, "mid": 90, "é": 40, None: 150}
DOCS = [
    (doc_id, generate_text((source, doc_id), 5 + doc_id % 20), source)
    for source, count in DOC_COUNTS_BY_SOURCE.items()
    for doc_id in range(count)
]


def compute_exact_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return sizes, targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_meets_targets(report, docs):
    sizes, targets = compute_exact_targets(docs)
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in docs
    ]
    assert sort_rows(row[:3] for row in report) == sort_rows(expected)
    sampled_sizes = Counter()
    for row in report:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in report)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size for source in sizes
    )
    assert 0 <= sum(targets.values()) - sampled_sizes.total() < max_doc_size


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(spark):
    report = mix_report(table(spark, DOCS, DOCUMENT_SCHEMA), TRAINING_MIX).collect()
    assert_meets_targets(report, DOCS)
    with settings(spark, NO_COALESCE_CONF):
        repartitioned_report = mix_report(
            table(spark, DOCS[::-1], DOCUMENT_SCHEMA).repartition(5), TRAINING_MIX
        ).collect()
    assert sort_rows(repartitioned_report) == sort_rows(report)


def test_sampled_documents_match_reference_weighted_fair_queue(spark):
    docs = table(spark, DOCS, DOCUMENT_SCHEMA)
    content_hash = F.xxhash64("doc_id", "text")
    sort_key_cols = [
        random_bits([content_hash, F.lit(mix_pass)], "mix", TRAINING_MIX.seed)
        for mix_pass in (1, 2)
    ]
    candidates = [
        (pass_index, sort_key, doc_id, source, len(split_words(text)))
        for doc_id, text, source, *sort_keys in docs.select(
            "*", *sort_key_cols
        ).collect()
        for pass_index, sort_key in enumerate(sort_keys)
    ]
    (_, targets), cumulative_sizes, queue = compute_exact_targets(DOCS), Counter(), []
    for _, _, doc_id, source, size in sorted(candidates):
        cumulative_sizes[source] += size
        queue.append(
            (
                Fraction(cumulative_sizes[source]) / targets[source],
                source or "",
                doc_id,
                size,
            )
        )
    expected = Counter()
    remaining_budget = sum(targets.values())
    for _, source, doc_id, size in sorted(queue):
        if (remaining_budget := remaining_budget - size) >= 0:
            expected[source, doc_id] += size
    report = mix_report(docs, TRAINING_MIX).filter("taken > 0").collect()
    assert {(row.source or "", row.doc_id): row.taken for row in report} == expected


def test_source_mix_meets_targets_on_stored_documents(spark, small_dir):
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, small_dir).collect(), docs)


def test_report_includes_all_edge_case_rows(spark):
    rows = [
        (*row, "silent" if not split_words(row[1]) else "odd")
        for row in EDGE_CASE_DOCUMENTS
    ] + DOCS
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "size", "key", "entry", "target"
    )
    assert_meets_targets(mix_report(docs, TRAINING_MIX).collect(), rows)


def test_every_output_prefix_matches_target_proportions(spark):
    docs = add_conflicting_columns(
        table(spark, DOCS + DOCS[12:20], DOCUMENT_SCHEMA), "key", "row", "mix_pass"
    )
    with settings(spark, NO_COALESCE_CONF):
        config = MixConfig(
            named_weights({"big": 1, "mid": 1, None: 2}), budget_share=0.8, max_passes=3
        )
        mixed = mix_sources(docs, config).collect()
    sizes = [len(split_words(row.text)) for row in mixed]
    assert [row.mix_offset for row in mixed] == [0, *accumulate(sizes)][:-1]
    cumulative_sizes, latest_pass = Counter(), {}
    for row, size in zip(mixed, sizes, strict=True):
        cumulative_sizes[row.source] += size
        assert abs(cumulative_sizes[None] - cumulative_sizes.total() / 2) <= 2 * max(
            sizes
        )
        assert abs(cumulative_sizes["big"] - cumulative_sizes["mid"]) <= max(sizes)
        assert row.mix_pass >= latest_pass.get(row.source, 1) and row.key == "own key"
        latest_pass[row.source] = row.mix_pass
    assert latest_pass == {"big": 1, "mid": 2, None: 2}
    doc_ids = [row.doc_id for row in mixed if row.source == "big"]
    assert doc_ids != sorted(doc_ids)


def test_texts_are_shuffled_only_for_join_and_sort(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(mix_sources(docs, TRAINING_MIX))
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key#", plan)) == 2
    assert "Aggregate" not in plan


def test_oversized_budget_samples_weighted_sources_for_max_passes(spark):
    config = MixConfig(
        named_weights({"big": 1, "Zed": 50}), budget_share=9, max_passes=2
    )
    for row in mix_report(table(spark, DOCS, DOCUMENT_SCHEMA), config).collect():
        assert row.taken == (2 * row.size if row.source in ("big", "Zed") else 0)


def test_empty_input_returns_empty_report(spark):
    assert mix_report(table(spark, [], DOCUMENT_SCHEMA), TRAINING_MIX).collect() == []
