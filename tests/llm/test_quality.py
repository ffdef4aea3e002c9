"""Tests for quality metrics against a brute-force reference, and for host-level filtering."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.quality import (
    BetaPrior,
    QualityRules,
    drop_low_quality,
    evaluate_hosts,
    quality_report,
    text_metrics,
)
from kerbside.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    has_python_plan_nodes,
    split_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_base_metrics(doc_id, text):
    tokens = split_words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed


def test_metrics_match_brute_force_on_edge_cases(spark):
    passage = generate_text("passage", 15)
    rows = EDGE_CASE_DOCUMENTS + [
        (1, "la " * 30_000),
        (2, f"{passage} {generate_text('between', 70)} {passage}"),
        (3, f"{passage} {generate_text('between', 69)} {passage}"),
        (4, "a\n\n \na\na \n\r\n\r\n#b<\n#b<"),
        (5, generate_text("short", 19)),
        (6, generate_text("just enough", 20)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "host", "kept", "n_words", "measures"
    )
    report = quality_report(
        docs.withColumn("source", F.lit(None).cast("string"))
    ).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        compute_base_metrics(*r) for r in rows
    )
    assert {row.doc_id for row in report if row.kept} == {2, 6, 9_005, None, -(2**62)}


def test_document_quality_matches_brute_force_and_keeps_high_quality_documents(
    spark, small_dir
):
    report = document_quality(spark, small_dir).collect()
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [compute_base_metrics(*row) for row in docs]
    assert sort_rows(row[:7] for row in report) == sort_rows(expected)
    labels_by_id = dict(read_stored_rows(small_dir, "labels", "doc_id", "quality"))
    kept_by_label = [
        [row.kept for row in report if labels_by_id.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[1]) > 0.9 and np.mean(kept_by_label[0]) < 0.3


def test_rejects_low_quality_host_only_with_sufficient_sample_size(spark):
    host_counts = {
        "spam": (60, 54),
        "unlucky": (3, 2),
        **{f"fine{n}": (40, n % 5) for n in range(30)},
    }
    rows = [
        (
            doc_id,
            "too short" if doc_id < failures else generate_text((host, doc_id), 30),
            host,
        )
        for host, (size, failures) in host_counts.items()
        for doc_id in range(size)
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "host", "kept", "key"
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    retained_counts = Counter((row.source, row.kept) for row in filtered.collect())
    del host_counts["spam"]
    assert retained_counts == {
        (host, "own kept"): size - failures
        for host, (size, failures) in host_counts.items()
    }


def test_beta_prior_fit_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3_000)
    host_counts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(3, 17, 3_000)).tolist(),
        strict=True,
    )
    prior = BetaPrior.fit(
        table(spark, host_counts, "n_documents bigint, n_failures bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.15, 20), rel=0.1)


def test_host_rates_within_sampling_noise_are_pooled_unless_prior_strength_is_capped(
    spark,
):
    outcomes = [(host, i < 10 + host) for host in range(2) for i in range(100)]
    outcomes = table(spark, outcomes, "host int, failed boolean")

    def get_failure_rates(max_strength: float) -> list[float]:
        host_report = evaluate_hosts(
            outcomes, QualityRules(prior_strengths=(0, max_strength))
        )
        return sorted(row.host_failure_rate for row in host_report.collect())

    assert get_failure_rates(np.inf) == [0.105, 0.105]
    assert get_failure_rates(100) == pytest.approx([0.1025, 0.1075])


def test_empty_input_returns_empty_report(spark):
    assert quality_report(table(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_no_python_runs_on_executors(spark):
    docs = table(spark, [(1, "a", "b")], DOCUMENT_SCHEMA)
    assert not has_python_plan_nodes(docs.select(text_metrics(F.col("text"), 8)))
    assert not has_python_plan_nodes(quality_report(docs))
