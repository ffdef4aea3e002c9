"""Tests for secret detection rules, the classifier and redaction. All credentials are fake."""

import hashlib
import random
import re
import string
from dataclasses import astuple

import numpy as np
import pytest

from kerbside.llm.queries import secret_findings
from kerbside.llm.secret_examples import FINDINGS_SCHEMA, bootstrap_findings
from kerbside.llm.secret_network import Network
from kerbside.llm.secret_scan import (
    find_secrets,
    fit_scanner,
    redact_secrets,
    unseen_shape_report,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP12" * 2
TOKEN_WITHOUT_RULE = "ghp_" + "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=36)
)
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    f"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_TYPES = ("assign", "access", "hex")


def find_rule_matches(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def corpus(spark, seed):
    return documents(spark, [(n, generate_text((seed, n), 60)) for n in range(200)])


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(bootstrap_findings(corpus(spark, "training")))


def test_recall_precision_and_calibration_on_held_out_findings(spark, scanner):
    findings = bootstrap_findings(corpus(spark, "unseen"), 3_000, seed=7).collect()
    labels = np.array([row.is_secret for row in findings])
    scores = scanner.network.scores([row[:3] for row in findings])
    probabilities = scanner.calibration.probability(scores)
    flagged = probabilities >= scanner.threshold
    assert flagged[labels].mean() > 0.96 and labels[flagged].mean() > 0.95
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_generalizes_to_unseen_credential_formats(spark):
    findings = bootstrap_findings(corpus(spark, "training"))
    report = unseen_shape_report(findings).toPandas()
    assert report["findings"].sum() == findings.count()
    false_positive_rate, recall = (
        np.average(group["flagged"], weights=group["findings"])
        for _, group in report.groupby("is_secret")
    )
    assert recall > 0.8 and false_positive_rate < 0.25


def test_threshold_is_lowered_to_meet_min_recall(spark):
    rng = random.Random(2)
    prefixes = [rng.choice(["key ", "name "]) for _ in range(2_000)]
    noisy_rows = [
        (prefix, f"value{n}", None, rng.random() < (0.9 if prefix == "key " else 0.2))
        for n, prefix in enumerate(prefixes)
    ]
    findings = table(
        spark, [*noisy_rows, ("", "unlabelled", "", None)], FINDINGS_SCHEMA
    )
    assert fit_scanner(findings, min_recall=0.6, epochs=2).threshold == 0.5
    assert fit_scanner(findings, min_recall=0.95, epochs=2).threshold < 0.35
    with pytest.raises(ValueError, match="both classes"):
        fit_scanner(findings.where("is_secret"))


def test_gradients_match_finite_differences(scanner):
    rng = np.random.default_rng(0)
    network = Network(
        *[rng.normal(0, 0.1, layer.shape) for layer in astuple(scanner.network)]
    )
    findings = [("pwd=", "aaaaaaaaX9", ""), ("", "é" * 20_000 + "z", " x")]
    labels = np.array([1, 0])

    def compute_loss(deltas):
        perturbed = Network(
            *[
                layer + delta
                for layer, delta in zip(astuple(network), deltas, strict=True)
            ]
        )
        scores = perturbed.scores(findings)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for layer_index, gradient in enumerate(network.gradients(findings, labels)):
        deltas = [0, 0, 0]
        deltas[layer_index] = 1e-8 * rng.normal(size=gradient.shape)
        expected = np.sum(gradient * deltas[layer_index])
        assert compute_loss(deltas) - compute_loss([0, 0, 0]) == pytest.approx(
            expected, rel=1e-3
        )


def test_ambiguous_token_is_classified_by_context(scanner):
    assert [span.kind for span in scanner.spans("the db_pass = k3x9q2m7w1z5 here")] == [
        "model"
    ]
    assert scanner.spans("the order = k3x9q2m7w1z5 here") == []


def test_rule_spans_match_reference_on_edge_cases(spark, scanner):
    rows = EDGE_CASE_DOCUMENTS + [
        (1, f"\U0001f6b2 API_KEY\" : '{HEX_SECRET}' and Token={ACCESS_KEY}"),
        (2, "secret: token = abcdefghi, to\u212aen=abcdefghi, passwd=short"),
        (3, f"{HEX_SECRET[1:]} {ACCESS_KEY[:15]} {ACCESS_KEY[:16]} {'f' * 32}"),
        (4, f"{generate_text('long', 50_000)} {HEX_SECRET * 3_000}"),
        (5, "f" * 32),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "secrets")
    actual = [
        (row.doc_id, [span[:3] for span in row.secrets if span.kind != "model"])
        for row in find_secrets(docs, scanner).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_rule_matches(text)) for doc_id, text in rows
    )


def test_assignment_span_starts_at_keyword(spark, scanner):
    docs = documents(spark, [(1, f'\U0001f6b2 my_Token" = "{HEX_SECRET}"')])
    spans = find_secrets(docs, scanner).first().secrets
    rule_spans = [span[:3] for span in spans if span.kind != "model"]
    assert rule_spans == [("assign", 5, 47), ("hex", 15, 47)]


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    benign_row = (
        2,
        "On 2024-05-17 McAllister rang +1 (555) 555-0100 from 192.168.10.20.",
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        benign_row,
        (1, f'{HEX_SECRET} é token = "{HEX_SECRET}" or use {TOKEN_WITHOUT_RULE} now'),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "secrets")
    redacted = redact_secrets(docs, scanner)
    expected = [*rows[:-1], (1, '[SECRET] é token = "[SECRET]" or use [SECRET] now')]
    assert redacted.columns == docs.columns
    assert sort_rows(row[:2] for row in redacted.collect()) == sort_rows(expected)


def test_audit_reports_all_rule_spans_and_few_model_findings(spark, medium_dir):
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    audit = secret_findings(spark, medium_dir).collect()
    assert len(audit) == len(texts)
    for row in audit:
        spans = [
            ":".join(map(str, span)) for span in find_rule_matches(texts[row.doc_id])
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in SECRET_TYPES]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
    assert sum(row.n_model for row in audit) < 0.05 * sum(row.n_assign for row in audit)


def test_fit_and_scan_handle_empty_table(spark):
    empty_docs = documents(spark, [])
    assert (
        find_secrets(empty_docs, fit_scanner(bootstrap_findings(empty_docs))).collect()
        == []
    )
