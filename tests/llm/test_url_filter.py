"""Tests for URL rules, and for the n-gram models against reference counts and held-out URLs."""

import math
import random
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest

from kerbside.llm.calibration import Calibration, sigmoid
from kerbside.llm.queries import URL_RULES, url_verdicts
from kerbside.llm.url_filter import UrlRule, classify_urls
from kerbside.llm.url_model import (
    HeldContexts,
    UrlModel,
    fit_url_model,
    gram_counts,
    gram_frequencies,
)
from kerbside.workspace import materialize_to_parquet
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    sort_rows,
    read_stored_rows,
    table,
    add_conflicting_columns,
    words,
)

PAGES = "page_id bigint, url string"
LABELLED = "url string, rejected boolean"
KNOWN_URLS = ["http://a.test/abab", "http://b.test/ab", "é", ""]


def generate_urls(seed, count):
    rng = random.Random(seed)
    for name in words(seed, count):
        is_spam = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "pills", "win-big"] if is_spam else ["news", "wiki", "docs"]
        )
        yield f"https://{name}-{topic}.test/{rng.randrange(999)}", is_spam


def build_url_model(labelled_urls, order, max_in_memory_ngrams):
    frequencies = materialize_to_parquet(
        gram_frequencies(gram_counts(labelled_urls, order))
    )
    return UrlModel(
        frequencies, HeldContexts.of(frequencies, order, max_in_memory_ngrams)
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/fr/" + "x" * 200_000
    cases = [
        (
            "http://M.Example.ORG/es/1?/en#f",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://É.com/de/a://b\n", "É.com", "/de/a://b\n", "com/de/", "block"),
        (f"://com{long_path}", "com", long_path, "com/fr/", "allow"),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(spark, [(n, case[0]) for n, case in indexed_cases], PAGES)
    results = classify_urls(
        add_conflicting_columns(pages, "host", "rule"), URL_RULES
    ).collect()
    actual = [row[:5] if row.rule else row[:4] for row in results]
    assert sort_rows(actual) == sort_rows((n, *case[1:]) for n, case in indexed_cases)
    assert all(
        row.verdict in ("allow", "block") and math.isfinite(row.score)
        for row in results
    )


def test_tied_rules_block_and_single_class_model_allows(spark):
    rules = [UrlRule("test", "/a", blocks=False), UrlRule("test", "/a", blocks=True)]
    pages = table(
        spark, [(n, f"http://x.test/{'ab'[n % 2]}{n}") for n in range(60)], PAGES
    )
    verdicts = {
        (row.page_id % 2, row.verdict) for row in classify_urls(pages, rules).collect()
    }
    assert verdicts == {(0, "block"), (1, "allow")}


@pytest.mark.parametrize("held_grams", [1_000, 25, 0])
def test_scores_match_reference_witten_bell_smoothing(spark, held_grams):
    def iter_ngrams(url):
        symbols = ["edge"] * 3 + list(url.encode()) + ["edge"]
        for pos in range(3, len(symbols)):
            yield [
                (tuple(symbols[pos - context_len : pos]), symbols[pos])
                for context_len in range(4)
            ]

    counts = Counter(
        ngram for url in KNOWN_URLS for ngrams in iter_ngrams(url) for ngram in ngrams
    )

    def log_prob(ngrams):
        prob = 1 / 257
        for context, symbol in ngrams:
            if next_counts := [
                count for (prefix, _), count in counts.items() if prefix == context
            ]:
                prob = (counts[context, symbol] + len(next_counts) * prob) / (
                    sum(next_counts) + len(next_counts)
                )
        return math.log(prob)

    urls = [*KNOWN_URLS, "ftp://ab.test/è"]
    expected = {
        url: np.mean(list(map(log_prob, iter_ngrams(url)))) + math.log(257)
        for url in urls
    }
    model = build_url_model(
        table(spark, [(url, True) for url in KNOWN_URLS], LABELLED), 3, held_grams
    )
    scored_df = model.with_scores(table(spark, zip(urls), "url string"))
    assert dict(scored_df.collect()) == pytest.approx(expected)
    assert len(model.held.rejected.grams) <= held_grams
    assert model.held.is_whole == (held_grams >= len(counts))


def test_scores_are_unchanged_when_model_exceeds_in_memory_limit(spark):
    labelled_urls = table(spark, generate_urls("training", 300), LABELLED)
    urls = [
        url for seed in ("training", "unseen") for url, _ in generate_urls(seed, 100)
    ]
    urls += [None, "", "é" * 50_000]
    pages = table(spark, [*enumerate(urls), (0, urls[0]), (None, urls[1])], PAGES)
    pages = add_conflicting_columns(pages, "score", "number", "row", "partial")
    full_model, partial_model = (
        build_url_model(labelled_urls, 6, limit) for limit in (100_000, 2_000)
    )
    assert full_model.held.is_whole and not partial_model.held.is_whole
    assert (
        0
        < len(partial_model.held.accepted.grams)
        + len(partial_model.held.rejected.grams)
        <= 2_000
    )
    assert_same_rows(
        rows(partial_model.with_scores(pages)), rows(full_model.with_scores(pages))
    )
    assert partial_model.with_scores(table(spark, [], PAGES)).collect() == []


def test_classifies_held_out_urls_accurately(spark):
    model = fit_url_model(
        table(spark, generate_urls("training", 2_000), LABELLED), held_grams=3_000
    )
    holdout = list(generate_urls("unseen", 500))
    pages = table(spark, [(n, url) for n, (url, _) in enumerate(holdout)], PAGES)
    results = classify_urls(pages, [], model).collect()
    assert (
        np.mean(
            [(row.verdict == "block") == holdout[row.page_id][1] for row in results]
        )
        > 0.98
    )
    spam_rate = np.mean([is_spam for _, is_spam in holdout])
    assert np.mean([row.block_probability for row in results]) == pytest.approx(
        spam_rate, abs=0.02
    )


def test_calibration_recovers_known_slope_and_offset():
    scores = np.linspace(-3, 3, 61)
    positives = 10_000 * sigmoid(2 * scores - 1)
    calibration = Calibration.fit(scores, positives, 10_000 - positives)
    assert (calibration.slope, calibration.offset) == pytest.approx((2, -1), abs=1e-3)


def test_audit_classifies_every_stored_page(spark, medium_dir):
    urls = dict(read_stored_rows(medium_dir, "pages", "page_id", "url"))
    blocks_by_rule = {rule.name: rule.blocks for rule in URL_RULES}
    results = url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in results) == sorted(urls)
    assert {row.rule for row in results} == {*blocks_by_rule, None}
    for row in results:
        _, host, path, *_ = urlsplit(urls[row.page_id])
        matching_rules = [
            name
            for name in blocks_by_rule
            if f".{host.lower()}".endswith("." + name[: name.index("/")])
            and path.startswith(name[name.index("/") :])
        ]
        longest_match = max(matching_rules, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host.lower(), path, longest_match)
        assert (row.verdict == "block") == blocks_by_rule.get(
            row.rule, row.block_probability > 0.5
        )


def test_empty_table_returns_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGES), URL_RULES).collect() == []
