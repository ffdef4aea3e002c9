"""Tests for near-duplicate grouping against brute force, plus LSH and connected components."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import rows as join_sides
from kerbside.llm.components import connected_components
from kerbside.llm.near_duplicates import (
    MinMaxHashing,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kerbside.llm.queries import near_duplicate_documents
from kerbside.llm.shingles import ShingleSets
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    lower_ascii,
    generate_text,
    split_words,
    read_stored_rows,
    table,
    add_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = split_words(lower_ascii(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(docs, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    component_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(candidates, 2)
        if 180 * len(left & right) >= 80 * (len(left) + len(right))
    )
    return [
        (i, len(ngrams), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, ngrams in shingle_sets
    ]


def edited(base_words, num_edits, rng):
    tokens = list(base_words)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"change{rng.randrange(3)}"
    return " ".join(tokens)


def test_groups_handle_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = words("chain", 400)
    boundary_words = words("edge", 104)
    rows = EDGE_CASE_DOCUMENTS + [
        (200 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)
    ]
    rows += [
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:84])),
        (3, " ".join(boundary_words[21:])),
    ]
    rows += [
        (4, "Two  Words"),
        (5, "two\nwords"),
        (6, "Été"),
        (7, "été"),
        (8, ""),
        (9, None),
    ]
    rows += [
        (10, generate_text("no id", 40)),
        (11, generate_text("very long", 59_000)),
        (12, "a" * 40 + "b"),
    ]
    rows += [(13, "a" * 41), (14, "b" + "a" * 40), (15, "la " * 50), (16, "la " * 6)]
    docs = add_conflicting_columns(
        documents(spark, rows), "bucket", "first", "component", "kept"
    )
    expected = brute_force(rows, 5)
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(expected)
    assert {(2, 80, 1, False), (3, 79, 3, True), (200, 96, 171, False)} < set(expected)


@pytest.mark.parametrize("block_shingles", [100_000, 2_000])
def test_finds_all_matches_in_skewed_buckets(spark, monkeypatch, block_shingles):
    """Many documents here only match documents that are not the first member of any bucket."""
    rng = random.Random(3)
    base_words = words("base", 120)
    boilerplate = generate_text("boilerplate", 80)
    rows = [(n, edited(base_words, 5, rng)) for n in range(60)]
    rows += [
        (n, edited(base_words, rng.choice([1, 2, 2, 3]), rng)) for n in range(60, 260)
    ]
    rows += [
        (n, f"{boilerplate} {generate_text(n, rng.randrange(5, 40))}")
        for n in range(300, 400)
    ]
    hashing = MinMaxHashing(block_shingles=block_shingles)
    monkeypatch.setattr(
        join_sides, "BROADCAST_ROWS", 0 if block_shingles < 10_000 else 10**6
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = near_duplicate_groups(documents(spark, rows), hashing).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, 5))


def test_comparison_count_is_linear_for_templated_documents_just_below_threshold(spark):
    """Pairs are about 75% similar, except for two short-bodied pages, one matching a few others."""
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingMinMaxHashing(MinMaxHashing):
        def is_similar(self, intersection_size, left_size, right_size):
            if isinstance(intersection_size, np.ndarray):
                comparison_count.add(intersection_size.size)
            return super().is_similar(intersection_size, left_size, right_size)

    body_sizes = [20] * 1_200 + [18, 18, 18, 12, 14]
    rows = [
        (n, f"{generate_text('template', 124)} {generate_text(n, size)}")
        for n, size in enumerate(body_sizes)
    ]
    actual = near_duplicate_groups(
        documents(spark, rows), CountingMinMaxHashing(block_shingles=20_000)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, 5))
    assert sum(
        not row.kept for row in actual
    ) == 4 and comparison_count.value <= 3 * len(rows)


def test_near_duplicate_documents_match_brute_force(spark, small_dir):
    expected = brute_force(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 4
    )
    actual = near_duplicate_documents(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (None, generate_text("no id", 40)),
        (1, generate_text(1, 50)),
        (2, generate_text(1, 49)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "key", "row", "kept", "place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated.collect()) == sort_rows(
        rows[:5] + rows[6:-1]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_min_max_signatures_are_unbiased_with_lower_variance_than_equal_length_minhash():
    texts = [
        " ".join(words(n, 4)[offset:][:3]) for n in range(4_000) for offset in (0, 1)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    signature_matches = np.equal(
        *shingle_sets.signatures(64, seed=1).reshape(-1, 2, 64, 2).swapaxes(0, 1)
    )
    min_max = signature_matches[:, :32].mean(axis=(1, 2))
    min_only = signature_matches[:, :, 0].mean(axis=1)
    assert min_max.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max.var() < 0.8 * min_only.var()


def test_pairs_at_the_threshold_share_a_bucket():
    texts = [" ".join(words(n, 50)[:size]) for n in range(2_000) for size in (40, 50)]
    hashing = MinMaxHashing()
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    keys = shingle_sets.band_keys(
        hashing.bands, hashing.permutations_per_band, hashing.seed
    )
    band_matches = keys[::2] == keys[1::2]
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.01)


def test_connected_components_on_graph_exceeding_single_task_limit(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(1_000, n) for n in range(700, 1_300)]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(300)
    ]
    actual = connected_components(table(spark, edges, "left bigint, right bigint"), 300)
    assert sorted(actual.collect()) == sorted(find_connected_components(edges).items())
