"""Tests for hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.hard_negatives import MiningConfig, mine_hard_negatives
from kerbside.llm.queries import read_corpus_table, training_triples
from kerbside.llm.queries_sql import TRAINING_TRIPLES
from kerbside.llm.sorted_lists import TopKCandidates, SortedLists
from tests.helpers import executed_plan
from tests.llm.corpora import (
    sort_rows,
    run_duckdb_query,
    table,
    add_conflicting_columns,
)

IS_ANCHOR = "vec_id % 5 = 0"
EDGE_CASE_ROWS = [
    (1_000, None, 1),
    (1_005, [1.0, 1.0, 1.0], None),
    (1_010, [1.0, None, 1.0], 1),
    (1_015, [1.0, math.nan, 1.0], 1),
    (1_020, [-math.inf, 1.0, 1.0], 2),
    (None, [1.0, 1.0, 1.0], 2),
    (1_025, [], 0),
    (1_030, [0.0, 0.0, 0.0], 1),
    (1_035, [0.5], 2),
    (1_040, [0.5, 0.5, 0.5, 9.0], 77),
    *[(-5, [1.0, -0.5, 0.25], 0)] * 3,
    (-5, [1.0, 1.0, 1.0], 1),
]


def _create_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<float>, label int")


def _mine_by_brute_force(rows: list[tuple], config: MiningConfig) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows_by_id = {
        vec_id: (label, vector)
        for vec_id, label, vector in sorted(valid_rows, reverse=True)
    }
    triples = []
    for anchor in (vec_id for vec_id in rows_by_id if vec_id % 5 == 0):
        label, vector = rows_by_id[anchor]
        scores = {
            n: sum(map(math.prod, zip(vector, other)))
            for n, (_, other) in rows_by_id.items()
        }
        ranked = sorted(set(rows_by_id) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if rows_by_id[n][0] == label][
            : config.positives
        ]:
            low, high = config.min_percent * scores[positive], 100 * scores[positive]
            hard_negatives = [
                n
                for n in ranked
                if rows_by_id[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sort_rows(triples)


def _mine_with_spark(spark, rows, config=MiningConfig()) -> list[tuple]:
    embeddings = add_conflicting_columns(
        _create_embeddings_df(spark, rows), "vector", "is_anchor", "shard", "place"
    )
    return sort_rows(
        mine_hard_negatives(embeddings, F.expr(IS_ANCHOR), config).collect()
    )


def test_training_triples_match_sql_without_cross_join(spark, medium_dir):
    result = training_triples(spark, medium_dir)
    embeddings = read_corpus_table(spark, medium_dir, "embeddings")
    assert (
        sort_rows(result.collect())
        == run_duckdb_query(TRAINING_TRIPLES, embeddings=embeddings)
        != []
    )
    assert "Cartesian" not in executed_plan(
        result
    ) and "NestedLoop" not in executed_plan(result)


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(3, 2, min_percent=33, scale=2, tile_values=64),
        MiningConfig(400, 1, 100),
    ],
    ids=["one tile", "scouted shards in lanes", "positives below zero"],
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, mining):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-4, 5, (240, 3)) / 4).tolist()
    vectors[::3] = [[0.5, 0.5, -0.25]] * 80
    rows = [
        (vec_id, vector, vec_id % 4) for vec_id, vector in enumerate(vectors)
    ] + EDGE_CASE_ROWS
    assert (
        _mine_with_spark(spark, rows, mining)
        == _mine_by_brute_force(rows, mining)
        != []
    )


def test_scores_are_exact_beyond_float_precision_and_raise_on_bigint_overflow(spark):
    rows = [(vec_id, [2.0**21, vec_id / 256], vec_id % 2) for vec_id in range(30)]
    assert (
        _mine_with_spark(spark, rows)
        == _mine_by_brute_force(rows, MiningConfig())
        != []
    )
    with pytest.raises(OverflowError, match="lower the scale"):
        _mine_with_spark(spark, [*rows, (99, [1e30], 1)])


def test_returns_no_rows_for_empty_input_or_no_negatives(spark):
    assert (
        _mine_with_spark(spark, [])
        == _mine_with_spark(spark, [(0, [1.0], 1), (1, [1.0], 1)])
        == []
    )


def _get_scan_stats(vectors: np.ndarray, anchor: list[int]) -> tuple[list[int], int]:
    top_k = TopKCandidates(np.array([1]), np.array([-(2**62)]), np.array([2**62]), 3)
    is_unread = np.ones(len(vectors), bool)
    for pairs in SortedLists(vectors).scored_pairs(
        np.array([anchor]), top_k, is_unread
    ):
        top_k.offer(*pairs)
    return top_k.rows[0].tolist(), int((~is_unread).sum())


def test_threshold_terminates_scan_early():
    vectors = np.random.default_rng(5).integers(-1_000, 1_000, (50_000, 3))
    top_indices, rows_scanned = _get_scan_stats(vectors, [3, -2, 0])
    assert top_indices == np.argsort(-vectors @ [3, -2, 0], kind="stable")[:3].tolist()
    assert rows_scanned < 0.05 * len(vectors)


def test_scan_continues_while_scores_tie_with_threshold():
    top_indices, rows_scanned = _get_scan_stats(
        np.array([[7]] * 100 + [[1]] * 900), [1]
    )
    assert top_indices == [0, 1, 2] and 100 <= rows_scanned < 200
