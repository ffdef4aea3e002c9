"""Tests for nearest-neighbour search against a brute-force baseline, and for oversampling."""

import math

import numpy as np
import pandas as pd
import pytest

from kerbside.operators.neighbours import NeighbourSearch
from kerbside.operators.oversampling import resample, find_same_class_neighbours
from kerbside.plans import neighbours_sql
from kerbside.sources.tables import create_summary_table
from tests.helpers import assert_same_rows, to_pandas, rows, run_sql


def _create_points_df(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    records = zip(
        range(len(vectors)), labels, np.asarray(vectors, float).tolist(), strict=True
    )
    return create_summary_table(
        spark, records, "id bigint, label int, features array<double>"
    )


def _generate_vectors(kind: str, size: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    if kind == "smooth":
        return rng.lognormal(size=(size, 3))
    vectors = np.hstack(
        [rng.integers(0, 10, (size, 1)) / 10, rng.random((size, 8)) < 0.3]
    )
    if kind == "hot point":
        vectors[rng.random(size) < 1 / 3] = 0
    return vectors


@pytest.mark.parametrize("cell_size", [50_000, 100], ids=["one cell", "many cells"])
@pytest.mark.parametrize(
    ("kind", "power"), [("smooth", 2), ("tied", 1), ("tied", 7.5), ("hot point", 2)]
)
def test_search_matches_brute_force(spark, kind, power, cell_size):
    targets = _generate_vectors(kind, 1_500, seed=1)
    queries = np.vstack(
        [_generate_vectors(kind, 300, seed=2), targets[:5], targets[:5] - 50]
    )
    search = NeighbourSearch(4, power, cell_size=cell_size)
    nearest_df = search.nearest(
        _create_points_df(spark, queries), _create_points_df(spark, targets)
    )
    result = sorted(
        nearest_df.select("id", "neighbours.id", "neighbours.distance").collect()
    )
    distances = (np.abs(queries[:, None] - targets) ** power).sum(axis=2) ** (1 / power)
    expected = np.argsort(distances.round(9), axis=1, kind="stable")[:, :4]
    assert [ids for _, ids, _ in result] == expected.tolist()
    assert np.allclose(
        [row[2] for row in result], np.take_along_axis(distances, expected, axis=1)
    )


def test_splitting_large_cells_into_blocks_preserves_results(spark):
    points = _create_points_df(spark, _generate_vectors("smooth", 1_200, seed=4))
    blockwise_search = NeighbourSearch(cell_size=600, block_size=100)
    assert_same_rows(
        rows(find_same_class_neighbours(points, [0], blockwise_search)),
        rows(find_same_class_neighbours(points, [0])),
    )


def test_near_ties_are_broken_by_lowest_id(spark):
    points = _create_points_df(
        spark, np.random.default_rng(0).random((3_000, 2)) * 1e-11
    )
    nearest_df = (
        NeighbourSearch(2).nearest(points, points).select("neighbours.id").distinct()
    )
    assert rows(nearest_df) == [([0, 1],)]


def test_slack_bounds_approximation_error(spark):
    points = _create_points_df(spark, _generate_vectors("smooth", 1_500, seed=5))
    exact, approximate = (
        np.array(
            [row[-1] for row in rows(find_same_class_neighbours(points, [0], search))]
        )
        for search in (NeighbourSearch(), NeighbourSearch(slack=0.5, cell_size=100))
    )
    assert (approximate > exact + 1e-9).any()
    assert (approximate <= 1.5 * exact + 1e-9).all()


def test_small_classes_return_all_available_neighbours(spark):
    points = _create_points_df(spark, [[0], [3], [1]], labels=[0, 0, 1])
    assert rows(find_same_class_neighbours(points, [0, 1, 2])) == [
        (0, 1, 0, 1, 3.0),
        (1, 1, 0, 0, 3.0),
    ]


def test_rejects_vectors_containing_nan(spark):
    with pytest.raises(Exception, match="finite numbers"):
        find_same_class_neighbours(
            _create_points_df(spark, [[0], [math.nan]]), [0]
        ).collect()


def test_resampling_is_uniform_deterministic_and_skips_singleton_classes(spark):
    points = _create_points_df(
        spark, _generate_vectors("smooth", 47, seed=6), labels=[0] * 40 + [1] * 6 + [2]
    )
    class_sizes = {0: 40, 1: 6, 2: 1}
    target_sizes = {0: 10, 1: 6_006, 2: 50}
    result = resample(points, class_sizes, target_sizes)
    assert rows(result.groupBy("label").count()) == [(0, 10), (1, 6_006), (2, 1)]
    assert rows(resample(points.repartition(5), class_sizes, target_sizes)) == rows(
        result
    )
    synthetic = to_pandas(result).dropna(subset="draw_no")
    pair_counts = synthetic.groupby(["base_id", "neighbour_id"]).size()
    assert len(pair_counts) == 30 and pair_counts.between(140, 260).all()
    assert synthetic["fraction"].quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.03
    )


def _load_case_points(data_dir: str) -> pd.DataFrame:
    return run_sql(neighbours_sql.POINTS, data_dir).to_pandas().set_index("case_id")


def _compute_pairwise_distances(vectors: pd.DataFrame) -> pd.DataFrame:
    matrix = vectors.to_numpy(float)
    distances = [np.linalg.norm(matrix - vector, axis=1) for vector in matrix]
    return pd.DataFrame(distances, vectors.index, vectors.index)


def _get_fifth_nearest_distance(distances: pd.DataFrame) -> pd.Series:
    return pd.Series(
        np.sort(distances, axis=1)[:, min(5, len(distances) - 1)], distances.index
    )


def _assert_sequential_numbering(result: pd.DataFrame, sizes: dict) -> None:
    row_numbers = result.groupby("casualty_severity")["row_no"].apply(sorted).to_dict()
    assert row_numbers == {
        name: list(range(1, size + 1)) for name, size in sizes.items() if size
    }
