"""Compare neighbour search on interpolated sparse vectors with a dense one-hot reference."""

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kerbside.functions.sparse_vectors import SPARSE, sparse_vector
from kerbside.operators import distances as metrics
from kerbside.operators.distances import BlendedMinkowski
from kerbside.operators.neighbours import NeighbourSearch
from kerbside.sources.tables import create_summary_table

AREAS, KINDS, ROWS = 5_000, 3, 1_500


def _indicators(slots: np.ndarray, num_levels: int) -> np.ndarray:
    return (slots[:, :, None] == np.arange(num_levels)).any(axis=1).astype(float)


def _compute_minkowski_distances(
    vectors: np.ndarray, query_index: int, power: float
) -> np.ndarray:
    return (np.abs(vectors - vectors[query_index]) ** power).sum(axis=1) ** (1 / power)


@pytest.fixture(scope="module")
def blends(spark):
    """Return sparse points and their dense vectors.

    Every third row is real and the rest are interpolated. Category levels may be missing or shared.
    """
    rng = np.random.default_rng(5)
    numeric_values = rng.random((ROWS, 2)).round(1)
    area = rng.integers(-1, np.where(rng.random((2, ROWS)) < 0.3, AREAS, 3))
    start_slots, end_slots = np.stack(
        [area, rng.choice([-1, *AREAS + np.arange(KINDS)], (2, ROWS))], -1
    )
    fraction = np.where(np.arange(ROWS) % 3, rng.integers(0, 20, ROWS) / 20, 0)
    records = zip(
        range(ROWS),
        *(
            column.tolist()
            for column in (numeric_values, start_slots, end_slots, fraction)
        ),
    )
    df = create_summary_table(
        spark,
        records,
        "id bigint, x array<double>, a array<int>, b array<int>, fraction double",
    )
    start_vector, end_vector = (
        sparse_vector(df.x, slots, AREAS + KINDS) for slots in (df.a, df.b)
    )
    interpolated = SPARSE.interpolate(start_vector, end_vector, df.fraction)
    points = df.select(
        "id",
        F.when(df.id % 3 == 0, start_vector).otherwise(interpolated).alias("features"),
    )
    start_one_hot, end_one_hot = (
        _indicators(slots, AREAS + KINDS) for slots in (start_slots, end_slots)
    )
    dense_vectors = np.hstack(
        [
            numeric_values,
            start_one_hot + fraction[:, None] * (end_one_hot - start_one_hot),
        ]
    )
    return points.checkpoint(), dense_vectors[:, dense_vectors.any(axis=0)]


@pytest.mark.parametrize(("power", "cell_size"), [(2, 10_000), (1.5, 200)])
def test_neighbours_of_real_and_synthetic_rows_match_brute_force(
    blends, power, cell_size
):
    points, dense_vectors = blends
    search = NeighbourSearch(4, power, cell_size=cell_size)
    neighbours_df = search.nearest(points.filter("id % 11 = 0"), points)
    results = neighbours_df.select(
        "id", "neighbours.id", "neighbours.distance"
    ).collect()
    assert len(results) == len(range(0, ROWS, 11))
    for query_id, neighbour_ids, distances in results:
        expected_distances = _compute_minkowski_distances(
            dense_vectors, query_id, power
        )
        assert (
            neighbour_ids
            == np.argsort(expected_distances.round(9), kind="stable")[:4].tolist()
        )
        assert distances == pytest.approx(expected_distances[neighbour_ids])


@pytest.mark.parametrize(
    "are_real", [True, False], ids=["real targets", "synthetic targets"]
)
def test_search_between_real_only_and_synthetic_only_rows(blends, are_real):
    points, dense_vectors = blends
    is_target = (F.col("id") % 3 == 0) == are_real
    queries = points.filter(~is_target & (F.col("id") < 60))
    neighbours_df = NeighbourSearch(1).nearest(queries, points.filter(is_target))
    results = neighbours_df.select("id", "neighbours.distance").collect()
    assert len(results) == queries.count()
    for query_id, (distance,) in results:
        target_distances = _compute_minkowski_distances(dense_vectors, query_id, 2)[
            (np.arange(ROWS) % 3 == 0) == are_real
        ]
        assert distance == pytest.approx(target_distances.min())


@pytest.mark.parametrize("power", [1, 2, 7.5])
@pytest.mark.parametrize("numbers", [0, 2])
def test_bounding_box_cost_is_a_lower_bound(power, numbers):
    rng = np.random.default_rng(1)
    metric = BlendedMinkowski(power, categories=2)
    array_specs = [(0, 3, (300, numbers)), (-1, 6, (300, 4)), (0, 6, (300, 1))]
    values, levels, tenths = (rng.integers(*spec) for spec in array_specs)
    points = np.hstack([values / 2, levels, tenths / 10])
    assert not metric.costs(points, points).diagonal().any()
    for box_points in np.split(points, 150):
        bounds = metric.box_costs(
            points, box_points.min(axis=0), box_points.max(axis=0)
        )
        assert (
            bounds.any()
            and (bounds <= metric.costs(points, box_points).min(axis=1) + 1e-12).all()
        )


def _to_dense_vector(vector: Row) -> np.ndarray:
    indicators = np.bincount(np.add(vector.slots, 1), vector.shares, vector.levels + 1)[
        1:
    ]
    return np.concatenate([vector.numbers, indicators])


def test_real_rows_are_compared_with_synthetic_rows_once_per_level(monkeypatch):
    rng = np.random.default_rng(3)
    comparison_counts = []
    original_indicator = metrics._indicator
    levels = rng.integers(-1, 40, (2_000, 1))
    parent_levels = rng.integers(-1, 20, (2, 30, 1))
    fractions = rng.random((30, 1)) / 2
    queries = np.hstack([0.0 * levels, levels, levels, 0 * levels])
    targets = np.hstack([0 * fractions, *parent_levels, fractions])
    interpolated = (
        _indicators(parent_levels[0], 40) * (1 - fractions)
        + _indicators(parent_levels[1], 40) * fractions
    )
    expected = (np.abs(_indicators(levels, 40)[:, None] - interpolated) ** 1.5).sum(
        axis=2
    )

    def indicator_spy(*args):
        comparison_counts.append(np.broadcast(*args).size)
        return original_indicator(*args)

    monkeypatch.setattr(metrics, "_indicator", indicator_spy)
    assert np.allclose(
        BlendedMinkowski(1.5, 1).costs(queries, targets), expected, 0, 1e-12
    )
    assert sum(comparison_counts) < expected.size / 10
