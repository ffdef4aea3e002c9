"""Tests that exact nearest-neighbour search in high dimensions matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from kerbside.functions.vectors import as_vectors
from kerbside.operators.distances import Minkowski
from kerbside.operators.kdtree import DECIMALS, search_block


@pytest.mark.parametrize("radius", [np.inf, 1.0])
@pytest.mark.parametrize("gulf", [0.0, 1e8])
def test_high_dimensional_search_is_exact_without_all_pairwise_distances(
    monkeypatch, radius, gulf
):
    rng = np.random.default_rng(3)
    points = (rng.random((3_000, 30)) < 0.1) * 1.0
    points[:, 0] = rng.integers(4, size=len(points)) / 4
    points[::7, 0] += gulf
    query_points = points[:300]
    ids = rng.permutation(len(points))
    monkeypatch.setattr(Minkowski, "costs", None)
    queries = pa.table(
        {
            "features": as_vectors(query_points),
            "radius": np.full(len(query_points), radius),
        }
    )
    targets = pa.table({"id": ids, "features": as_vectors(points)})
    actual = search_block(queries, targets, 5, Minkowski())["neighbours"].to_pylist()
    for query, neighbours in zip(query_points, actual, strict=True):
        distances = np.sqrt(((points - query) ** 2).sum(axis=1))
        nearest_indices = np.lexsort((ids, distances.round(DECIMALS)))[:5]
        expected = [
            (ids[i], distances[i]) for i in nearest_indices if distances[i] <= radius
        ]
        assert [
            (neighbour["id"], neighbour["distance"]) for neighbour in neighbours
        ] == expected
