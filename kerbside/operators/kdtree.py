"""NumPy routines for nearest-neighbour search: k-d tree partitioning and per-block search."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from kerbside.functions.vectors import as_matrix
from kerbside.operators.distances import Minkowski
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# Distances are compared to this many decimal places, with ties broken by the lower id.
DECIMALS = 9
_TIE_TOLERANCE = 2 * 10.0**-DECIMALS
_LEAF_SIZE = 96
_MAX_BUFFERED_PAIRS = 2_000_000

# At this dimensionality, small leaves prune too few pairs to beat a matrix product on large ones.
_HIGH_DIMENSION_THRESHOLD = 8
_SCREENED_LEAF_SIZE = 1_024
_PAIRS_PER_BATCH = 100_000

# Query row indices, target row indices, and the distances between them.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class KdTree:
    """A k-d tree that partitions space into numbered leaves, each with its points' bounding box."""

    def __init__(
        self,
        points: np.ndarray,
        max_leaf_size: int,
        min_leaf_size: int,
        metric: Minkowski,
    ):
        """Split nodes larger than ``max_leaf_size``, keeping ``min_leaf_size`` or more per side."""
        self.metric = metric
        self._splits: dict[int, tuple[int, float, int]] = {}
        self._leaves: dict[int, int] = {}
        lows, highs = [], []
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            split = len(node_points) > max(
                max_leaf_size, 2 * min_leaf_size
            ) and _find_max_variance_split(node_points, min_leaf_size, metric)
            if not split:
                self._leaves[node] = len(self._leaves)
                lows.append(node_points.min(axis=0))
                highs.append(node_points.max(axis=0))
            else:
                axis, threshold = split
                child = 2 * len(self._splits) + 1
                self._splits[node] = (axis, threshold, child)
                is_below = node_points[:, axis] <= threshold
                stack += [
                    (child, node_points[is_below]),
                    (child + 1, node_points[~is_below]),
                ]
        self.enclose(np.array(lows), np.array(highs))

    def enclose(self, lows: np.ndarray, highs: np.ndarray) -> None:
        """Set the leaf bounding boxes, given in leaf order, and propagate them to the root."""
        self._boxes = {
            node: (lows[leaf], highs[leaf]) for node, leaf in self._leaves.items()
        }
        for node in sorted(self._splits, reverse=True):
            child = self._splits[node][2]
            (left_low, left_high), (right_low, right_high) = (
                self._boxes[child],
                self._boxes[child + 1],
            )
            self._boxes[node] = (
                np.minimum(left_low, right_low),
                np.maximum(left_high, right_high),
            )

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that contains any of ``points``, with their row indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self._leaves:
                yield self._leaves[node], rows
            elif len(rows):
                axis, threshold, child = self._splits[node]
                is_below = points[rows, axis] <= threshold
                stack += [(child, rows[is_below]), (child + 1, rows[~is_below])]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        leaves = np.zeros(len(points), dtype=np.int32)
        for leaf, rows in self.homes(points):
            leaves[rows] = leaf
        return leaves

    def other_leaves(
        self, points: np.ndarray, cost_bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows from other leaves within their cost bound of its box.

        The caller may tighten ``cost_bounds`` in place between iterations.
        """
        point_leaves = self.locate(points)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                self.metric.box_costs(points[rows], *self._boxes[node])
                <= cost_bounds[rows]
            ]
            if node in self._leaves:
                rows = rows[point_leaves[rows] != self._leaves[node]]
                if len(rows):
                    yield self._leaves[node], rows
            elif len(rows):
                child = self._splits[node][2]
                stack += [(child, rows), (child + 1, rows)]


def _find_max_variance_split(
    points: np.ndarray, min_leaf_size: int, metric: Minkowski
) -> tuple[int, float] | None:
    """Return the max-variance axis and a threshold leaving ``min_leaf_size`` per side, or None."""
    low, high = np.sort(points, axis=0)[[min_leaf_size - 1, -min_leaf_size]]
    clipped = points.clip(low, high)
    axis = int(
        np.where(low < high, metric.spreads(clipped, 4 * min_leaf_size), -1).argmax()
    )
    if low[axis] == high[axis]:
        return None
    mean = clipped[:, axis].mean()
    return axis, float(mean if low[axis] <= mean < high[axis] else low[axis])


def _radii_to_cost_bounds(radii: np.ndarray, power: float) -> np.ndarray:
    return (radii + _TIE_TOLERANCE) ** power


def _to_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def find_cells_within_radius(
    tree: KdTree, vectors: pa.Array, radii: pa.Array
) -> pa.Array:
    """Return the leaves that may hold a point within each vector's radius, excluding its own."""
    cost_bounds = _radii_to_cost_bounds(radii.to_numpy(), tree.metric.power)
    matches = list(tree.other_leaves(as_matrix(vectors), cost_bounds))
    rows = np.concatenate([np.arange(0), *(rows for _, rows in matches)])
    leaves = np.repeat(
        [leaf for leaf, _ in matches], [len(rows) for _, rows in matches]
    )
    order = np.argsort(rows, kind="stable")
    return _to_list_array(
        rows[order], pa.array(leaves[order].astype(np.int32)), len(vectors)
    )


def _select_top_k_pairs(
    pairs: Sequence[Pairs], target_ids: np.ndarray, count: int
) -> Pairs:
    """Return the top ``count`` pairs per query, ordered by distance and then target id."""
    query_rows, target_rows, distances = map(np.concatenate, zip(*pairs, strict=True))
    order = np.lexsort((target_ids[target_rows], distances.round(DECIMALS), query_rows))
    sorted_rows = query_rows[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < count
    ]
    return query_rows[order], target_rows[order], distances[order]


def _find_candidate_pairs(
    queries: np.ndarray,
    radii: np.ndarray,
    targets: np.ndarray,
    count: int,
    metric: Minkowski,
) -> Iterator[Pairs]:
    """Yield, per leaf, the pairs among each query's ``count`` nearest so far, including ties."""
    tree = KdTree(targets, _LEAF_SIZE, count, metric)
    power = metric.power
    target_rows_by_leaf = dict(tree.homes(targets))
    best_costs = np.full((len(queries), count), np.inf)
    cost_bounds = _radii_to_cost_bounds(radii, power)
    for leaf, rows in chain(
        tree.homes(queries), tree.other_leaves(queries, cost_bounds)
    ):
        costs = metric.costs(queries[rows], targets[target_rows_by_leaf[leaf]])
        has_candidate = costs.min(axis=1) <= cost_bounds[rows]
        rows = rows[has_candidate]
        costs = costs[has_candidate]
        best_costs[rows] = np.partition(
            np.hstack([best_costs[rows], costs]), count - 1
        )[:, :count]
        cost_bounds[rows] = np.minimum(
            cost_bounds[rows],
            _radii_to_cost_bounds(best_costs[rows, -1] ** (1 / power), power),
        )
        query_idx, target_idx = np.nonzero(costs <= cost_bounds[rows, None])
        yield rows[query_idx], target_rows_by_leaf[leaf][target_idx], costs[
            query_idx, target_idx
        ] ** (1 / power)


def _estimate_squared_distances(
    queries: np.ndarray, augmented_targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances from one matrix product, plus a rounding error bound per query.

    ``augmented_targets`` has one column per target: -2 times its components, 1, its squared norm.
    """
    squared_norms = np.einsum("ij,ij->i", queries, queries)
    error_bounds = (
        4
        * len(augmented_targets)
        * np.finfo(float).eps
        * (squared_norms + augmented_targets[-1].max())
    )
    return (
        np.column_stack([queries, squared_norms, np.ones(len(queries))])
        @ augmented_targets,
        error_bounds,
    )


def _find_euclidean_candidate_pairs(
    queries: np.ndarray,
    radii: np.ndarray,
    targets: np.ndarray,
    count: int,
    metric: Minkowski,
) -> Iterator[Pairs]:
    """Euclidean :func:`_find_candidate_pairs` that prunes by estimate before exact computation."""
    tree = KdTree(targets, _SCREENED_LEAF_SIZE, count, metric)
    target_rows_by_leaf = dict(tree.homes(targets))
    best_costs = np.full((len(queries), count), np.inf)
    cost_bounds = _radii_to_cost_bounds(radii, 2)
    for leaf, query_rows in chain(
        tree.homes(queries), tree.other_leaves(queries, cost_bounds)
    ):
        leaf_targets = targets[target_rows_by_leaf[leaf]]
        centred = leaf_targets - leaf_targets[0]
        augmented_targets = np.vstack(
            [-2 * centred.T, np.ones(len(leaf_targets)), (centred**2).sum(axis=1)]
        )
        for rows in np.array_split(
            query_rows, len(query_rows) * len(leaf_targets) // _PAIRS_PER_BATCH + 1
        ):
            costs, error_bounds = _estimate_squared_distances(
                queries[rows] - leaf_targets[0], augmented_targets
            )
            has_candidate = costs.min(axis=1) <= cost_bounds[rows] + error_bounds
            rows = rows[has_candidate]
            costs = costs[has_candidate]
            error_bounds = error_bounds[has_candidate, None]
            leaf_best_costs = (
                np.partition(costs, min(count, len(leaf_targets)) - 1)[:, :count]
                + error_bounds
            )
            best_costs[rows] = np.sort(np.hstack([best_costs[rows], leaf_best_costs]))[
                :, :count
            ]
            cost_bounds[rows] = np.minimum(
                cost_bounds[rows],
                _radii_to_cost_bounds(np.sqrt(best_costs[rows, -1]), 2),
            )
            candidate_idx = np.flatnonzero(
                costs <= cost_bounds[rows, None] + error_bounds
            )
            query_idx = rows[candidate_idx // len(leaf_targets)]
            target_idx = candidate_idx % len(leaf_targets)
            exact_costs = ((queries[query_idx] - leaf_targets[target_idx]) ** 2).sum(
                axis=1
            )
            within_bound = exact_costs <= cost_bounds[query_idx]
            yield query_idx[within_bound], target_rows_by_leaf[leaf][
                target_idx[within_bound]
            ], np.sqrt(exact_costs[within_bound])


def search_block(
    queries: pa.Table, targets: pa.Table, count: int, metric: Minkowski
) -> pa.Table:
    """Return each query's ``features`` and nearest target ``neighbours`` within its ``radius``."""
    query_matrix = as_matrix(queries["features"])
    target_matrix = as_matrix(targets["features"])
    target_ids = targets["id"].to_numpy()
    pairs, num_buffered = [], 0
    is_wide_and_large = (
        target_matrix.shape[1] >= _HIGH_DIMENSION_THRESHOLD
        and len(target_matrix) > _SCREENED_LEAF_SIZE
    )
    find_pairs = (
        _find_euclidean_candidate_pairs
        if is_wide_and_large and metric == Minkowski(2.0)
        else _find_candidate_pairs
    )
    for batch in find_pairs(
        query_matrix, queries["radius"].to_numpy(), target_matrix, count, metric
    ):
        pairs.append(batch)
        num_buffered += len(batch[0])
        if num_buffered > _MAX_BUFFERED_PAIRS:
            pairs = [_select_top_k_pairs(pairs, target_ids, count)]
            num_buffered = 0
    query_rows, target_rows, distances = _select_top_k_pairs(pairs, target_ids, count)
    neighbour_table = (
        targets.drop_columns("features")
        .take(target_rows)
        .add_column(0, "rounded", pa.array(distances.round(DECIMALS)))
        .append_column("distance", pa.array(distances))
    )
    neighbour_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbour_table.columns],
        neighbour_table.column_names,
    )
    neighbours = _to_list_array(query_rows, neighbour_structs, len(queries))
    return pa.table({"features": queries["features"], "neighbours": neighbours})
