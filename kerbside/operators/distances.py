"""Minkowski distances between vectors whose trailing axes may represent one-hot categories.

A *cost* is the distance raised to the metric's power. It preserves ordering and avoids roots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

_FLAG_VALUES = np.array([[0.0], [1.0]])


def _categorical_costs(
    query_levels: np.ndarray, target_levels: np.ndarray
) -> np.ndarray:
    """Count the one-hot indicators that differ. A missing level has no indicator set."""
    return (query_levels != target_levels) * (
        (query_levels >= 0).astype(float) + (target_levels >= 0)
    )


def _indicator(
    level: np.ndarray, nearer: np.ndarray, farther: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Interpolate the one-hot indicator for ``level`` between two parent rows."""
    return (level == nearer) * (1 - share) + (level == farther) * share


@dataclass(frozen=True)
class Minkowski:
    """Minkowski distance of order ``power``.

    The last ``categories`` axes hold level codes, or -1 if missing. They contribute exactly as
    their one-hot encodings would, regardless of cardinality.
    """

    power: float = 2.0
    categories: int = 0

    @property
    def coded_axes(self) -> int:
        """The number of trailing axes that encode categorical features."""
        return self.categories

    def with_one_level(self, points: np.ndarray) -> np.ndarray:
        """Return the numeric features followed by each categorical feature's dominant level."""
        return points

    def costs(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the query-by-target cost matrix. Axes constant across targets are summed once.

        On axes where all queries are 0 or 1, powers are computed for those two values only.
        """
        num_numeric = targets.shape[1] - self.categories
        is_varying = (targets != targets[0]).any(axis=0)
        masked_queries = np.where(is_varying, targets[0], queries)
        costs = np.repeat(
            self.box_costs(masked_queries, targets[0], targets[0])[:, None],
            len(targets),
            1,
        )
        is_one = queries == 1
        is_binary = (is_one | (queries == 0)).all(axis=0)
        for axis in np.flatnonzero(is_varying):
            query_values = queries[:, axis, None]
            target_values = targets[:, axis]
            if axis >= num_numeric:
                costs += _categorical_costs(query_values, target_values)
            elif is_binary[axis]:
                costs += (np.abs(_FLAG_VALUES - target_values) ** self.power).take(
                    is_one[:, axis], axis=0
                )
            else:
                costs += np.abs(query_values - target_values) ** self.power
        return costs

    def box_costs(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each point's minimum cost to the bounding box from ``low`` to ``high``."""
        num_numeric = points.shape[1] - self.categories
        deltas = np.abs(points - points.clip(low, high))
        level_costs = (deltas[:, num_numeric:] > 0) * _categorical_costs(
            points[:, num_numeric:], low[num_numeric:]
        )
        return (deltas[:, :num_numeric] ** self.power).sum(axis=1) + level_costs.sum(
            axis=1
        )

    def spreads(self, points: np.ndarray, min_level_count: int) -> np.ndarray:
        """Return the variance along each axis.

        Categorical axes ignore levels with fewer than ``min_level_count`` points. Those points have
        neighbours in other levels anyway, so splitting them off would save no comparisons.
        """
        variances = points.var(axis=0)
        for axis in range(points.shape[1] - self.categories, points.shape[1]):
            level_counts = np.unique(points[:, axis], return_counts=True)[1]
            frequencies = level_counts[level_counts >= min_level_count] / len(points)
            variances[axis] = frequencies @ (1 - frequencies)
        return variances


@dataclass(frozen=True)
class BlendedMinkowski(Minkowski):
    """Minkowski distance that supports synthetic points interpolated between two parent rows.

    A point holds its numeric features, the nearer parent's levels, the farther parent's levels and
    the farther parent's weight. Its one-hot indicators are the weighted average of the parents'.
    """

    @property
    def coded_axes(self) -> int:
        return 2 * self.categories + 1

    def with_one_level(self, points: np.ndarray) -> np.ndarray:
        return points[:, : -self.categories - 1]

    def _parts(self, points: np.ndarray) -> list[np.ndarray]:
        """Split one or more points into numeric features, nearer and farther levels, and weight."""
        num_numeric = points.shape[-1] - self.coded_axes
        return np.split(points, num_numeric + self.categories * np.arange(3), axis=-1)

    def _category_costs(
        self, query_parts: Sequence[np.ndarray], target_parts: np.ndarray
    ) -> np.ndarray:
        """Compute one categorical feature's costs. Only the four parents' indicators can differ."""
        parent_levels = [*query_parts[:2], *target_parts[:2]]
        costs = np.zeros((len(query_parts[0]), target_parts.shape[1]))
        for i, level in enumerate(parent_levels):
            is_new = reduce(
                np.logical_and,
                [level != seen for seen in parent_levels[:i]],
                level >= 0,
            )
            if is_new.any():
                deltas = np.abs(
                    _indicator(level, *query_parts) - _indicator(level, *target_parts)
                )
                costs += is_new * deltas**self.power
        return costs

    def _costs_of_levels(
        self, query_levels: np.ndarray, target_parts: np.ndarray
    ) -> np.ndarray:
        """Compute costs once per level for non-synthetic queries; unmatched levels share a cost."""
        target_levels = np.unique(np.append(target_parts[:2], -1))
        indices = np.searchsorted(target_levels, query_levels)
        lookup_levels = np.append(target_levels, np.inf)[:, None]
        cost_table = self._category_costs(
            (lookup_levels, lookup_levels, 0.0), target_parts
        )
        return cost_table[
            np.where(
                lookup_levels[indices, 0] == query_levels, indices, len(target_levels)
            )
        ]

    def costs(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        num_numeric = targets.shape[1] - self.coded_axes
        no_synthetic_queries = not queries[:, -1].any()
        costs = Minkowski(self.power).costs(
            queries[:, :num_numeric], targets[:, :num_numeric]
        )
        for axis in range(num_numeric, num_numeric + self.categories):
            feature_axes = [axis, axis + self.categories, -1]
            if no_synthetic_queries and len(queries) > len(targets):
                costs += self._costs_of_levels(
                    queries[:, axis], targets.T[feature_axes]
                )
            else:
                costs += self._category_costs(
                    queries.T[feature_axes, :, None], targets.T[feature_axes]
                )
        return costs

    def box_costs(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each point's cost to the bounding box.

        Where the nearer levels differ, each has at least as much weight as the other side can give
        it, which bounds the difference between the indicators.
        """
        numeric_values, nearer, farther, share = self._parts(points)
        deltas, level_deltas, *_ = self._parts(np.abs(points - points.clip(low, high)))
        _, min_nearer, min_farther, _ = self._parts(low)
        *_, max_farther, max_share = self._parts(high)
        nearer_weight = _indicator(nearer, nearer, farther, share)
        in_farther_range = (nearer >= min_farther) & (nearer <= max_farther)
        point_level_costs = (nearer >= 0) * (
            nearer_weight - in_farther_range * max_share
        ) ** self.power
        box_level_costs = (min_nearer >= 0) * (nearer_weight - max_share) ** self.power
        level_costs = (level_deltas > 0) * (point_level_costs + box_level_costs)
        return (deltas**self.power).sum(axis=1) + level_costs.sum(axis=1)

    def spreads(self, points: np.ndarray, min_level_count: int) -> np.ndarray:
        """Return variances for the numeric and nearer-level axes, and zero for the rest.

        Those axes give the tightest distance bounds, so the tree should split on them first.
        """
        return np.pad(
            super().spreads(self.with_one_level(points), min_level_count),
            (0, self.categories + 1),
        )
