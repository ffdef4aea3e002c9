"""NumPy routines for growing trees on binned rows, using MLlib's gains and constraints.

Each node is described by its sufficient statistics, or *sums*: row counts per class, or total
weight and weighted residual for a boosted tree. They are integer multiples of a fixed step, so
summation is exact in any order. A *test* is the id of a candidate split, with 0 meaning no split.
"""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbside.ml.binning import Bins
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

_GAINS_PER_BATCH = 16_000
_STEPS_PER_BATCH = 4
_TEST_BITS = 31

# Per-row bin codes, labels and contributions to the node sums.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SplitCriterion:
    """Selects splits by Gini gain if ``class_weights`` is set, otherwise by variance reduction.

    ``features`` is the number of features sampled per node, and ``min_gain`` is per unit of node
    weight. For regression, ``least_weight`` (the minimum row weight) gives an upper bound on a
    node's row count.
    """

    bins: Bins
    max_depth: int
    features: int
    min_leaf_weight: float
    min_leaf_rows: int = 0
    min_gain: float = 0.0
    class_weights: tuple[float, ...] = ()
    least_weight: float = 1.0

    def sums(
        self, sample: Sample, rows: np.ndarray, nodes: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Compute left-child sums per node and split, given the node of each of ``rows``."""
        return self.sums_of_all(
            tuple(array.take(rows, axis=-1) for array in sample), nodes, num_nodes
        )

    def sums_of_all(
        self, sample: Sample, nodes: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Compute :meth:`sums` over the whole sample, given the node of every row."""
        codes, labels, row_stats = sample
        if not (num_classes := len(self.class_weights)):
            return self.bins.sums(codes, row_stats, nodes, num_nodes)
        groups = labels.astype(np.intp) * num_nodes + nodes
        return self.bins.sums(
            codes, row_stats, groups, num_classes * num_nodes
        ).reshape(num_classes, num_nodes, -1)

    def rows(self, sums: np.ndarray) -> np.ndarray:
        """Return the row count implied by ``sums``, which is an upper bound for regression."""
        return sums.sum(axis=0) if self.class_weights else sums[0] / self.least_weight

    def _weighed(self, sums: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        if not self.class_weights:
            return sums[0], [sums[1]]
        targets = [
            counts * weight
            for counts, weight in zip(sums, self.class_weights, strict=True)
        ]
        return sum(targets), targets

    def may_split(self, sums: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return which nodes are under the depth limit, impure and large enough for two leaves."""
        is_impure = np.count_nonzero(sums, axis=0) > bool(self.class_weights)
        has_min_weight = self._weighed(sums)[0] >= 2 * self.min_leaf_weight
        has_min_rows = self.rows(sums) >= 2 * self.min_leaf_rows
        return (depth < self.max_depth) & is_impure & has_min_weight & has_min_rows

    def _candidates(
        self, left_sums: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return a per-node mask of splits on sampled features with enough rows on both sides."""
        left_size = left_sums.sum(axis=0) if self.class_weights else left_sums[0]
        num_features = len(self.bins.cuts)
        smaller_size = np.minimum(left_size, left_size[:, :1] - left_size)
        is_candidate = smaller_size > (
            max(self.min_leaf_rows - 1, 0) if self.class_weights else 0
        )
        if self.features < num_features:
            random_keys = rng.random((len(left_size), num_features))
            is_sampled = random_keys < np.sort(random_keys)[:, self.features, None]
            is_candidate &= is_sampled.take(self.bins.feature, axis=1)
        return is_candidate

    def _gains(self, sums: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute gains for candidate splits only, since few qualify deep in a tree."""
        candidates = np.flatnonzero(self._candidates(sums, rng))
        flat_sums = sums.reshape(len(sums), -1)
        left_sums = flat_sums.take(candidates, axis=1)
        parent_sums = sums[..., 0].take(candidates // sums.shape[2], axis=1)
        right_sums = parent_sums - left_sums
        parent_weight = self._weighed(parent_sums)[0]
        (left_weight, left_targets), (right_weight, right_targets) = self._weighed(
            left_sums
        ), self._weighed(right_sums)
        smaller_weight = np.minimum(left_weight, right_weight)
        is_valid = (smaller_weight > 0) & (smaller_weight >= self.min_leaf_weight)
        if self.min_leaf_rows > 1 and not self.class_weights:
            is_valid &= (
                np.minimum(self.rows(left_sums), self.rows(right_sums))
                >= self.min_leaf_rows
            )
        squared_diffs = sum(
            (left * right_weight - right * left_weight) ** 2
            for left, right in zip(left_targets, right_targets, strict=True)
        )
        gains = (
            squared_diffs
            * is_valid
            / (left_weight * right_weight * parent_weight + ~is_valid)
        )
        all_gains = np.zeros(flat_sums.shape[1])
        all_gains[candidates] = gains * (
            gains >= parent_weight * max(self.min_gain, np.finfo(float).eps)
        )
        return all_gains.reshape(sums.shape[1:])

    def best(
        self, sums: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split id and total gain. The id is 0 if no split qualifies."""
        split_ids = []
        gains = []
        batch_size = _GAINS_PER_BATCH // sums.shape[2] + 1
        for start in range(0, sums.shape[1], batch_size):
            batch_gains = self._gains(sums[:, start : start + batch_size], rng)
            split_ids.append(batch_gains.argmax(axis=1))
            gains.append(batch_gains.max(axis=1))
        return np.concatenate(split_ids), np.concatenate(gains)


def leaves_reached(
    bins: Bins,
    node_splits: np.ndarray,
    left: np.ndarray,
    codes: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the leaf id for each of ``rows`` in the tree given by ``node_splits`` and ``left``."""
    leaf_ids, indices, steps = np.zeros(len(rows), np.intp), np.arange(len(rows)), 0
    nodes = leaf_ids
    while (split_ids := node_splits.take(nodes)).any():
        if steps and not steps % _STEPS_PER_BATCH:
            leaf_ids[indices], active = nodes, np.flatnonzero(split_ids > 0)
            rows, indices, nodes, split_ids = (
                x.take(active) for x in (rows, indices, nodes, split_ids)
            )
        nodes, steps = (
            left.take(nodes) + bins.outcomes(codes, rows, split_ids),
            steps + 1,
        )
    leaf_ids[indices] = nodes
    return leaf_ids


def find_leaves_from_outcomes(
    outcomes: np.ndarray, node_splits: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Compute :func:`leaves_reached` from precomputed split ``outcomes`` that trees can share.

    A node's left child and split id are packed into one integer, so each step needs only two
    lookups. Indices are always in range; ``mode="wrap"`` just skips NumPy's bounds check.
    """
    packed_nodes, indices = left << _TEST_BITS | node_splits, np.arange(len(outcomes))
    packed_leaves, row_offsets = (
        np.zeros(len(outcomes), np.intp),
        indices * outcomes.shape[1],
    )
    current, split_ids = np.full(len(indices), packed_nodes[0]), np.full(
        len(indices), node_splits[0]
    )
    while len(indices):
        for _ in range(_STEPS_PER_BATCH):
            split_ids += row_offsets
            current >>= _TEST_BITS
            current += outcomes.take(split_ids, mode="wrap").view(np.uint8)
            current = packed_nodes.take(current, mode="wrap")
            np.bitwise_and(current, 2**_TEST_BITS - 1, out=split_ids)
        if len(active := np.flatnonzero(split_ids > 0)) < 0.8 * len(indices):
            packed_leaves[indices] = current
            indices, row_offsets, current, split_ids = (
                x.take(active) for x in (indices, row_offsets, current, split_ids)
            )
    return packed_leaves >> _TEST_BITS


def locate_selected_nodes(
    selected: np.ndarray, nodes: np.ndarray, tree_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``nodes`` found in ``selected``, and their positions in it."""
    position_by_node = np.full(tree_size, -1)
    position_by_node[selected] = np.arange(len(selected))
    positions = position_by_node.take(nodes)
    matches = np.flatnonzero(positions >= 0)
    return matches, positions.take(matches)


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node id.

    Rows above the threshold of a node's ``test`` go to its right child, ``left + 1``. A leaf has
    ``test`` 0, and its ``left`` points to itself.
    """

    test: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_leaves(
        cls, sums: np.ndarray, depth: np.ndarray | int = 0, start_id: int = 0
    ) -> "Tree":
        """Create leaf nodes with the given ``sums``, numbered from ``start_id``."""
        node_ids = start_id + np.arange(sums.shape[1])
        return cls(0 * node_ids, node_ids, 0 * node_ids + depth, 0.0 * node_ids, sums)

    def _followed_by(self, *others: "Tree") -> "Tree":
        return Tree(
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in zip(self, *others, strict=True)
            )
        )

    def split(
        self,
        frontier: np.ndarray,
        sums: np.ndarray,
        criterion: SplitCriterion,
        rng: np.random.Generator,
    ) -> tuple["Tree", np.ndarray, np.ndarray]:
        """Split the ``frontier`` nodes that have sufficient gain, given their ``sums``.

        Returns the new tree, the frontier indices of the split nodes, and a mask of the new nodes
        that can be split further.
        """
        split_ids, gains = criterion.best(sums, rng)
        parent_indices = np.flatnonzero(split_ids)
        parents = frontier[parent_indices]
        left_sums = sums[:, parent_indices, split_ids[parent_indices]]
        child_sums = np.stack(
            [left_sums, sums[:, parent_indices, 0] - left_sums], axis=2
        ).reshape(len(sums), -1)
        children = Tree.of_leaves(
            child_sums, self.depth[parents].repeat(2) + 1, len(self.test)
        )
        tree = self._followed_by(children)
        tree.test[parents], tree.gain[parents] = (
            split_ids[parent_indices],
            gains[parent_indices],
        )
        tree.left[parents] = children.left[::2]
        return tree, parent_indices, criterion.may_split(children.sums, children.depth)

    def grafted(self, subtrees: dict[int, "Tree"]) -> "Tree":
        """Return a copy of the tree with leaves replaced by ``subtrees``, keyed by leaf id."""
        tree = self._followed_by()
        descendants = []
        offset = len(self.test) - 1
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree._replace(left=subtree.left + offset)
            if subtree.test[0]:
                for target, source in zip(tree, reindexed, strict=True):
                    target[..., leaf] = source[..., 0]
            descendants.append(Tree(*(array[..., 1:] for array in reindexed)))
            offset += len(subtree.test) - 1
        return tree._followed_by(*descendants)

    def keeping(self, split_mask: np.ndarray) -> "Tree":
        """Return the tree pruned at every node not in ``split_mask``, renumbered in level order."""
        split_mask = split_mask & (self.test > 0)
        levels = [np.array([0])]
        while len(parents := levels[-1][split_mask[levels[-1]]]):
            levels.append((self.left[parents, None] + (0, 1)).ravel())
        order = np.concatenate(levels)
        is_split = split_mask[order]
        node_splits, _, depth, gain, sums = (array[..., order] for array in self)
        return Tree(
            node_splits * is_split,
            left_children(is_split),
            depth,
            gain * is_split,
            sums,
        )

    def decisive(self, class_weights: tuple[float, ...]) -> "Tree":
        """Collapse subtrees whose leaves all predict the same class, as MLlib does."""
        predictions = (self.sums.T * class_weights).argmax(axis=1)
        for depth in reversed(range(self.depth.max())):
            nodes = np.flatnonzero((self.depth == depth) & (self.test > 0))
            left_pred = predictions[self.left[nodes]]
            right_pred = predictions[self.left[nodes] + 1]
            predictions[nodes] = np.where(left_pred == right_pred, left_pred, -1)
        return self.keeping(predictions < 0)

    def best_first(self, max_leaves: int) -> "Tree":
        """Return the tree that best-first growth would produce with at most ``max_leaves``."""
        split_mask = np.zeros(len(self.test), bool)
        heap = [(0.0, 0)]
        for _ in range(min(max_leaves - 1, np.count_nonzero(self.test))):
            _, node = heapq.heappop(heap)
            split_mask[node] = True
            for child in (self.left[node], self.left[node] + 1):
                heapq.heappush(heap, (-self.gain[child], child))
        return self.keeping(split_mask)


def left_children(is_split: np.ndarray) -> np.ndarray:
    """Return the ``left`` array for a tree whose nodes are numbered in level order."""
    return np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))


def grow_subtree(
    sample: Sample, depth: int, criterion: SplitCriterion, rng: np.random.Generator
) -> Tree:
    """Grow the subtree rooted at a node at ``depth`` from that node's rows.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other's sums are
    derived by subtracting from the parent's.
    """
    rows = np.arange(len(sample[1]))
    frontier = np.array([0])
    nodes = np.zeros_like(rows)
    sums = criterion.sums(sample, rows, nodes, 1)
    tree = Tree.of_leaves(sums[..., 0], depth)
    while True:
        start_id = len(tree.test)
        tree, parent_indices, can_split = tree.split(frontier, sums, criterion, rng)
        if not len(pairs := np.flatnonzero(can_split.reshape(-1, 2).any(axis=1))):
            return tree
        split_ids = tree.test.take(nodes)
        if len(active := np.flatnonzero(split_ids > 0)) < 0.8 * len(rows):
            rows = rows.take(active)
            nodes = nodes.take(active)
            split_ids = split_ids.take(active)
        nodes = tree.left.take(nodes) + criterion.bins.outcomes(
            sample[0], rows, split_ids
        )
        smaller = 2 * pairs + criterion.rows(tree.sums[:, start_id:]).reshape(-1, 2)[
            pairs
        ].argmin(axis=1)
        matches, positions = locate_selected_nodes(
            start_id + smaller, nodes, len(tree.test)
        )
        smaller_sums = criterion.sums(sample, rows.take(matches), positions, len(pairs))
        children = np.concatenate([smaller, smaller ^ 1])
        child_sums = np.concatenate(
            [smaller_sums, sums.take(parent_indices[pairs], axis=1) - smaller_sums],
            axis=1,
        )
        frontier = start_id + children[can_split[children]]
        sums = child_sums.compress(can_split[children], axis=1)
