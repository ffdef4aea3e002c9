"""Pruning of individual trees in a saved MLlib ensemble.

A tree's splits are sorted in best-first growth order. Each constraint removes only whole subtrees,
which preserves the order of the remaining splits. The same ordering can therefore be reused for
any set of constraints.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# Sentinel values that mark a leaf in a saved model.
_LEAF = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


class Splits(NamedTuple):
    """A tree's splits in best-first order, stored as parallel arrays.

    A split's *total gain* is MLlib's gain multiplied by the node's total row weight.
    ``least_gain`` is the minimum total gain on the path from the root.
    """

    node: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: np.ndarray
    rows: np.ndarray
    least_gain: np.ndarray

    @classmethod
    def of(cls, nodes: dict[int, dict], is_regression: bool = False) -> "Splits":
        """Build the ordered splits from a saved tree's ``nodes``, keyed by node id."""
        splits, heap = [], []

        def push_split(node: dict, depth: int, min_gain: float) -> None:
            stats = node["impurityStats"]
            gain = node["gain"] * (stats[0] if is_regression else sum(stats))
            if node["leftChild"] >= 0:
                heapq.heappush(heap, (-gain, node["id"], depth, min(gain, min_gain)))

        push_split(nodes[0], 0, math.inf)
        while heap:
            _, node_id, depth, min_gain = heapq.heappop(heap)
            children = nodes[node_id]["leftChild"], nodes[node_id]["rightChild"]
            splits.append(
                (node_id, *children, depth, nodes[node_id]["rawCount"], min_gain)
            )
            for child in children:
                push_split(nodes[child], depth + 1, min_gain)
        *int_columns, min_gains = np.reshape(splits, (-1, len(cls._fields))).T
        return cls(*(column.astype(np.int64) for column in int_columns), min_gains)

    def nodes_after(self, indices: np.ndarray) -> np.ndarray:
        """Return the sorted ids of the nodes that remain if only splits at ``indices`` are kept."""
        return np.sort(np.concatenate([[0], self.left[indices], self.right[indices]]))


@dataclass(frozen=True)
class TreePruner:
    """Prunes a tree to the splits that best-first growth would produce under given constraints.

    Attributes:
        max_leaves: maximum number of leaves per tree, or None for no limit.
        max_depth: maximum depth, or None for no limit.
        min_split: minimum number of rows required to split a node.
        min_total_gain: minimum total gain required to split a node.
        is_regression: whether nodes store target moments, as in boosted trees, rather than
            per-class weights.
    """

    max_leaves: int | None = None
    max_depth: int | None = None
    min_split: int = 2
    min_total_gain: float = 0.0
    is_regression: bool = False

    def kept(self, splits: Splits) -> np.ndarray:
        """Return the indices of the ``splits`` retained after pruning."""
        is_allowed = (
            (splits.depth < (math.inf if self.max_depth is None else self.max_depth))
            & (splits.rows >= self.min_split)
            & (splits.least_gain >= self.min_total_gain)
        )
        indices = np.flatnonzero(is_allowed)
        return indices if self.max_leaves is None else indices[: self.max_leaves - 1]

    def destinations(self, splits: Splits, leaf_ids: np.ndarray) -> np.ndarray:
        """Map each leaf of the unpruned tree to the leaf that receives its rows after pruning.

        Ids are assigned in pre-order, so this is the largest retained id not above the leaf's own.
        """
        retained_ids = splits.nodes_after(self.kept(splits))
        return retained_ids[np.searchsorted(retained_ids, leaf_ids, side="right") - 1]

    def apply(self, tree: pa.Table) -> pa.Table:
        """Return the pruned node table, with nodes renumbered in their original order."""
        nodes = {node["id"]: node for node in tree["nodeData"].to_pylist()}
        splits = Splits.of(nodes, self.is_regression)
        split_indices = self.kept(splits)
        internal_ids = set(splits.node[split_indices].tolist())
        retained_ids = splits.nodes_after(split_indices).tolist()
        new_ids = {old: new for new, old in enumerate(retained_ids)}

        def remap_node(node: dict) -> dict:
            child_keys = ("leftChild", "rightChild")
            updates = (
                {key: new_ids[node[key]] for key in child_keys}
                if node["id"] in internal_ids
                else _LEAF
            )
            return {**node, **updates, "id": new_ids[node["id"]]}

        node_data = pa.array(
            [remap_node(nodes[node_id]) for node_id in retained_ids],
            tree["nodeData"].type,
        )
        return pa.table(
            {"treeID": tree["treeID"][: len(node_data)], "nodeData": node_data}
        )
