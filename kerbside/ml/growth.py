"""Distributed tree training: aggregation passes for large nodes and a shuffle for small ones.

Large nodes are split one tree level per pass, with each block computing partial statistics. For a
small node the statistics would outnumber the rows, so its rows are shuffled to a single task, which
grows the whole subtree locally (PLANET; Panda et al., 2009). Only levels with large nodes therefore
need a pass, and no subtree is grown from more than ``MAX_BRANCH_ROWS`` rows.

Multiple ensembles, each with its own blocks, can share the passes and the shuffle. A *block* is a
tuple that starts with the block ID, the rows' bin codes and labels, the ensemble index, and the
per-tree sample count of each row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import Row

from kerbside.ml.binning import BinnedRows, Bins, unpacked
from kerbside.ml.splitting import (
    SplitCriterion,
    Sample,
    Tree,
    grow_subtree,
    leaves_reached,
    locate_selected_nodes,
)
from kerbside.shipping import sent_once, register_module_by_value

register_module_by_value(__name__)

MAX_BRANCH_ROWS = 200_000
_ROWS_PER_TASK = 2_000_000
_MAX_COLLECTED_SUMS = 2_000_000
_FOREST_BLOCKS_PER_TASK = 4

# Up to this depth, aggregation passes alone need no more stages than using a shuffle.
_SHALLOW = 4

# Up to this many nodes, a boolean mask per node is faster than traversing the tree for each row.
_MAX_MASKED_NODES = 1_024

# (ensemble index, tree index)
TreeKey = tuple[int, int]

# Per tree: the top levels grown by passes, and an upper bound on each pending node's row count.
PartialTrees = dict[TreeKey, tuple[Tree, dict[int, float]]]

# Per tree: its current ``test`` and ``left`` arrays, and the leaves whose rows are requested.
NodeRequests = dict[TreeKey, tuple[np.ndarray, np.ndarray, np.ndarray]]


class EnsembleConfig(NamedTuple):
    """Ensemble training settings; ``amounts`` returns the given rows' contributions to a tree."""

    rule: SplitCriterion
    amounts: Callable[[tuple, int, np.ndarray], np.ndarray]
    seed: int


class TreeGrower(NamedTuple):
    """Jointly trained ``ensembles`` and the three partition functions that executors run."""

    ensembles: Sequence[EnsembleConfig]
    summed: Callable
    dealt: Callable
    grown: Callable


def _chance(seed: int, purpose: str, tree: int, place: int) -> np.random.Generator:
    """Create a random generator that is deterministic across passes and task retries."""
    return np.random.default_rng([seed % 2**64, tree, place, *purpose.encode()])


def make_row_sampling_rng(seed: int, tree: int, block: int) -> np.random.Generator:
    """Create the random generator used to sample a block's rows for a tree."""
    return _chance(seed, "rows", tree, block)


def _get_leaf_rows(
    test: np.ndarray,
    left: np.ndarray,
    nodes: np.ndarray,
    is_sampled: np.ndarray,
    evaluate_split: Callable[[int], np.ndarray],
) -> list[np.ndarray]:
    """Return each given leaf's sampled row indices; ``evaluate_split`` runs a test on all rows."""
    is_on_path = np.bincount(nodes, minlength=len(test)) > 0
    leaf_rows = {}
    for node in np.flatnonzero(test)[::-1]:
        is_on_path[node] = is_on_path[left[node]] or is_on_path[left[node] + 1]
    stack = [(0, is_sampled)]
    while stack:
        node, node_mask = stack.pop()
        if is_on_path[node] and test[node]:
            right_mask = node_mask & evaluate_split(test[node])
            stack += [
                (left[node], node_mask ^ right_mask),
                (left[node] + 1, right_mask),
            ]
        elif is_on_path[node]:
            leaf_rows[node] = np.flatnonzero(node_mask)
    return [leaf_rows[node] for node in nodes]


def _filter_block_requests(block: tuple, wanted: NodeRequests) -> NodeRequests:
    return {key: request for key, request in wanted.items() if key[0] == block[3]}


def _assign_rows_to_nodes(
    block: tuple, wanted: NodeRequests, ensemble: EnsembleConfig
) -> Iterator[tuple[TreeKey, Sample, np.ndarray, int]]:
    """Assign a block's sampled rows to the ``wanted`` nodes of each tree.

    Yields the tree key, the rows sorted by node, each row's index into the requested nodes, and
    the number of requested nodes.
    """
    (_, codes, labels, _, sample_counts, *_), bins = block, ensemble.rule.bins
    evaluate_split = cache(partial(bins.outcomes_of_test, codes))
    for key, (test, left, nodes) in wanted.items():
        is_sampled = sample_counts[key[1]] > 0
        if len(test) <= _MAX_MASKED_NODES:
            leaf_rows = _get_leaf_rows(test, left, nodes, is_sampled, evaluate_split)
            rows = np.concatenate(leaf_rows)
            node_indices = np.arange(len(nodes)).repeat(list(map(len, leaf_rows)))
        else:
            rows = np.flatnonzero(is_sampled)
            leaf_ids = leaves_reached(bins, test, left, codes, rows)
            matched, node_indices = locate_selected_nodes(nodes, leaf_ids, len(test))
            order = node_indices.astype(np.min_scalar_type(len(nodes))).argsort(
                kind="stable"
            )
            rows = rows.take(matched.take(order))
            node_indices = node_indices.take(order)
        sample = (
            codes.take(rows, axis=1),
            labels.take(rows),
            ensemble.amounts(block, key[1], rows),
        )
        yield key, sample, node_indices, len(nodes)


def _front_sums(
    block: tuple, wanted: NodeRequests, ensemble: EnsembleConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (
            ensemble.rule.sums_of_all(sample, node_indices, count),
            np.diff(_compute_node_offsets(node_indices, count)),
        )
        for _, sample, node_indices, count in _assign_rows_to_nodes(
            block, wanted, ensemble
        )
    ]


def _compute_node_offsets(places: np.ndarray, count: int) -> np.ndarray:
    """Return the start offset of each node's rows, followed by the end offset of the last node."""
    return places.searchsorted(np.arange(count + 1))


def _merge_node_stats(one: dict, other: dict) -> dict:
    merged = {
        key: tuple(map(np.add, one[key], other[key]))
        for key in one.keys() & other.keys()
    }
    return one | other | merged


def _aggregate_node_stats(
    blocks: Iterable[tuple], wanted: NodeRequests, ensembles: Sequence[EnsembleConfig]
) -> list[dict]:
    """Aggregate a partition's statistics and merged-row counts for each tree's requested nodes."""
    totals = {}
    for block in blocks:
        if block_requests := _filter_block_requests(block, wanted):
            block_stats = _front_sums(
                block, wanted=block_requests, ensemble=ensembles[block[3]]
            )
            totals = _merge_node_stats(
                totals, dict(zip(block_requests, block_stats, strict=True))
            )
    return [totals]


def _dealt(
    blocks: Iterable[tuple], wanted: NodeRequests, ensembles: Sequence[EnsembleConfig]
) -> Iterator[tuple[tuple[TreeKey, int], Sample]]:
    """Yield each block's rows keyed by tree and requested node, ready for the shuffle."""
    for block in blocks:
        for key, sample, node_indices, count in _assign_rows_to_nodes(
            block, _filter_block_requests(block, wanted), ensembles[block[3]]
        ):
            row_ranges = pairwise(_compute_node_offsets(node_indices, count))
            for node, (start, end) in zip(
                wanted[key][2].tolist(), row_ranges, strict=True
            ):
                if start < end:
                    yield (key, node), tuple(array[..., start:end] for array in sample)


def _grow_assigned_subtrees(
    groups: Iterable[tuple],
    depths: dict[tuple[TreeKey, int], int],
    ensembles: Sequence[EnsembleConfig],
) -> Iterator[tuple[TreeKey, tuple[int, tuple]]]:
    """Grow a subtree for each node in a partition and yield ``(tree key, (node, subtree))``."""
    for (key, node), chunks in groups:
        rule, _, seed = ensembles[key[0]]
        sample = tuple(
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks, strict=True)
        )
        rng = _chance(seed, "branch", key[1], node)
        yield key, (node, tuple(grow_subtree(sample, depths[key, node], rule, rng)))


@contextmanager
def growth_of(
    context: SparkContext, ensembles: Sequence[EnsembleConfig]
) -> Iterator[TreeGrower]:
    """Broadcast the partition functions for ``ensembles`` once, for reuse across all passes."""
    funcs = [
        partial(func, ensembles=ensembles)
        for func in (_aggregate_node_stats, _dealt, _grow_assigned_subtrees)
    ]
    with ExitStack() as stack:
        yield TreeGrower(
            ensembles,
            *(stack.enter_context(sent_once(context, func)) for func in funcs),
        )


class _Frontier(NamedTuple):
    """The ``nodes`` to split in the next pass.

    Uses histogram subtraction: only the smaller of two siblings is aggregated (``summed``), and
    the other's statistics are derived by subtracting from the parent's. ``pairs`` holds each
    node's index into both ``summed`` and the totals in ``parents``.
    """

    nodes: np.ndarray
    summed: np.ndarray
    pairs: np.ndarray | None = None
    parents: tuple[np.ndarray, np.ndarray] | None = None

    def totals(
        self, sums: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive the statistics and merged-row counts of ``nodes`` from those of ``summed``."""
        if self.parents is None:
            return sums, sizes
        (parent_sums, parent_sizes), pairs = self.parents, self.pairs
        is_aggregated = self.summed[pairs] == self.nodes
        return (
            np.where(
                is_aggregated[:, None], sums[:, pairs], (parent_sums - sums)[:, pairs]
            ),
            np.where(is_aggregated, sizes[pairs], (parent_sizes - sizes)[pairs]),
        )


def _tops(blocks: RDD, trees: Iterable[TreeKey], growth: TreeGrower) -> PartialTrees:
    """Split the large nodes of all ``trees``, one level per pass."""
    rules = {key: growth.ensembles[key[0]].rule for key in trees}
    root = np.array([0])
    partial_trees = {
        key: (Tree.of_leaves(np.zeros((len(rule.class_weights) or 2, 1))), {})
        for key, rule in rules.items()
    }
    frontiers, num_partitions = (
        dict.fromkeys(partial_trees, _Frontier(root, root)),
        blocks.getNumPartitions(),
    )
    while frontiers:
        requests = {
            key: _build_node_request(partial_trees[key][0], frontier.summed)
            for key, frontier in frontiers.items()
        }
        sums_per_partition = sum(
            len(frontiers[key].summed) * len(rules[key].bins.feature)
            for key in frontiers
        )
        reduce_depth = (
            1 if sums_per_partition * num_partitions <= _MAX_COLLECTED_SUMS else 3
        )
        stats_rdd = blocks.mapPartitions(partial(growth.summed, wanted=requests))
        totals, current_frontiers, frontiers = (
            stats_rdd.treeReduce(_merge_node_stats, reduce_depth),
            frontiers,
            {},
        )
        for key, frontier in current_frontiers.items():
            rule, _, seed = growth.ensembles[key[0]]
            max_local_rows = MAX_BRANCH_ROWS if rule.max_depth > _SHALLOW else 0
            (tree, pending_nodes), (sums, sizes) = partial_trees[key], frontier.totals(
                *totals[key]
            )
            first_child, tree.sums[:, frontier.nodes] = len(tree.test), sums[..., 0]
            rng = _chance(seed, "top", key[1], first_child)
            tree, split_nodes, is_splittable = tree.split(
                frontier.nodes, sums, rule, rng
            )
            case_counts = rule.rows(tree.sums[:, first_child:])
            row_bounds = np.minimum(sizes[split_nodes].repeat(2), case_counts)
            small_nodes = np.flatnonzero(
                is_splittable & (row_bounds <= max_local_rows)
            ).tolist()
            partial_trees[key] = tree, pending_nodes | {
                first_child + i: row_bounds[i] for i in small_nodes
            }
            if len(
                large_nodes := np.flatnonzero(
                    is_splittable & (row_bounds > max_local_rows)
                )
            ):
                split_indices, pairs = np.unique(large_nodes // 2, return_inverse=True)
                smaller_siblings = 2 * split_indices + case_counts.reshape(-1, 2)[
                    split_indices
                ].argmin(axis=1)
                parent_stats = (
                    sums[:, split_nodes[split_indices]],
                    sizes[split_nodes[split_indices]],
                )
                frontiers[key] = _Frontier(
                    first_child + large_nodes,
                    first_child + smaller_siblings,
                    pairs,
                    parent_stats,
                )
    return partial_trees


def _build_node_request(
    partial_tree: Tree, nodes: Iterable[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return partial_tree.test, partial_tree.left, np.fromiter(nodes, np.intp)


def grown_tree(
    blocks: RDD, tree: int, places: Iterable[int], growth: TreeGrower
) -> dict[int, Tree]:
    """Grow the tree with index ``tree`` for each ensemble index in ``places``."""
    partial_trees, subtrees = (
        _tops(blocks, [(ensemble_index, tree) for ensemble_index in places], growth),
        [],
    )
    if any(pending_nodes for _, pending_nodes in partial_trees.values()):
        with _grow_subtrees(blocks, partial_trees, growth) as subtrees_rdd:
            subtrees = subtrees_rdd.collect()
    return {
        key[0]: _attach_subtrees(
            partial_tree, (subtree for tree_key, subtree in subtrees if tree_key == key)
        )
        for key, (partial_tree, _) in partial_trees.items()
    }


def _attach_subtrees(partial_tree: Tree, subtrees: Iterable[tuple[int, tuple]]) -> Tree:
    return partial_tree.grafted({node: Tree(*fields) for node, fields in subtrees})


@contextmanager
def _grow_subtrees(
    blocks: RDD, tops: PartialTrees, growth: TreeGrower
) -> Iterator[RDD]:
    """Yield an RDD of ``(tree key, (node, subtree))`` for the pending small nodes in ``tops``."""
    requests = {
        key: _build_node_request(tree, pending_nodes)
        for key, (tree, pending_nodes) in tops.items()
        if pending_nodes
    }
    if not requests:
        yield blocks.context.emptyRDD()
        return
    sizes = {
        (key, node): num_rows
        for key in requests
        for node, num_rows in tops[key][1].items()
    }
    depths = {(key, node): int(tops[key][0].depth[node]) for key, node in sizes}
    num_partitions = max(
        blocks.getNumPartitions(), math.ceil(sum(sizes.values()) / _ROWS_PER_TASK)
    )
    partition_sizes = np.zeros(min(num_partitions, len(sizes)))
    partition_by_node = {}
    for node_key in sorted(sizes, key=sizes.get, reverse=True):
        partition_by_node[node_key] = int(partition_sizes.argmin())
        partition_sizes[partition_by_node[node_key]] += sizes[node_key]
    samples_rdd = blocks.mapPartitions(partial(growth.dealt, wanted=requests))
    grouped_rdd = samples_rdd.groupByKey(len(partition_sizes), partition_by_node.get)
    subtrees_rdd = grouped_rdd.mapPartitions(partial(growth.grown, depths=depths))
    try:
        yield subtrees_rdd
    finally:
        subtrees_rdd.cleanShuffleDependencies()


def _bootstrap_block(
    block: Row, bins: Bins, trees: Sequence[int], bootstrap: bool, seed: int
) -> tuple:
    """Unpack a block and add per-tree sample counts, using a Poisson bootstrap if enabled.

    A sum of Poisson counts is also Poisson, so a merged row needs only one draw per tree.
    """
    block_id, codes, labels, counts = unpacked(block, bins)

    def draw_sample_counts(tree: int) -> np.ndarray:
        sample_counts = (
            make_row_sampling_rng(seed, tree, block_id).poisson(counts)
            if bootstrap
            else counts
        )
        return sample_counts.astype(np.min_scalar_type(sample_counts.max()))

    return (
        block_id,
        codes,
        labels,
        0,
        {tree: draw_sample_counts(tree) for tree in trees},
    )


def _get_bootstrap_counts(block: tuple, tree: int, rows: np.ndarray) -> np.ndarray:
    return block[4][tree].take(rows)[None]


class PartialForest(NamedTuple):
    """A batch of trees with their large nodes split, and the ``blocks`` with their sample counts."""

    blocks: RDD
    tops: PartialTrees
    growth: TreeGrower


@contextmanager
def forest_tops(
    rows: BinnedRows,
    trees: Sequence[int],
    rule: SplitCriterion,
    bootstrap: bool,
    seed: int,
) -> Iterator[PartialForest]:
    """Sample the rows for all ``trees`` once, then split their large nodes in shared passes."""
    resample = partial(
        _bootstrap_block, bins=rows.bins, trees=trees, bootstrap=bootstrap, seed=seed
    )
    context = rows.blocks.sparkSession.sparkContext
    num_partitions = max(
        context.defaultParallelism, math.ceil(rows.tasks / _FOREST_BLOCKS_PER_TASK)
    )
    blocks = rows.blocks.coalesce(num_partitions).rdd.map(resample)
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        with growth_of(
            context, [EnsembleConfig(rule, _get_bootstrap_counts, seed)]
        ) as grower:
            yield PartialForest(
                blocks, _tops(blocks, [(0, tree) for tree in trees], grower), grower
            )
    finally:
        blocks.unpersist()


@contextmanager
def forest_trees(begun: PartialForest, trees: Sequence[int]) -> Iterator[RDD]:
    """Yield an RDD with the index and completed :class:`Tree` for each of ``trees``.

    Consume the RDD inside the ``with`` block, as its shuffle data is cleaned up on exit.
    """
    blocks = begun.blocks
    partial_trees = {(0, tree): begun.tops[0, tree] for tree in trees}
    class_weights = begun.growth.ensembles[0].rule.class_weights

    def assemble_tree(
        key: TreeKey, subtrees: Iterable[tuple[int, tuple]]
    ) -> tuple[int, Tree]:
        return key[1], _attach_subtrees(
            partial_trees[key][0], filter(None, subtrees)
        ).decisive(class_weights)

    with _grow_subtrees(blocks, partial_trees, begun.growth) as subtrees_rdd:
        if complete_trees := [
            (key, None)
            for key, (_, pending_nodes) in partial_trees.items()
            if not pending_nodes
        ]:
            subtrees_rdd = subtrees_rdd.union(
                blocks.context.parallelize(complete_trees, 1)
            )
        num_partitions = min(len(trees), blocks.getNumPartitions() // 4 + 1)
        yield subtrees_rdd.groupByKey(num_partitions, itemgetter(1)).map(
            lambda group: assemble_tree(*group)
        )
