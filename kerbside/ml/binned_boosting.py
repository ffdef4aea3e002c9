"""Gradient boosting on binned rows with MLlib's loss. Blocks cache row margins between rounds.

Each fit needs many short passes, so rounds are batched across fits, even on different datasets.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Row, SparkSession

from kerbside.ml.binning import BinnedRows, Bins, unpacked
from kerbside.ml.growth import (
    EnsembleConfig,
    grown_tree,
    growth_of,
    make_row_sampling_rng,
)
from kerbside.ml.splitting import SplitCriterion, Tree, leaves_reached
from kerbside.ml.training import TrainingSet
from kerbside.shipping import sent_once, register_module_by_value
from kerbside.sources.paths import delete

register_module_by_value(__name__)

ROUNDS_PER_CHECKPOINT = 10

# Task startup costs more than a pass over one block, so each task processes several blocks.
MAX_BLOCKS_PER_TASK = 16

_MAX_RESIDUAL = 4


class BoostingConfig(NamedTuple):
    """Settings for one fit. Each of its ``rounds`` samples ``row_share`` of the training rows."""

    training: TrainingSet
    rule: SplitCriterion
    rounds: int
    rate: float
    row_share: float
    seed: int

    def weight(self, tree: int) -> float:
        """Return the weight for tree index ``tree``: 1 for the first, else the learning rate."""
        return self.rate if tree else 1.0


def compute_margin_updates(tree: Tree, learning_rate: float) -> np.ndarray:
    """Return the margin update that each node would contribute as a leaf."""
    weights, residuals = tree.sums
    return learning_rate * residuals / np.where(weights > 0, weights, 1)


def _init_boosting_block(block: Row, bins: Bins, place: int) -> tuple:
    block_id, codes, labels, counts = unpacked(block, bins)
    downcast_counts = counts.astype(np.min_scalar_type(-counts.max() - 1))
    return block_id, codes, labels, place, {}, downcast_counts, np.zeros(len(labels))


def _build_initial_blocks(fits: Sequence[BoostingConfig]) -> RDD:
    sc, rdds = fits[0].training.spark.sparkContext, []
    for fit_idx, fit in enumerate(fits):
        binned = BinnedRows.of(fit.training, fit.seed)
        rdds.append(
            binned.blocks.rdd.map(
                partial(_init_boosting_block, bins=binned.bins, place=fit_idx)
            )
        )
    blocks = sc.union(rdds)
    min_tasks = math.ceil(blocks.getNumPartitions() / MAX_BLOCKS_PER_TASK)
    return blocks.coalesce(max(sc.defaultParallelism, min_tasks))


def _update_blocks(
    blocks: Iterable[tuple], tree: int, last_trees: Broadcast, settings: Sequence[tuple]
) -> Iterator[tuple]:
    """Yield the blocks of unfinished fits, adding the previous tree's output to their margins.

    Each block also stores this round's sample counts, so the round's passes need not resample.
    """
    for block_id, codes, labels, fit_idx, _, counts, margins in blocks:
        (bins, num_rounds, subsample_rate, seed), sample_counts = (
            settings[fit_idx],
            counts,
        )
        if tree >= num_rounds:
            continue
        if tree:
            test, left, margin_updates = last_trees.value[fit_idx]
            leaf_indices = leaves_reached(
                bins, test, left, codes, np.arange(len(labels))
            )
            margins = margins + margin_updates.take(leaf_indices)
        if subsample_rate < 1:
            sample_counts = (
                make_row_sampling_rng(seed, tree, block_id)
                .binomial(counts, subsample_rate)
                .astype(counts.dtype)
            )
        yield block_id, codes, labels, fit_idx, {tree: sample_counts}, counts, margins


def _compute_residual_stats(
    block: tuple, tree: int, rows: np.ndarray, class_weights: np.ndarray, unit: float
) -> np.ndarray:
    """Return weights and weighted residuals of sampled ``rows``, rounded to multiples of ``unit``.

    The first tree is fitted to the labels encoded as -1 and 1, which is half their residuals.
    """
    labels, sample_counts, margins = (
        array.take(rows) for array in (block[2], block[4][tree], block[-1])
    )
    weight_units = (class_weights / unit).take(labels)
    scale = 2 if tree else 1
    return np.rint(
        [weight_units, scale * weight_units * (2.0 * labels - 1 - np.tanh(margins))]
    ) * (sample_counts * unit)


def _build_ensemble_config(fit: BoostingConfig) -> EnsembleConfig:
    unit = 2 * math.ulp(_MAX_RESIDUAL * fit.training.total_weight)
    weights = np.array([fit.training.weights[0], fit.training.weights[1]])
    return EnsembleConfig(
        fit.rule,
        partial(_compute_residual_stats, class_weights=weights, unit=unit),
        fit.seed,
    )


def _release_storage(
    spark: SparkSession, cached: list[RDD], saved: list[RDD], keep: int = 0
) -> None:
    """Unpersist cached RDDs and delete checkpoints, retaining the latest ``keep`` of each."""
    while len(cached) > keep:
        cached.pop(0).unpersist()
    while len(saved) > keep:
        if checkpoint_dir := saved.pop(0).getCheckpointFile():
            delete(spark, checkpoint_dir)


def fit_boosted_trees(fits: Sequence[BoostingConfig]) -> Iterator[dict[int, Tree]]:
    """For each boosting round, yield every active fit's new tree, keyed by index in ``fits``."""
    spark = fits[0].training.spark
    blocks = _build_initial_blocks(fits)
    settings = [(fit.rule.bins, fit.rounds, fit.row_share, fit.seed) for fit in fits]
    sc = blocks.context
    cached = []
    checkpointed = []
    last_trees = {}
    with ExitStack() as stack:
        growth = stack.enter_context(
            growth_of(sc, list(map(_build_ensemble_config, fits)))
        )
        update_blocks = stack.enter_context(
            sent_once(sc, partial(_update_blocks, settings=settings))
        )
        stack.callback(_release_storage, spark, cached, checkpointed)
        for round_idx in range(max(fit.rounds for fit in fits)):
            trees_bc = sc.broadcast(last_trees)
            stack.callback(trees_bc.destroy)
            blocks = blocks.mapPartitions(
                partial(update_blocks, tree=round_idx, last_trees=trees_bc)
            )
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if round_idx and not round_idx % ROUNDS_PER_CHECKPOINT:
                blocks.checkpoint()
                checkpointed.append(blocks)
            active_indices = [
                fit_idx for fit_idx, fit in enumerate(fits) if round_idx < fit.rounds
            ]
            trees = grown_tree(blocks, round_idx, active_indices, growth)
            _release_storage(spark, cached, checkpointed, keep=1)
            yield trees
            last_trees = {
                fit_idx: (
                    tree.test,
                    tree.left,
                    compute_margin_updates(tree, fits[fit_idx].weight(round_idx)),
                )
                for fit_idx, tree in trees.items()
            }
