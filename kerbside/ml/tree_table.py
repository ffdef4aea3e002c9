"""Tree ensembles trained on binned features, stored as a table with one compact row per tree."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.vectors import as_vectors
from kerbside.ml.binning import Bins
from kerbside.ml.splitting import (
    SplitCriterion,
    Tree,
    find_leaves_from_outcomes,
    left_children,
)
from kerbside.ml.stages import Stage
from kerbside.ml.training import steady_score, with_probabilities
from kerbside.operators.columns import union_by_name
from kerbside.shipping import register_module_by_value
from kerbside.sources.tables import create_summary_table
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

# Trees are scored in batches of about this size, so no process holds a large forest in memory.
PART_BYTES = 32 * 2**20

TREE_SCHEMA = "tree int, tests binary, leaves binary, size bigint, gains array<double>"


def serialize_tree(
    number: int, tree: Tree, node_values: np.ndarray, bins: Bins
) -> tuple:
    """Serialize a level-order tree whose nodes predict ``node_values`` as a ``TREE_SCHEMA`` row."""
    split_bytes = tree.test.astype(np.int32).tobytes()
    leaf_bytes = node_values[tree.test == 0].tobytes()
    gains = np.bincount(bins.feature[tree.test], tree.gain, len(bins.cuts))
    return (
        number,
        split_bytes,
        leaf_bytes,
        len(split_bytes) + len(leaf_bytes),
        gains.tolist(),
    )


def write_trees(
    spark: SparkSession, trees: RDD, rule: SplitCriterion, max_leaves: int | None
) -> DataFrame:
    """Prune indexed ``trees`` and write them to Parquet with class probabilities as leaf values."""

    def to_row(number: int, unpruned_tree: Tree) -> tuple:
        tree = unpruned_tree.best_first(max_leaves) if max_leaves else unpruned_tree
        weights = tree.sums.T * rule.class_weights
        probabilities = weights / np.maximum(
            weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        normalized_tree = tree._replace(gain=tree.gain / (tree.gain.sum() or 1))
        return serialize_tree(number, normalized_tree, probabilities, rule.bins)

    return materialize_to_parquet(
        spark.createDataFrame(trees.map(lambda pair: to_row(*pair)), TREE_SCHEMA)
    )


def _votes(
    trees: pa.Table, bins: Bins, binned_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for ``binned_rows``."""
    outcomes = bins.all_outcomes(bins.columns(binned_rows))
    for split_bytes, leaf_bytes in zip(trees["tests"], trees["leaves"], strict=True):
        split_ids = np.frombuffer(split_bytes.as_buffer(), np.int32).astype(np.intp)
        leaf_node_ids = find_leaves_from_outcomes(
            outcomes, split_ids, left_children(split_ids > 0)
        )
        leaf_indices = (split_ids == 0).cumsum() - 1
        leaf_values = np.frombuffer(leaf_bytes.as_buffer()).reshape(
            leaf_indices[-1] + 1, -1
        )
        yield leaf_values.take(leaf_indices.take(leaf_node_ids), axis=0)


@dataclass(eq=False)
class TreeTable(Stage):
    """A forest stored as a ``trees`` table (``TREE_SCHEMA``) and its split thresholds, ``cuts``."""

    trees: DataFrame
    cuts: Sequence[Sequence[float]]

    @property
    def importances(self) -> list[float]:
        """Feature importances, as each feature's fraction of the total split gain."""
        gains = np.sum([row.gains for row in self._by_tree("gains")], axis=0)
        return (gains / (gains.sum() or 1)).tolist()

    def _by_tree(self, column: str) -> list:
        return sorted(self.trees.select("tree", column).collect())

    def _sent(self, trees: DataFrame) -> Broadcast:
        table = trees.select("tree", "tests", "leaves").toArrow().sort_by("tree")
        return trees.sparkSession.sparkContext.broadcast(table)

    def _sum_of(self, broadcast_trees: Broadcast) -> Column:
        bins = Bins(self.cuts)

        @F.arrow_udf("array<double>")
        def sum_votes(vectors: pa.Array) -> pa.Array:
            unique_rows, inverse_indices = np.unique(
                bins.coded(vectors), return_inverse=True
            )
            return as_vectors(
                sum(_votes(broadcast_trees.value, bins, unique_rows))[inverse_indices]
            )

        return sum_votes("features")

    def _chances(self, votes: Column, trees: int) -> Column:
        return F.transform(votes, lambda total: total / trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tree_sizes = [row.size for row in self._by_tree("size")]
        batch_starts = np.unique(
            np.cumsum(tree_sizes) // PART_BYTES, return_index=True
        )[1].tolist()
        for start, end in pairwise([*batch_starts, len(tree_sizes)]):
            broadcast_trees = self._sent(
                self.trees.filter(F.col("tree").between(start, end - 1))
            )
            votes = self._sum_of(broadcast_trees)
            if start:
                votes = F.zip_with("_votes", votes, lambda acc, x: acc + x)
            dataset = dataset.withColumn("_votes", votes)
            if end < len(tree_sizes):
                dataset = materialize_to_parquet(dataset)
                broadcast_trees.destroy()
        probabilities = self._chances(F.col("_votes"), len(tree_sizes))
        return with_probabilities(dataset, probabilities).drop("_votes")


@dataclass(eq=False)
class BoostedTable(TreeTable):
    """Gradient-boosted trees, whose predictions sum to a margin."""

    @classmethod
    def of(
        cls, spark: SparkSession, rows: Iterable[tuple], bins: Sequence[Bins]
    ) -> list["BoostedTable"]:
        """Build one model per entry in ``bins`` from tree ``rows`` prefixed with a model index.

        Rows are buffered as they arrive and written to Parquet in batches.
        """
        schema = f"model int, {TREE_SCHEMA}"
        batch_dfs = []
        buffer = []
        buffer_bytes = 0
        for row in rows:
            if buffer_bytes > PART_BYTES:
                batch_dfs.append(
                    materialize_to_parquet(create_summary_table(spark, buffer, schema))
                )
                buffer, buffer_bytes = [], 0
            buffer.append(row)
            buffer_bytes += row[-2]
        trees_df = union_by_name(
            [
                *batch_dfs,
                materialize_to_parquet(create_summary_table(spark, buffer, schema)),
            ]
        )
        return [
            cls(
                trees_df.filter(F.col("model") == model_index).drop("model"),
                model_bins.cuts,
            )
            for model_index, model_bins in enumerate(bins)
        ]

    def first(self, num_rounds: int) -> "BoostedTable":
        """Return the model truncated to its first ``num_rounds`` boosting rounds."""
        return BoostedTable(self.trees.filter(F.col("tree") < num_rounds), self.cuts)

    def staged_margins(self) -> Column:
        """Return a column with the cumulative margin for ``features`` after each boosting round."""
        bins = Bins(self.cuts)
        broadcast_trees = self._sent(self.trees)

        @F.arrow_udf("array<double>")
        def predict_margins(vectors: pa.Array) -> pa.Array:
            margin_updates = np.hstack(
                list(_votes(broadcast_trees.value, bins, bins.coded(vectors)))
            )
            return as_vectors(margin_updates.cumsum(axis=1))

        return predict_margins("features")

    def _chances(self, votes: Column, trees: int) -> Column:
        probability = steady_score(1 / (1 + F.exp(-2 * votes[0])))
        return F.array(1 - probability, probability)
