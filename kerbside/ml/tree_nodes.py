"""Inspect, truncate and prune trained ensembles using the node table that MLlib saves."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.ml.pruning import TreePruner
from kerbside.operators.columns import union_by_name
from kerbside.sources.tables import create_summary_table
from kerbside.workspace import new_scratch_path


def _save_ensemble(spark: SparkSession, ensemble: Model) -> str:
    path = new_scratch_path(spark)
    ensemble.write().session(spark).save(path)
    return path


def load_node_table(spark: SparkSession, ensemble: Model) -> DataFrame:
    """Return one row per node, with its ``treeID`` and its pre-order ``id`` within that tree."""
    return spark.read.parquet(f"{_save_ensemble(spark, ensemble)}/data").select(
        "treeID", "nodeData.*"
    )


def map_trees(
    nodes_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``func`` to the nodes of each tree. A task holds one tree in memory at a time."""
    partitioned_df = nodes_df.repartition(
        nodes_df.sparkSession.sparkContext.defaultParallelism, "treeID"
    )
    return partitioned_df.groupBy("treeID").applyInArrow(func, schema)


def leaf_counts(ensemble: Model) -> list[int]:
    """Return the number of leaves in each tree."""
    return [(tree.numNodes + 1) // 2 for tree in ensemble.trees]


def get_leaf_margin_updates(
    spark: SparkSession, boosted_model: Model
) -> list[np.ndarray]:
    """Return each leaf's margin contribution, one array per tree, ordered by MLlib leaf index."""
    leaves_df = load_node_table(spark, boosted_model).filter(F.col("leftChild") < 0)
    table = (
        leaves_df.select("treeID", "id", "prediction").orderBy("treeID", "id").toArrow()
    )
    tree_ids = table["treeID"].to_numpy()
    margin_updates = (
        table["prediction"].to_numpy() * np.array(boosted_model.treeWeights)[tree_ids]
    )
    return np.split(margin_updates, np.flatnonzero(np.diff(tree_ids)) + 1)


class Tables(NamedTuple):
    """An ensemble in shared storage: JSON ``metadata`` plus ``trees`` and ``nodes`` tables."""

    metadata: str
    trees: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, ensemble: Model) -> "Tables":
        """Save ``ensemble`` and return its tables, so the model need not stay in memory."""
        path = _save_ensemble(spark, ensemble)
        dfs = [
            spark.read.parquet(f"{path}/{name}") for name in ("treesMetadata", "data")
        ]
        return cls(spark.read.text(f"{path}/metadata").first()[0], *dfs)

    @property
    def size(self) -> int:
        """The number of trees."""
        return json.loads(self.metadata)["numTrees"]

    def load(self, model_class: type[Model]) -> Model:
        """Load the ensemble as an MLlib model of type ``model_class``."""
        spark = self.nodes.sparkSession
        path = new_scratch_path(spark)
        create_summary_table(spark, [(self.metadata,)], "value string").write.text(
            f"{path}/metadata"
        )
        self.trees.write.parquet(f"{path}/treesMetadata")
        self.nodes.write.parquet(f"{path}/data")
        return model_class.read().session(spark).load(path)


def joined(forests: Sequence[Tables]) -> Tables:
    """Concatenate ``forests`` into one forest, preserving tree order."""
    *offsets, num_trees = accumulate((forest.size for forest in forests), initial=0)

    def reindex_and_union(dfs: Sequence[DataFrame]) -> DataFrame:
        df_offsets = zip(dfs, offsets, strict=True)
        return union_by_name(
            df.withColumn(df.columns[0], df[0] + offset) for df, offset in df_offsets
        )

    metadata_jsons, tree_dfs, node_dfs = zip(*forests, strict=True)
    metadata = json.loads(metadata_jsons[0])
    metadata["numTrees"] = metadata["paramMap"]["numTrees"] = num_trees
    return Tables(
        json.dumps(metadata), reindex_and_union(tree_dfs), reindex_and_union(node_dfs)
    )


def _rebuild_ensemble(
    spark: SparkSession,
    ensemble: Model,
    trees: int,
    transform_nodes: Callable[[DataFrame], DataFrame],
) -> Model:
    """Copy the first ``trees`` trees of ``ensemble``, applying ``transform_nodes`` to their nodes."""
    metadata_json, *dfs = Tables.of(spark, ensemble)
    trees_df, nodes_df = (df.filter(df[0] < trees) for df in dfs)
    metadata = json.loads(metadata_json) | {"numTrees": trees}
    return Tables(json.dumps(metadata), trees_df, transform_nodes(nodes_df)).load(
        type(ensemble)
    )


def truncate_ensemble(spark: SparkSession, boosted_model: Model, trees: int) -> Model:
    """Return the model truncated to its first ``trees`` boosting rounds."""
    if trees >= boosted_model.getNumTrees:
        return boosted_model
    return _rebuild_ensemble(spark, boosted_model, trees, lambda nodes_df: nodes_df)


def prune_ensemble(spark: SparkSession, ensemble: Model, pruner: TreePruner) -> Model:
    """Return a copy of the ensemble with every tree pruned."""

    def prune_tree(tree: pa.Table) -> pa.Table:
        return pruner.apply(tree)

    def prune_all_trees(nodes_df: DataFrame) -> DataFrame:
        return map_trees(nodes_df, prune_tree, nodes_df.schema)

    return _rebuild_ensemble(spark, ensemble, ensemble.getNumTrees, prune_all_trees)
