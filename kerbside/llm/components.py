"""Compute the connected components of a large graph by repeated contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.shipping import register_module_by_value
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

EDGES_PER_TASK = 500_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``.

    ``edges`` has ``left`` and ``right``. Each task contracts a range partition of about
    ``edges_per_task`` edges. Range partitioning keeps a node's edges together, but lets those of a
    high-degree node span as many tasks as needed. When tasks assign a node different labels, the
    labels become edges of a smaller graph that is solved recursively. A node's reach doubles at each
    level, and each level is materialised. Recursion stops when the edges fit in a single task.
    """
    edges = materialize_to_parquet(edges.select("left", "right"))
    num_partitions = math.ceil(2 * edges.count() / edges_per_task)
    schema = "node bigint, component bigint"
    if num_partitions <= 1:
        return edges.coalesce(1).mapInArrow(_contract_edges, schema)

    partitioned = edges.union(edges.select("right", "left")).repartitionByRange(
        num_partitions, "left", "right"
    )
    local_components = materialize_to_parquet(
        partitioned.mapInArrow(_contract_edges, schema)
    )
    parents = materialize_to_parquet(
        local_components.groupBy("node").agg(F.min("component").alias("parent"))
    )
    conflict_edges = (
        local_components.join(parents, "node")
        .filter(F.col("component") != F.col("parent"))
        .select(F.col("component").alias("left"), F.col("parent").alias("right"))
        .distinct()
    )
    parent_components = materialize_to_parquet(
        connected_components(conflict_edges, edges_per_task)
    )
    return parents.join(
        parent_components.withColumnRenamed("node", "parent"), "parent", "left"
    ).select("node", F.coalesce("component", "parent").alias("component"))
