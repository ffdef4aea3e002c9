"""Exact k-nearest-neighbour search without an all-pairs comparison.

1. Deduplicate vectors: each distinct query vector is searched once, and among targets with the
   same vector only the k with the lowest ids are candidates.
2. Build a k-d tree on a bounded sample to partition the targets into cells of similar size.
3. Search each query's own cell to get an upper bound on its neighbour distances.
4. Search only the other cells whose bounding box is within that distance.

A task holds one block at a time: a bounded subset of a cell's targets and queries. Sparse vectors
are searched as level codes, with one dimension per categorical feature rather than per level, or
two if any vector is synthetic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.draws import random_fraction
from kerbside.functions.literals import collection_literal
from kerbside.functions.sparse_vectors import (
    SPARSE,
    pack_interpolated_vector,
    category_count,
    get_vector_format,
    is_synthetic,
    pack_real_vector,
)
from kerbside.functions.vectors import as_matrix
from kerbside.operators.distances import BlendedMinkowski, Minkowski
from kerbside.operators.joins import skew_join
from kerbside.operators.kdtree import KdTree, find_cells_within_radius, search_block
from kerbside.operators.ranking import top_per_group
from kerbside.workspace import checkpoint_dataframe

SAMPLE_PER_CELL = 64
MAX_SAMPLE_VALUES = 16_000_000
MAX_SAMPLE_ROWS = 1_000_000
MIN_QUERIES_PER_BLOCK = 1_000
MAX_TASKS_PER_SLOT = 16

_BLOCK_KEY = ("cell", "shard", "lane")


@dataclass(frozen=True)
class _PartitionedTargets:
    """Targets with their ``cell``, row counts per cell, and the k-d tree if one was needed."""

    targets: DataFrame
    sizes: Sequence[int]
    tree: KdTree | None


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for the ``count`` nearest targets under a Minkowski distance of the given ``power``.

    A positive ``slack`` skips cells that could improve a distance by no more than that fraction,
    so each returned distance is at most ``1 + slack`` times the true one. ``cell_size`` is the
    desired number of targets per cell, and ``block_size`` roughly caps a block's rows per side.
    """

    count: int = 5
    power: float = 2.0
    slack: float = 0.0
    cell_size: int = 10_000
    block_size: int = 100_000

    def __post_init__(self):
        if self.count < 1 or self.power < 1 or self.slack < 0:
            raise ValueError("count and power must be at least 1, and slack at least 0")

    def nearest(
        self, queries: DataFrame, targets: DataFrame, query_filter: Column | None = None
    ) -> DataFrame:
        """Add ``neighbours`` to ``queries``, nearest first; return no rows if ``targets`` is empty.

        Both inputs need a ``features`` vector, and targets also need a bigint ``id``. A neighbour
        is a struct of the ``distance`` and the target's other columns. Distances equal to nine
        decimal places are ordered by ``id``. ``query_filter`` is equivalent to filtering the
        result, but skips the distance computations for excluded queries.
        """
        encoded_features, metric = self._coding(queries, targets)
        payload_cols = [
            name for name in targets.columns if name not in ("id", "features")
        ]
        # Sorting by hash first avoids nearly all full-vector comparisons.
        hashed_df = targets.withColumn("features", encoded_features).withColumn(
            "_hash", F.xxhash64("features")
        )
        candidates = top_per_group(hashed_df, ["_hash", "features"], ["id"], self.count)
        encoded_df = queries.withColumn("_codes", encoded_features)
        query_filter = F.lit(True) if query_filter is None else query_filter
        neighbours_df = self._nearest_to(
            encoded_df.groupBy("_codes")
            .agg(F.bool_or(query_filter))
            .toDF("features", "_is_wanted"),
            checkpoint_dataframe(candidates.select("id", *payload_cols, "features")),
            metric,
        )
        # Without the merge hint, Spark would broadcast queries read from small, compressed files.
        lookup_df = neighbours_df.withColumnRenamed("features", "_codes").hint("merge")
        return skew_join(encoded_df.where(query_filter), lookup_df, ["_codes"]).drop(
            "_codes"
        )

    def nearest_others(
        self,
        points: DataFrame,
        payload: Sequence[Column] = (),
        query_filter: Column | None = None,
    ) -> DataFrame:
        """Add each point's ``neighbours``, excluding itself, with any ``payload`` columns."""
        search_with_self = replace(self, count=self.count + 1)
        neighbours_df = search_with_self.nearest(
            points, points.select("id", *payload, "features"), query_filter
        )
        without_self = F.filter(
            "neighbours", lambda neighbour: neighbour["id"] != F.col("id")
        )
        return neighbours_df.withColumn(
            "neighbours", F.slice(without_self, 1, self.count)
        )

    def _coding(
        self, queries: DataFrame, targets: DataFrame
    ) -> tuple[Column, Minkowski]:
        """Return the most compact vector encoding valid for both inputs, and its distance metric."""
        vector = F.col("features")
        if get_vector_format(targets) is not SPARSE:
            return vector, Minkowski(self.power)
        all_vectors = targets.select(vector).union(queries.select(vector))
        num_categories, has_synthetic = all_vectors.agg(
            F.min(category_count(vector)), F.bool_or(is_synthetic(vector))
        ).first()
        if has_synthetic:
            return pack_interpolated_vector(vector, num_categories), BlendedMinkowski(
                self.power, num_categories
            )
        return pack_real_vector(vector), Minkowski(self.power, num_categories or 0)

    def _nearest_to(
        self, vectors: DataFrame, targets: DataFrame, metric: Minkowski
    ) -> DataFrame:
        """Find the ``neighbours`` of the distinct ``vectors`` flagged by ``_is_wanted``."""
        vectors = vectors.where("_is_wanted").select("features")
        cells = self._cut_into_cells(targets, metric)
        own_cell_queries = vectors.withColumns(
            {"cell": _assign_cell(cells.tree), "radius": F.lit(math.inf)}
        )
        own_cell_results = self._search(own_cell_queries, cells, metric)
        if max(cells.sizes) > self.block_size:
            own_cell_results = self._merge(own_cell_results)
        if cells.tree is None:
            return own_cell_results
        own_cell_results = checkpoint_dataframe(own_cell_results)
        other_cell_results = self._search(
            self._further(own_cell_results, cells.tree), cells, metric
        )
        return self._merge(own_cell_results.union(other_cell_results))

    def _cut_into_cells(
        self, targets: DataFrame, metric: Minkowski
    ) -> _PartitionedTargets:
        """Assign each target to a cell. The sample limit also caps the number of bounding boxes."""
        num_rows, num_dims = targets.agg(
            F.count("*"), F.max(F.size("features"))
        ).first()
        if num_rows <= self.cell_size:
            return _PartitionedTargets(
                targets.withColumn("cell", _assign_cell(None)), [num_rows], None
            )
        sample_limit = min(MAX_SAMPLE_ROWS, MAX_SAMPLE_VALUES // num_dims)
        sample_fraction = min(
            1.0, SAMPLE_PER_CELL / self.cell_size, sample_limit / num_rows
        )
        sample = targets.where(
            random_fraction(["id", "features"], "cells") < sample_fraction
        )
        points = as_matrix(sample.select("features").toArrow()["features"])
        tree = KdTree(points, min(SAMPLE_PER_CELL, self.cell_size), self.count, metric)
        assigned_df = checkpoint_dataframe(
            targets.withColumn("cell", _assign_cell(tree))
        )
        axes = [F.col("features")[axis] for axis in range(num_dims)]
        cell_bounds = (
            assigned_df.groupBy("cell")
            .agg(
                F.count("*").alias("size"),
                F.array(*map(F.min, axes)).alias("low"),
                F.array(*map(F.max, axes)).alias("high"),
            )
            .toArrow()
            .sort_by("cell")
        )
        tree.enclose(as_matrix(cell_bounds["low"]), as_matrix(cell_bounds["high"]))
        return _PartitionedTargets(assigned_df, cell_bounds["size"].to_pylist(), tree)

    def _further(self, own_cell_results: DataFrame, tree: KdTree) -> DataFrame:
        """Pair each query with the other cells that could contain closer neighbours."""

        @F.arrow_udf("array<int>")
        def find_candidate_cells(features: pa.Array, radius: pa.Array) -> pa.Array:
            return find_cells_within_radius(tree, features, radius)

        search_radius = F.get("neighbours", self.count - 1)["distance"] / (
            1 + self.slack
        )
        queries = own_cell_results.select(
            "features", F.coalesce(search_radius, F.lit(math.inf)).alias("radius")
        )
        return queries.withColumn(
            "cell", F.explode(find_candidate_cells("features", "radius"))
        )

    def _search(
        self, cell_queries: DataFrame, cells: _PartitionedTargets, metric: Minkowski
    ) -> DataFrame:
        """Find the nearest targets for each query-cell pair, with one row per shard of the cell.

        In a large cell, targets are split into shards and queries into lanes. Each block pairs
        one shard with one lane.
        """
        cell_queries = checkpoint_dataframe(cell_queries)
        query_counts = dict(cell_queries.groupBy("cell").count().collect())
        parallelism = cell_queries.sparkSession.sparkContext.defaultParallelism
        lane_size = max(
            MIN_QUERIES_PER_BLOCK, math.ceil(sum(query_counts.values()) / parallelism)
        )
        lane_size = min(lane_size, self.block_size)
        lane_counts = [
            math.ceil(query_counts.get(cell, 0) / lane_size)
            for cell in range(len(cells.sizes))
        ]
        shard_counts = [math.ceil(size / self.block_size) for size in cells.sizes]
        num_blocks = sum(map(math.prod, zip(lane_counts, shard_counts, strict=True)))
        # Use about twice as many partitions as blocks to reduce hash collisions between blocks.
        num_partitions = min(
            max(1, 2 * num_blocks - 1), MAX_TASKS_PER_SLOT * parallelism
        )

        def group_by_block(df: DataFrame, shard: Column, lane: Column) -> GroupedData:
            keyed_df = df.withColumns({"shard": shard, "lane": lane})
            return keyed_df.repartition(num_partitions, *_BLOCK_KEY).groupBy(
                *_BLOCK_KEY
            )

        query_blocks = group_by_block(
            cell_queries,
            _explode_buckets(shard_counts),
            _assign_hash_bucket("features", lane_counts),
        )
        target_blocks = group_by_block(
            cells.targets,
            _assign_hash_bucket("id", shard_counts),
            _explode_buckets(lane_counts),
        )
        schema = result_schema(cells.targets.drop("cell", "features"))
        count = self.count
        empty_result = to_arrow_schema(schema).empty_table()

        def search(queries: pa.Table, targets: pa.Table) -> pa.Table:
            if not len(queries) or not len(targets):
                return empty_result
            return search_block(
                queries, targets.drop_columns(list(_BLOCK_KEY)), count, metric
            )

        return (
            query_blocks.cogroup(target_blocks)
            .applyInArrow(search, schema)
            .where(F.size("neighbours") > 0)
        )

    def _merge(self, block_results: DataFrame) -> DataFrame:
        """Merge each vector's neighbour lists, at most one per block, into a single top-k list.

        Deduplicates by ``id``, because two blocks may return the same target with distances that
        differ in the last digit.
        """

        def is_first_occurrence(candidate: Column, index: Column) -> Column:
            return F.array_position(F.col("offers.id"), candidate["id"]) == index + 1

        candidates = F.sort_array(F.flatten(F.collect_list("neighbours"))).alias(
            "offers"
        )
        nearest = F.slice(F.filter("offers", is_first_occurrence), 1, self.count).alias(
            "neighbours"
        )
        return (
            block_results.groupBy("features")
            .agg(candidates)
            .select("features", nearest)
        )


def _assign_cell(tree: KdTree | None) -> Column:
    if tree is None:
        return F.lit(0)

    @F.arrow_udf("int")
    def locate(features: pa.Array) -> pa.Array:
        return pa.array(tree.locate(as_matrix(features)))

    return locate("features")


def _cell_bucket_count(bucket_counts: Sequence[int]) -> Column:
    return F.get(collection_literal(list(bucket_counts), "array<int>"), F.col("cell"))


def _assign_hash_bucket(column: str, bucket_counts: Sequence[int]) -> Column:
    return F.pmod(
        F.xxhash64(column), F.greatest(_cell_bucket_count(bucket_counts), F.lit(1))
    ).cast("int")


def _explode_buckets(bucket_counts: Sequence[int]) -> Column:
    last_bucket = _cell_bucket_count(bucket_counts) - 1
    return F.explode(F.when(last_bucket >= 0, F.sequence(F.lit(0), last_bucket)))


def result_schema(payload_df: DataFrame) -> StructType:
    """Build the search result schema, where each neighbour has the columns of ``payload_df``."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in payload_df.dtypes)
    return StructType.fromDDL(
        "features array<double>, "
        f"neighbours array<struct<rounded: double, {fields}, distance: double>>"
    )
