"""Class balancing by interpolating between nearest neighbours (SMOTE; Chawla et al., 2002).

A table of *points* has a unique bigint ``id``, a ``label`` and a ``features`` vector.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.concurrency import run_concurrently
from kerbside.functions.draws import SEED, random_fraction, random_index
from kerbside.functions.sparse_vectors import get_vector_format
from kerbside.operators.columns import union_by_name
from kerbside.operators.joins import skew_join
from kerbside.operators.neighbours import NeighbourSearch
from kerbside.operators.ranking import with_group_positions
from kerbside.operators.sampling import ClassSizes, build_undersampling_filter
from kerbside.workspace import materialize_to_parquet

DEFAULT_NEIGHBOUR_SEARCH = NeighbourSearch(5)
MAX_DRAWS_PER_TASK = 1_000_000

# Spark chooses broadcast joins by file size, but one-hot vectors are many times larger in memory.
MAX_BROADCAST_POINTS = 20_000


def find_same_class_neighbours(
    points: DataFrame,
    labels: Sequence,
    search: NeighbourSearch = DEFAULT_NEIGHBOUR_SEARCH,
) -> DataFrame:
    """Return ``neighbour_id`` and ``distance`` per point and rank (``place``) in each given class."""

    def search_class(label: str | int) -> DataFrame:
        return search.nearest_others(points.filter(F.col("label") == label))

    return (
        union_by_name(run_concurrently(points.sparkSession, search_class, labels))
        .select(
            "id", "label", F.posexplode("neighbours").alias("position", "neighbour")
        )
        .select(
            "id",
            (F.col("position") + 1).alias("place"),
            "label",
            F.col("neighbour.id").alias("neighbour_id"),
            "neighbour.distance",
        )
    )


def get_achievable_class_sizes(sizes: ClassSizes, wanted: ClassSizes) -> ClassSizes:
    """Return class sizes after resampling to ``wanted``; a one-point class cannot be oversampled."""
    return {
        label: (
            wanted.get(label, size) if size > 1 else min(size, wanted.get(label, size))
        )
        for label, size in sizes.items()
    }


def resampled_id() -> Column:
    """Return an id for each row of :func:`resample`; real rows keep their original id."""
    is_real = F.col("draw_no").isNull()
    return F.when(is_real, F.col("base_id")).otherwise(F.xxhash64("label", "draw_no"))


def _as_real_rows(points: DataFrame) -> DataFrame:
    return points.select(
        "label",
        F.lit(None).cast("bigint").alias("draw_no"),
        F.col("id").alias("base_id"),
        F.lit(None).cast("bigint").alias("neighbour_id"),
        F.lit(None).cast("double").alias("fraction"),
        "features",
    )


def _generate_synthetic_rows(
    class_df: DataFrame,
    class_size: int,
    num_samples: int,
    search: NeighbourSearch,
    label: str | int,
    seed: int,
) -> DataFrame:
    """Generate synthetic rows for one class, joining base points and neighbours by position."""
    spark = class_df.sparkSession
    interpolate = get_vector_format(class_df).interpolate
    indexed_df = with_group_positions(class_df, [], ["id"])
    neighbours_df = search.nearest_others(
        indexed_df, [F.col("position").alias("end_position")]
    )
    # Materialize to avoid rerunning the final search stages on every pass over the synthetic rows.
    base_points = materialize_to_parquet(
        neighbours_df.select("position", "id", "features", "neighbours")
    )
    end_points = base_points.select(
        F.col("position").alias("end_position"), F.col("features").alias("point")
    )
    if class_size > MAX_BROADCAST_POINTS:
        base_points = base_points.hint("merge")
        end_points = end_points.hint("merge")
    key_cols = ["draw_no"]
    salt = f"oversample {label}"
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_samples / MAX_DRAWS_PER_TASK),
    )
    draws = (
        spark.range(1, num_samples + 1, numPartitions=num_partitions)
        .toDF("draw_no")
        .withColumn(
            "position", random_index(key_cols, f"{salt} base", class_size, seed)
        )
    )
    neighbour_index = random_index(
        key_cols, f"{salt} neighbour", F.size("neighbours"), seed
    )
    pairs = skew_join(draws, base_points, ["position"]).withColumns(
        {
            "neighbour": F.get("neighbours", neighbour_index.cast("int")),
            "fraction": random_fraction(key_cols, f"{salt} fraction", seed),
        }
    )
    keyed_pairs = pairs.withColumn("end_position", F.col("neighbour.end_position"))
    return skew_join(keyed_pairs, end_points, ["end_position"]).select(
        # A literal label lets Spark push row id filters down to the draws, before any join.
        F.lit(label).cast(class_df.schema["label"].dataType).alias("label"),
        "draw_no",
        F.col("id").alias("base_id"),
        F.col("neighbour.id").alias("neighbour_id"),
        "fraction",
        interpolate(F.col("features"), F.col("point"), F.col("fraction")).alias(
            "features"
        ),
    )


def resample(
    points: DataFrame,
    sizes: ClassSizes,
    wanted: ClassSizes,
    search: NeighbourSearch = DEFAULT_NEIGHBOUR_SEARCH,
    seed: int = SEED,
) -> DataFrame:
    """Resample classes from their current ``sizes`` to ``wanted`` by undersampling or SMOTE.

    Synthetic rows are numbered by ``draw_no``, from 1 within each class. Each is interpolated at a
    random ``fraction`` from a random point (``base_id``) to a random one of its nearest same-class
    neighbours (``neighbour_id``). Real rows have their own id as ``base_id`` and nulls in the
    other three columns.
    """
    target_sizes = get_achievable_class_sizes(sizes, wanted)
    limits = {
        label: size for label, size in target_sizes.items() if size < sizes[label]
    }
    undersampled_df = points.filter(
        build_undersampling_filter(points, "label", ["id"], limits, seed)
    )

    def oversample_class(label: str | int) -> DataFrame:
        class_df = points.filter(F.col("label") == label)
        num_samples = target_sizes[label] - sizes[label]
        return _generate_synthetic_rows(
            class_df, sizes[label], num_samples, search, label, seed
        )

    minority_labels = [
        label for label, size in target_sizes.items() if size > sizes[label]
    ]
    return union_by_name(
        [
            _as_real_rows(undersampled_df),
            *run_concurrently(points.sparkSession, oversample_class, minority_labels),
        ]
    )
