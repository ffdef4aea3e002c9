"""Hard negatives for contrastive training: rows of another label that almost match an anchor.

A negative that scores above the positive is too often a wrong label, and one far below teaches
nothing, so negatives are taken from a window just under each positive's score. Scores are inner
products of quantised vectors. They are integers, and so the same on every machine and in any order.

The search is exact. Rows are dealt into shards and anchors into lanes, both by id and of bounded
size, so neither a common label nor a much-copied vector gathers anywhere. A task runs the threshold
algorithm for one lane on one shard.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.sorted_lists import top_k_in_shard
from kerbside.operators.ranking import first_per_group, top_per_group
from kerbside.workspace import materialize_to_parquet

MAX_SCORE = 2**62

# With this many shards, a few are searched first, and the others only for rows as good as theirs.
MIN_SHARDS_TO_PROBE = 16
MIN_SHARD_ROWS = 2_000

_WINDOW_KEY = ["anchor_id", "window_id"]
_TILE_KEY = ["shard", "lane"]
_CANDIDATE_SCHEMA = (
    "anchor_id bigint, window_id bigint, high bigint, vec_id bigint, score bigint"
)


@dataclass(frozen=True)
class MiningConfig:
    """What is mined.

    Attributes:
        positives: how many of an anchor's best rows of its own label are its positives.
        negatives: how many negatives each positive gets at most.
        min_percent: the least score of a negative, in percent of its positive's.
        scale: a component x becomes the integer ``floor(scale * x)``.
        tile_values: about how many components of either side a task holds. It affects no result.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256
    tile_values: int = 4_000_000

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.tile_values) < 1:
            raise ValueError(
                "positives, negatives, scale and tile_values must be at least 1"
            )
        if not 0 <= self.min_percent <= 100:
            raise ValueError("min_percent lies between 0 and 100")


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """One usable row per id, with its integer ``vector``."""
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    usable = embeddings.where(is_finite).select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    known = usable.dropna(subset=["vec_id", "label"])
    return first_per_group(known, ["vec_id"], ["label", "vector", F.desc("is_anchor")])


def _hash_partition_id(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: range) -> Column:
    return F.explode(F.sequence(F.lit(parts.start), F.lit(parts.stop - 1)))


@dataclass(frozen=True)
class _Tiling:
    """The stored rows, and into how many shards and lanes they and their anchors are dealt."""

    rows: DataFrame
    anchors: DataFrame
    shards: int
    lanes: int

    @classmethod
    def of(cls, rows: DataFrame, tile_values: int) -> "_Tiling":
        ends = [
            F.abs(end("vector").cast("double")) for end in (F.array_min, F.array_max)
        ]
        size = F.greatest(*ends, F.lit(0.0))
        product = F.max(size) * F.max(F.when(F.col("is_anchor"), size))
        count, anchors, width, largest = rows.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), product
        ).first()
        if largest and width * largest >= MAX_SCORE:
            raise OverflowError(
                f"products of {largest:g} may overflow a score; lower the scale"
            )
        per_tile = max(1, tile_values // (width or 1))
        slots = rows.sparkSession.sparkContext.defaultParallelism
        shards = max(
            1, math.ceil(count / per_tile), min(slots, count // MIN_SHARD_ROWS)
        )
        asking = rows.where("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )
        lanes = max(1, math.ceil(anchors / per_tile))
        return cls(
            rows.drop("is_anchor"), materialize_to_parquet(asking), shards, lanes
        )

    def best(self, windows: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The first ``count`` rows of every window, each with its ``score`` and ``place``.

        A window is an ``anchor_id`` and ``window_id`` with the ``low`` and ``high`` of its scores.
        Scouting makes the other shards stop sooner and send far fewer rows.
        """

        def first(found: DataFrame) -> DataFrame:
            return top_per_group(found, _WINDOW_KEY, [F.desc("score"), "vec_id"], count)

        if self.shards < MIN_SHARDS_TO_PROBE:
            return first(self._search(windows, range(self.shards), count, same_label))
        scouts = math.isqrt(self.shards)
        scouted = materialize_to_parquet(
            first(self._search(windows, range(scouts), count, same_label))
        )
        last = scouted.where(F.col("place") == count).select(*_WINDOW_KEY, "score")
        raised = windows.join(last, _WINDOW_KEY, "left").withColumn(
            "low", F.greatest("low", "score")
        )
        others = self._search(raised, range(scouts, self.shards), count, same_label)
        return first(others.unionByName(scouted.drop("place")))

    def _search(
        self, windows: DataFrame, shards: range, count: int, same_label: bool
    ) -> DataFrame:
        """The best rows of every window in each of ``shards``. An anchor has only a few windows."""
        asking = (
            windows.groupBy("anchor_id")
            .agg(F.collect_list(F.struct("window_id", "low", "high")).alias("windows"))
            .join(self.anchors, "anchor_id")
            .withColumnRenamed("anchor_id", "vec_id")
            .withColumns(
                {
                    "shard": _explode_partition_ids(shards),
                    "lane": _hash_partition_id("vec_id", self.lanes),
                }
            )
        )
        asked = (
            self.rows.withColumn("shard", _hash_partition_id("vec_id", self.shards))
            .where(F.col("shard").between(shards.start, shards.stop - 1))
            .withColumn("lane", _explode_partition_ids(range(self.lanes)))
        )
        schema = StructType.fromDDL(_CANDIDATE_SCHEMA)
        nothing = to_arrow_schema(schema).empty_table()

        def search(anchors: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(anchors) or not len(shard):
                return nothing
            return top_k_in_shard(anchors, shard, count, same_label)

        # A stated number of tasks keeps adaptive execution from merging tiles by their bytes.
        tasks = 2 * len(shards) * self.lanes - 1
        left, right = (
            side.repartition(tasks, *_TILE_KEY).groupBy(*_TILE_KEY)
            for side in (asking, asked)
        )
        return left.cogroup(right).applyInArrow(search, schema)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Training triples of ``anchor_id``, ``positive_id`` and ``negative_id``, with both scores.

    ``embeddings`` has the integers ``vec_id`` and ``label`` and an array ``embedding``. Anchors are
    its rows for which ``is_anchor`` holds. Higher scores come first and ties go to the smaller id;
    ``rank`` numbers a positive's negatives from 1. A positive that scores below 0 has an empty
    window, unless ``min_percent`` is 100.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Of rows
    that share an id, the first by label and vector stands for all. Shorter vectors, empty ones
    included, count as filled up with zeros. Other columns are ignored, and an empty table gives an
    empty result. Components so large that a score might not fit a bigint raise ``OverflowError``.
    """
    tiling = _Tiling.of(
        materialize_to_parquet(
            _quantise_embeddings(embeddings, is_anchor, mining.scale)
        ),
        mining.tile_values,
    )
    bounds = {"window_id": 0, "low": -MAX_SCORE, "high": MAX_SCORE}
    any_score = tiling.anchors.select(
        "anchor_id",
        *[F.lit(value).cast("bigint").alias(name) for name, value in bounds.items()],
    )
    positives = tiling.best(any_score, mining.positives, same_label=True)
    least = F.ceil(
        F.col("score").cast("decimal(19, 0)") * mining.min_percent / 100
    ).cast("bigint")
    windows = positives.select("anchor_id", "vec_id", least, "score").toDF(
        *_WINDOW_KEY, "low", "high"
    )
    open_windows = materialize_to_parquet(windows.where("low <= high"))
    return tiling.best(open_windows, mining.negatives, same_label=False).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
