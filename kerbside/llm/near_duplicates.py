"""Near-duplicate document detection using min-max locality-sensitive hashing (LSH).

1. Compute each text's shingle set, a fingerprint of that set, and the LSH buckets of its banded
   min-max signature. Link documents with identical sets and pass only the first to the next step.
2. Compare each document with the first document in each of its buckets, using full shingle sets.
   This connects a near-duplicate cluster of any size in linear time.
3. Buckets that still span multiple components may contain more edges. Exact filters on each text's
   rarest shingles (see ``prefix_filter``) prune texts that only share boilerplate or a template.
   Compare the remaining candidates in blocks of bounded size.

Every similar pair that shares a bucket ends up in the same component, without capping bucket sizes
or enumerating all pairs in a bucket. Shingles are compared by their 64-bit hashes, and sets with
equal 128-bit fingerprints are assumed identical without verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED
from kerbside.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    flatten_values,
    list_sizes,
    split_batches,
)
from kerbside.llm.components import connected_components, find_component_roots
from kerbside.llm.prefix_filter import find_candidate_documents
from kerbside.llm.rows import materialise_for_join, row_key
from kerbside.llm.shingles import ShingleSets
from kerbside.operators.joins import skew_join
from kerbside.operators.ranking import first_per_group
from kerbside.shipping import register_module_by_value
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

_TEXT_BATCH_BYTES = 512 << 10
# Per-document overhead, in shingles, so the block size also bounds the documents per block.
_DOCUMENT_WEIGHT = 128

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, high bigint, low bigint, buckets array<bigint>"
)
_SHINGLE_SET_SCHEMA = "doc_id bigint, shingles array<bigint>"
_EDGE_SCHEMA = "left bigint, right bigint"


@dataclass(frozen=True)
class MinMaxHashing:
    """Match texts whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    Each band contains the minimum and maximum hash for each of its permutations. With the default
    40 bands of six values, the probability that a pair shares no bucket is 5e-6 at exactly 80%
    similarity and 6e-9 at 85%. ``block_shingles`` sets the block size and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    permutations_per_band: int = 3
    seed: int = SEED
    block_shingles: int = 100_000

    def is_similar(self, overlap, left_size, right_size):
        """Return whether Jaccard similarity meets the threshold, for columns or arrays of sizes."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def _shingled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, _TEXT_BATCH_BYTES):
            yield batch["doc_id"], ShingleSets.of(batch["text"], self.shingle_words)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, fingerprint and LSH buckets of each text's shingle set."""
        for ids, shingle_sets in self._shingled(batches):
            high, low = shingle_sets.fingerprints()
            keys = shingle_sets.band_keys(
                self.bands, self.permutations_per_band, self.seed
            )
            buckets = as_lists(keys.ravel(), self.bands * np.arange(len(ids) + 1))
            columns = {
                "n_shingles": shingle_sets.sizes,
                "high": high,
                "low": low,
                "buckets": buckets,
            }
            yield pa.record_batch({"doc_id": ids, **columns})

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's full shingle set."""
        for ids, shingle_sets in self._shingled(batches):
            shingles = as_lists(shingle_sets.values.view(np.int64), shingle_sets.bounds)
            yield pa.record_batch({"doc_id": ids, "shingles": shingles})

    def compare_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each block pair, yield just enough edges to connect components with similar texts."""

        def unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, ShingleSets]:
            components, shingles = block.values.flatten()
            shingle_sets = ShingleSets(
                flatten_values(shingles), sizes_to_offsets(list_sizes(shingles))
            )
            return components.to_numpy(), shingle_sets

        for batch in batches:
            for pair in zip(batch["left"], batch["right"]):
                (left_ids, left), (right_ids, right) = map(unpack_block, pair)
                is_match = self.is_similar(
                    left.overlaps(right), left.sizes[:, None], right.sizes
                )
                rows, columns = np.nonzero(is_match & (left_ids[:, None] != right_ids))
                if len(rows):
                    nodes, roots = find_component_roots(
                        left_ids[rows], right_ids[columns]
                    )
                    yield pa.record_batch({"left": nodes, "right": roots})


def _select_edges(df: DataFrame, left: str, right: str) -> DataFrame:
    return df.select(F.col(left).alias("left"), F.col(right).alias("right"))


def _find_shared_keys(
    df: DataFrame, key_columns: list[str], member_column: str
) -> DataFrame:
    """Return keys with multiple distinct ``member_column`` values, and the minimum as ``first``."""
    bounds = df.groupBy(*key_columns).agg(
        F.min(member_column).alias("first"), F.max(member_column).alias("last")
    )
    return materialise_for_join(
        bounds.filter(F.col("first") < F.col("last")).drop("last")
    )


def _filter_cross_component(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` also occurs in another component."""
    return df.join(_find_shared_keys(df, [key], "component"), key, "left_semi")


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _edges_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    pairs = (
        members.filter(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first")
        .distinct()
    )
    paired_sets = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("first", "others"), "first"
    )
    intersection = F.array_intersect("shingles", "others")
    sizes = [
        F.size(shingles).cast("bigint")
        for shingles in (intersection, "shingles", "others")
    ]
    return _select_edges(
        paired_sets.filter(hashing.is_similar(*sizes)), "doc_id", "first"
    )


def _remaining_candidates(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return bucket members that could still match a member of another component."""
    members = materialize_to_parquet(_filter_cross_component(members, "bucket"))
    unresolved_sets = shingle_sets.join(
        materialise_for_join(members.select("doc_id", "component").distinct()), "doc_id"
    )
    candidates = find_candidate_documents(
        unresolved_sets, hashing.min_percent, hashing.is_similar
    )
    return materialize_to_parquet(
        members.join(materialise_for_join(candidates), "doc_id")
    )


def _assign_comparison_groups(members: DataFrame, block_shingles: int) -> DataFrame:
    """Map each ``component`` to a comparison group (``family``) with its number of ``blocks``.

    A component larger than one block gets its own group and is never compared with itself. Smaller
    components are grouped by their lowest bucket representative id, which packs many of them into
    a few full blocks. Components with ``leads`` set are grouped separately from the rest.
    """
    weight = (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    representative = F.min("first").alias("first")
    docs = members.groupBy("doc_id", "component", "leads").agg(representative, weight)
    exceeds_block = F.sum("weight") > block_shingles
    components = materialize_to_parquet(
        docs.groupBy("component").agg(
            exceeds_block.alias("alone"),
            F.when(exceeds_block, F.col("component"))
            .otherwise(F.min("first"))
            .alias("name"),
            F.max("leads").alias("leads"),
            F.sum("weight").alias("weight"),
        )
    )
    num_blocks = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    key_columns = ["alone", "name", "leads"]
    group_sizes = materialise_for_join(components.groupBy(*key_columns).agg(num_blocks))
    return components.join(group_sizes, key_columns).select(
        "component", F.struct(*key_columns, "blocks").alias("family")
    )


def _edges_from_blocks(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Find edges between components by comparing the blocks of groups that share a bucket."""

    def make_block_id(group_column: str, block_index: Column) -> Column:
        return F.struct(
            F.col(group_column).alias("family"), block_index.alias("number")
        )

    def explode_block_ids(group_column: str) -> Column:
        indices = F.sequence(F.lit(0), F.col(group_column)["blocks"] - 1)
        return F.explode(
            F.transform(indices, lambda index: make_block_id(group_column, index))
        )

    members = members.join(
        materialise_for_join(
            _assign_comparison_groups(members, hashing.block_shingles)
        ),
        "component",
    )
    block_index = F.pmod(F.xxhash64("doc_id"), F.col("family.blocks"))
    assignments = members.select(
        "doc_id", "component", make_block_id("family", block_index).alias("block")
    )
    blocks = (
        shingle_sets.join(assignments.distinct(), "doc_id")
        .groupBy("block")
        .agg(F.collect_list(F.struct("component", "shingles")))
    )
    bucket_groups = members.select("bucket", "family").distinct()
    left, right = F.col("one"), F.col("other")
    block_pairs = (
        bucket_groups.filter("family.leads")
        .toDF("bucket", "one")
        .join(bucket_groups.toDF("bucket", "other"), "bucket")
        .filter(~right["leads"] | (left < right) | ((left == right) & ~left["alone"]))
        .select(left, right)
        .distinct()
        .withColumn("one", explode_block_ids("one"))
        .withColumn("other", explode_block_ids("other"))
        .filter((left["family"] != right["family"]) | (left <= right))
    )
    for join_key, side in (("one", "left"), ("other", "right")):
        block_pairs = skew_join(block_pairs, blocks.toDF(join_key, side), [join_key])
    return block_pairs.select("left", "right").mapInArrow(
        hashing.compare_blocks, _EDGE_SCHEMA
    )


def near_duplicate_groups(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A component is identified by its
    smallest id, and that document is kept. The similarity threshold is inclusive.

    Null and empty texts, and texts without words, never match. Rows with the same id, including
    duplicate rows, count as one document with the edges of all its texts, but each still produces
    an output row. Rows with a null id never match and are kept. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = materialize_to_parquet(
        texts.mapInArrow(hashing.sign, _SIGNATURE_SCHEMA)
    )
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    fingerprint_columns = ["high", "low"]
    eligible = eligible.join(
        _find_shared_keys(eligible, fingerprint_columns, "doc_id"),
        fingerprint_columns,
        "left",
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    duplicate_edges = _select_edges(eligible.filter(is_duplicate), "doc_id", "first")

    bucket = F.explode("buckets").alias("bucket")
    members = eligible.filter(~is_duplicate).select("doc_id", "n_shingles", bucket)
    members = materialize_to_parquet(
        members.join(_find_shared_keys(members, ["bucket"], "doc_id"), "bucket")
    )
    candidate_texts = texts.join(
        materialise_for_join(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = materialize_to_parquet(
        candidate_texts.mapInArrow(hashing.shingle, _SHINGLE_SET_SCHEMA)
    )
    labels = materialise_for_join(
        connected_components(
            duplicate_edges.union(
                _edges_to_representatives(members, shingle_sets, hashing)
            )
        )
    )

    unresolved = _remaining_candidates(
        _with_components(members, labels), shingle_sets, hashing
    )
    if not unresolved.isEmpty():
        known_edges = _select_edges(labels, "node", "component")
        new_edges = _edges_from_blocks(unresolved, shingle_sets, hashing)
        labels = materialise_for_join(
            connected_components(known_edges.union(new_edges))
        )
    return _with_components(signatures.select("doc_id", "n_shingles"), labels).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If multiple rows share a kept id, one is chosen by its content. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, hashing).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialise_for_join(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    keyed_rows = docs.select(
        "doc_id", row_key(docs.columns).alias("key"), F.struct("*").alias("row")
    )
    unaffected_rows = keyed_rows.join(affected_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    duplicate_id_rows = keyed_rows.join(
        affected_ids.filter("kept"), "doc_id", "left_semi"
    )
    return unaffected_rows.union(
        first_per_group(duplicate_id_rows, ["doc_id"], ["key"]).select("row.*")
    )
