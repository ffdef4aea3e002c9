"""A bucketed, versioned store of token trees that is updated incrementally from edit logs.

Documents are shuffled once, at load time. After that only edits are shuffled: the task that reads a
bucket applies its edits and writes the result. A store consists of a base snapshot of the loaded
documents and a delta with the latest version of every document edited since.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.rows import materialise_for_join
from kerbside.llm.token_counts import (
    TREE_COLUMNS,
    Vocabulary,
    count_tokens,
    find_skewed_ids,
    replicate_edits_per_salt,
    salt_documents,
    replay_order,
    replay_edits,
    filter_valid_edits,
)
from kerbside.sources.bucketed import read_bucketed, write_in_place
from kerbside.sources.tables import create_summary_table
from kerbside.sources.versioned import Versions
from kerbside.workspace import materialize_to_parquet

_STORED_COLUMNS = ("slot", *TREE_COLUMNS, "n_tokens")
_METADATA_SCHEMA = "buckets int, ranks_sha256 string"
_WHOLE, _EDITED = "whole", "edited"


def _with_bucket_key(df: DataFrame) -> DataFrame:
    """Add the bucket key (``slot``). Rows with a null id get a key that matches no edit."""
    null_id_key = F.concat(F.lit("-/"), F.xxhash64("text"))
    return df.withColumn(
        "slot", F.coalesce(F.concat("doc_id", F.lit("/"), "lane"), null_id_key)
    )


def _join_on_bucket_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.join(right.select("slot").hint("merge"), "slot", how)


class TokenStore:
    """A corpus and its token trees stored under ``root``. Supports one writer at a time.

    Each write creates a new version that becomes visible only when complete, so a failed job leaves
    the store unchanged. Nulls, ties, duplicate rows, extra columns and empty inputs are handled as
    in ``count_tokens`` and ``apply_edits``.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._vocabulary = vocabulary
        self._digest = hashlib.sha256(vocabulary.ranks).hexdigest()

    def _folders(self) -> tuple[str, list[str]]:
        """Return the directories of the latest snapshot and the deltas published after it."""
        published = self._versions.published()
        snapshot_indices = [
            i for i, version_dir in enumerate(published) if version_dir.endswith(_WHOLE)
        ]
        if not snapshot_indices:
            raise FileNotFoundError("no documents have been loaded into the store")
        return published[snapshot_indices[-1]], published[snapshot_indices[-1] + 1 :]

    def _trees(self, version_dir: str) -> DataFrame:
        return read_bucketed(self._spark, f"{version_dir}/trees")

    def _current(self, snapshot_dir: str, delta_dirs: list[str]) -> DataFrame:
        if not delta_dirs:
            return self._trees(snapshot_dir)
        unedited_docs = _join_on_bucket_key(
            self._trees(snapshot_dir), self._trees(delta_dirs[-1]), "left_anti"
        )
        return unedited_docs.union(self._trees(delta_dirs[-1]))

    def load(self, docs: DataFrame, buckets: int) -> None:
        """Replace the corpus with ``docs``. Aim for about 128 MB of text per bucket."""
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")

        def write_snapshot(version_dir: str) -> None:
            metadata = create_summary_table(
                self._spark, [(buckets, self._digest)], _METADATA_SCHEMA
            )
            metadata.write.parquet(f"{version_dir}/facts")
            skewed_ids = materialise_for_join(
                materialize_to_parquet(find_skewed_ids(texts), f"{version_dir}/crowds")
            )
            bucketed_docs = _with_bucket_key(
                salt_documents(texts, skewed_ids)
            ).repartition(buckets, "slot")
            trees = count_tokens(bucketed_docs, self._vocabulary, keep=["slot"]).select(
                *_STORED_COLUMNS
            )
            write_in_place(trees, f"{version_dir}/trees", "slot", buckets)

        self._versions.publish(write_snapshot, _WHOLE)

    def _buckets(self, snapshot_dir: str) -> int:
        buckets, digest = self._spark.read.parquet(f"{snapshot_dir}/facts").first()
        if digest != self._digest:
            raise ValueError("the store was loaded with another vocabulary")
        return buckets

    def _in_buckets(self, snapshot_dir: str, edits: DataFrame) -> DataFrame:
        """Materialize the edits so they are read once, and co-partition them with the documents."""
        skewed_ids = materialise_for_join(
            self._spark.read.parquet(f"{snapshot_dir}/crowds")
        )
        keyed_edits = materialize_to_parquet(
            _with_bucket_key(
                replicate_edits_per_salt(filter_valid_edits(edits), skewed_ids)
            )
        )
        return keyed_edits.repartition(self._buckets(snapshot_dir), "slot")

    def preview(self, edits: DataFrame) -> DataFrame:
        """Return the affected documents with ``edits`` applied, without modifying the store."""
        snapshot_dir, delta_dirs = self._folders()
        return self._edited(
            self._current(snapshot_dir, delta_dirs),
            self._in_buckets(snapshot_dir, edits),
        )

    def _edited(self, trees: DataFrame, bucketed_edits: DataFrame) -> DataFrame:
        salt = F.substring_index("slot", "/", -1).cast("bigint").alias("lane")
        affected_docs = _join_on_bucket_key(trees, bucketed_edits, "left_semi").select(
            "slot", salt, *TREE_COLUMNS
        )
        # Spark only detects that both sides of the union are co-partitioned if the key is renamed.
        # The window then sorts the rows within each partition without a shuffle.
        docs, edits = (
            df.withColumnRenamed("slot", "meeting")
            for df in (affected_docs, bucketed_edits)
        )
        docs_and_edits = docs.unionByName(edits, allowMissingColumns=True)
        row_number = F.row_number().over(
            Window.partitionBy("meeting").orderBy(*replay_order())
        )
        return _with_bucket_key(
            replay_edits(
                docs_and_edits.withColumn("step", row_number), self._vocabulary
            )
        )

    def apply(self, edits: DataFrame, log_no: int) -> None:
        """Apply an edit log, unless an equal or higher ``log_no`` was applied since the last load.

        This makes the call idempotent on redelivery, so it is safe to use in ``foreachBatch``.
        Documents that have never been edited are not rewritten.
        """
        snapshot_dir, delta_dirs = self._folders()
        if log_no < 0:
            raise ValueError("logs are numbered from 0")
        if delta_dirs and log_no <= int(delta_dirs[-1].rpartition("-")[2]):
            return
        buckets = self._buckets(snapshot_dir)
        bucketed_edits = self._in_buckets(snapshot_dir, edits)
        edited_docs = self._edited(
            self._current(snapshot_dir, delta_dirs), bucketed_edits
        ).select(*_STORED_COLUMNS)
        if delta_dirs:
            edited_docs = edited_docs.union(
                _join_on_bucket_key(
                    self._trees(delta_dirs[-1]), bucketed_edits, "left_anti"
                )
            )
        self._versions.publish(
            lambda version_dir: write_in_place(
                edited_docs, f"{version_dir}/trees", "slot", buckets
            ),
            f"{_EDITED}-{log_no}",
        )

    def read(self) -> DataFrame:
        """Return the current ``doc_id``, ``text``, tree and ``n_tokens`` of every document."""
        return self._current(*self._folders()).drop("slot")
