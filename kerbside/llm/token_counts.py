"""Incremental token counting that avoids re-encoding whole documents after an edit.

``count_tokens`` encodes a corpus once and builds a segment tree per document (see ``token_tree``).
The result is a regular table that can be persisted. ``apply_edits`` takes that table and an edit
log and returns the updated table, re-encoding only the leaves around each edit. For a corpus that
receives many edit logs, ``token_store`` keeps the table bucketed so only the edits are shuffled.
"""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from kerbside.llm.arrays import split_batches
from kerbside.llm.rows import BROADCAST_ROWS, materialise_for_join
from kerbside.llm.token_tree import PRE_TOKEN_PATTERN, LeafEncoder, TokenTree
from kerbside.llm.words import or_empty
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
ROWS_PER_SALT = 64
TREE_COLUMNS = ("doc_id", "text", "char_sums", "token_sums")

_TEXT_BATCH_SIZE = 1 << 20
_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "n_edits": pa.int64(),
        "encoded_chars": pa.int64(),
    }
)
_SALTED_COUNTS_SCHEMA = _COUNTS_SCHEMA.insert(0, pa.field("lane", pa.int64()))
_TREE_TYPE = pa.struct(
    [_COUNTS_SCHEMA.field(name) for name in ("char_sums", "token_sums", "n_tokens")]
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a byte-level BPE rank file and the target leaf size for token trees."""

    ranks: bytes
    leaf_chars: int = 256

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file from ``path``, or the default file in ``TOKENIZER_DIR``.

        The contents are serialized with the tasks, so executors do not need a copy of the file.
        """
        tokenizer_dir = os.environ.get("TOKENIZER_DIR")
        if not (path or tokenizer_dir):
            raise ValueError(
                f"give a path, or a TOKENIZER_DIR that holds {DEFAULT_RANKS_FILE}"
            )
        return cls(Path(path or Path(tokenizer_dir, DEFAULT_RANKS_FILE)).read_bytes())

    def encoder(self) -> LeafEncoder:
        """Build a leaf encoder that treats special tokens as ordinary text.

        Only this method requires ``tiktoken``; the rest of the package works without it.
        """
        import tiktoken

        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        return LeafEncoder(lambda text: len(encode(text)), self.leaf_chars)


@dataclass
class _DocumentState:
    """A document's token tree, edit metrics and number of identical rows (``copies``)."""

    lane: int
    doc_id: int | None
    tree: TokenTree
    n_tokens_before: int
    n_edits: int = 0
    encoded_chars: int = 0
    copies: int = 1

    def row(self) -> tuple:
        tree = self.tree
        metrics = (self.n_tokens_before, self.n_edits, self.encoded_chars)
        return (
            self.lane,
            self.doc_id,
            tree.text,
            tree.chars,
            tree.tokens,
            tree.n_tokens,
            *metrics,
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches, _TEXT_BATCH_SIZE):
        yield from batch.to_pylist()


def _to_record_batches(documents: Iterable[_DocumentState]) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SALTED_COUNTS_SCHEMA))
        )

    rows, batch_size = [], 0
    for document in documents:
        for row in repeat(document.row(), document.copies):
            rows.append(row)
            batch_size += len(document.tree.text) + 100
            if batch_size >= _TEXT_BATCH_SIZE:
                yield build_batch(rows)
                rows, batch_size = [], 0
    yield build_batch(rows)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text``, tree (``char_sums``, ``token_sums``) and ``n_tokens`` per row.

    The result also has three metric columns: ``n_tokens_before``, ``n_edits`` and
    ``encoded_chars``. Null text becomes an empty string with zero tokens, and long texts are not
    truncated. Duplicate rows and null ids are preserved. Other columns are dropped unless listed
    in ``keep``. Empty input returns an empty result.
    """

    @F.arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or vocabulary.encoder()
            trees = (TokenTree.of(text.as_py(), encoder) for text in texts)
            yield pa.array(
                [(tree.chars, tree.tokens, tree.n_tokens) for tree in trees], _TREE_TYPE
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), or_empty("text").alias("text"), *keep
    )
    metrics = {
        "n_tokens_before": F.lit(0),
        "n_edits": F.lit(0),
        "encoded_chars": F.length("text"),
    }
    return (
        texts.withColumn("tree", build_trees("text"))
        .select(*texts.columns, "tree.*")
        .withColumns({name: metric.cast("bigint") for name, metric in metrics.items()})
    )


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return edits with a non-null ``doc_id`` and ``start``, with the replacement as ``text``."""
    return edits.dropna(subset=["doc_id", "start"]).select(
        F.col("doc_id").cast("bigint"),
        "edit_no",
        "start",
        F.coalesce("end", "start").alias("end"),
        or_empty("replacement").alias("text"),
    )


def find_skewed_ids(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with too many rows for one task, and its salt count (``lanes``)."""
    num_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("lanes")
    return docs.groupBy("doc_id").agg(num_salts).where(F.col("lanes") > 1)


def _with_salt(
    df: DataFrame, skewed_ids: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    num_salts = F.coalesce("lanes", F.lit(1))
    return (
        df.join(skewed_ids, "doc_id", "left")
        .withColumn("lane", salt_fn(num_salts))
        .drop("lanes")
    )


def salt_documents(docs: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Add a salt column (``lane``) derived from the hash of each document's text."""
    return _with_salt(
        docs, skewed_ids, lambda num_salts: F.pmod(F.xxhash64("text"), num_salts)
    )


def replicate_edits_per_salt(edits: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Replicate each edit once per salt value (``lane``) of its ``doc_id``."""
    return _with_salt(
        edits,
        skewed_ids,
        lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )


def replay_edits(sorted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the edited documents and their salt (``lane``) from a union of documents and edits.

    Rows with the same id and salt must be contiguous in one partition, in :func:`replay_order`.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentState]:
        encoder = vocabulary.encoder()
        for (doc_id, salt), rows in groupby(
            _rows(batches), itemgetter("doc_id", "lane")
        ):
            documents = []
            for row in rows:
                if row["start"] is not None:
                    edit = row["start"], row["end"], row["text"]
                    for document in documents:
                        document.encoded_chars += document.tree.replace(*edit, encoder)
                        document.n_edits += 1
                    continue
                tree = TokenTree(row["text"], row["char_sums"], row["token_sums"])
                if doc_id is None:
                    yield _DocumentState(salt, doc_id, tree, tree.n_tokens)
                elif documents and documents[-1].tree == tree:
                    documents[-1].copies += 1
                else:
                    documents.append(_DocumentState(salt, doc_id, tree, tree.n_tokens))
            yield from documents

    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(replay_partition(batches)),
        from_arrow_schema(_SALTED_COUNTS_SCHEMA),
    )


def replay_order() -> list[Column | str]:
    """Return the sort keys: id and salt, then documents (duplicates adjacent) before edits."""
    return [
        "doc_id",
        "lane",
        F.isnotnull("start"),
        "edit_no",
        "start",
        "end",
        "text",
        "char_sums",
    ]


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    edited_only: bool = False,
) -> DataFrame:
    """Apply ``edits`` to a ``count_tokens`` table; ``vocabulary`` must be the one that built it.

    An edit has ``doc_id``, ``edit_no``, ``start``, ``end`` and ``replacement``. A document's edits
    are applied in ``edit_no`` order, each to the result of the previous one. Offsets are zero-based
    code points, with ``end`` exclusive. Edits are streamed in sorted order, so a document's edits
    are never collected in memory. If the log references at most half the documents, and few enough
    to broadcast their ids, unedited documents are not shuffled. With ``edited_only``, only the
    documents that have edits are returned, ready to be upserted into a large stored table.

    A null ``edit_no`` sorts first, and ties are broken by start, end and replacement. Duplicate
    edits are each applied. A null replacement is a deletion, a null end is an insertion, and
    out-of-range offsets are clamped. Edits with a null id or start, or no matching document, are
    ignored. Rows that share an id all receive its edits; a task holds about ``ROWS_PER_SALT`` of
    them at a time and processes identical rows once. Other columns are ignored, and either input
    may be empty.
    """
    valid_edits = filter_valid_edits(edits)

    def edit_documents(docs: DataFrame) -> DataFrame:
        skewed_ids = materialise_for_join(find_skewed_ids(docs))
        docs_and_edits = (
            salt_documents(docs.select(*TREE_COLUMNS), skewed_ids)
            .unionByName(
                replicate_edits_per_salt(valid_edits, skewed_ids),
                allowMissingColumns=True,
            )
            .repartition(F.coalesce("doc_id", F.xxhash64("text")), "lane")
        )
        return replay_edits(
            docs_and_edits.sortWithinPartitions(*replay_order()), vocabulary
        ).drop("lane")

    edited_ids = materialise_for_join(valid_edits.select("doc_id").distinct())
    if edited_only:
        return edit_documents(token_counts.join(edited_ids, "doc_id", "left_semi"))
    if edited_ids.count() > min(BROADCAST_ROWS, token_counts.count() // 2):
        return edit_documents(token_counts)
    unedited_metrics = {
        "n_tokens_before": F.col("n_tokens"),
        "n_edits": F.lit(0),
        "encoded_chars": F.lit(0),
    }
    unedited_docs = (
        token_counts.join(edited_ids, "doc_id", "left_anti")
        .withColumns(unedited_metrics)
        .select(*_COUNTS_SCHEMA.names)
    )
    return edit_documents(token_counts.join(edited_ids, "doc_id", "left_semi")).union(
        unedited_docs
    )
