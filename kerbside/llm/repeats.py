"""Exact substring deduplication with suffix arrays, keeping the earliest document's copy.

The corpus is too large for one index, so its windows are partitioned across many small indexes,
with identical windows always co-located. The documents are shuffled once into size-bounded shards,
followed by two exchanges between the shards and an equal number of hash buckets:

1. Shards count their anchors (see ``anchors``), and buckets return those that occur more than
   once. Text under a unique anchor cannot be a duplicate and is never shuffled again.
2. Shards send the pieces for the shared anchors. Buckets build suffix arrays over blocks of pieces,
   expand intervals on the Burrows-Wheeler transform up to the minimum length (see
   ``burrows_wheeler``), and return the spans that also occur in an earlier document.

Hashes are used only for partitioning; duplicates are confirmed on the bytes. Shards deduplicate
pieces before sending, and each window of a hot anchor is partitioned by its own hash, so neither
common passages nor self-repeating texts skew a bucket or block. Beyond a few thousand shards, both
exchanges go through ``relays``, which caps the rows that a task writes at that number.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.anchors import MAX_WINDOWS, Pieces, ByteWindows, distinct_records
from kerbside.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    flatten_bytes,
    flatten_values,
    list_sizes,
    local_indices,
    chunk_slices,
    run_offsets,
)
from kerbside.llm.burrows_wheeler import min_owner_per_window
from kerbside.llm.relays import BUNDLE_SCHEMA, Route, unpack_bundles
from kerbside.llm.rows import materialise_for_join, row_key
from kerbside.shipping import register_module_by_value
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

MIN_LENGTH = 50
SHARD_BYTES = 8 << 20
HOT_KEY_BYTES = 512 << 10
FAN_OUT = 4_096

_MIN_SHARDS = 8
# Per-row overhead added to each text's size, so that the rows per shard are bounded too.
_ROW_BYTES = 32
# Above this many shards, each task processes several shards sequentially.
_MAX_TASKS = 50_000
_BLOCK_BYTES = 160 << 10
_PIECES_PER_BATCH = 1 << 18

# A message is one row with all the data that a shard sends to a bucket, or a bucket to a shard.
_MESSAGE_HEADER_SCHEMA = "receiver int, sender int"
_COUNTS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, tags array<int>, counts array<int>"
_SHARED_TAGS_SCHEMA = (
    f"{_MESSAGE_HEADER_SCHEMA}, tags array<int>, crowded array<boolean>"
)
_SPANS_SCHEMA = f"""{_MESSAGE_HEADER_SCHEMA}, starts array<bigint>, ends array<bigint>,
    twins array<bigint>, originals array<bigint>, windows array<bigint>"""
_PIECES_SCHEMA = f"{_SPANS_SCHEMA}, tags array<int>, places array<bigint>, owners array<bigint>, records binary"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>,
    kept binary"""

# "twins" are pieces that duplicate an earlier piece (the original) with the same doc_id. Only their
# offsets and window counts are shuffled; spans removed from the original are removed from them too.
_DUPLICATE_FIELDS = ("twins", "originals", "windows")


def _build_messages(
    sender: int, receivers: np.ndarray, **payload: np.ndarray
) -> pa.Table:
    """Build one row per receiver, grouping each ``payload`` array into a list column."""
    order = np.argsort(receivers, kind="stable")
    offsets = run_offsets(receivers[order])
    receiver_ids = receivers[order[offsets[:-1]]].astype(np.int32)
    lists = {name: as_lists(values[order], offsets) for name, values in payload.items()}
    return pa.table(
        {
            "receiver": receiver_ids,
            "sender": np.full_like(receiver_ids, sender),
            **lists,
        }
    )


def _element_senders(messages: pa.Table, name: str) -> np.ndarray:
    """Return the sender of each element in the list column ``name``."""
    return np.repeat(messages["sender"].to_numpy(), list_sizes(messages[name]))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _expand_duplicate_spans(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's received spans, plus each original's spans shifted onto its duplicates."""
    starts = flatten_values(messages["starts"])
    ends = flatten_values(messages["ends"])
    duplicates, originals, windows = (
        flatten_values(messages[name]) for name in _DUPLICATE_FIELDS
    )
    order = np.argsort(starts)
    first, stop = np.searchsorted(starts[order], [originals, originals + windows])
    span_idx = order[np.repeat(first, stop - first) + local_indices(stop - first)]
    shift = np.repeat(duplicates - originals, stop - first)
    return np.append(starts, starts[span_idx] + shift), np.append(
        ends, ends[span_idx] + shift
    )


class _Shard:
    """A shard's concatenated texts, sorted so that byte offsets are stable across passes."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"]
        self.data, self.bounds = flatten_bytes(rows["text"])

    def windows(self, length: int) -> ByteWindows:
        """Return the byte windows of the texts with a non-null id, which sort first."""
        offsets = self.bounds[: len(self.bounds) - self.ids.null_count]
        return ByteWindows(self.data[: offsets[-1]], offsets, length)

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, "right") - 1

    def owners_at(self, places: np.ndarray) -> np.ndarray:
        return self.ids.drop_null().to_numpy()[self.rows_at(places)]


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps, in execution order. Each takes the id and rows of one shard or bucket.

    If ``bundled``, messages are compressed together; otherwise each compresses its own pieces.
    """

    length: int
    buckets: int
    crowd_bytes: int
    bundled: bool = False

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to addresses: the bucket in the high 32 bits, a tag within it in the low 32."""
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)

    def count_anchors(self, number: int, rows: pa.Table) -> pa.Table:
        addresses = np.sort(
            self._addresses(_Shard(rows).windows(self.length).pieces().anchor)
        )
        offsets = run_offsets(addresses)
        addresses = addresses[offsets[:-1]]
        counts = np.diff(offsets).astype(np.int32)
        tags = addresses.astype(np.int32)
        return _build_messages(number, addresses >> 32, tags=tags, counts=counts)

    def find_shared_anchors(self, number: int, messages: pa.Table) -> pa.Table:
        tags = flatten_values(messages["tags"])
        _, anchor_idx = np.unique(tags, return_inverse=True)
        totals = np.bincount(anchor_idx, flatten_values(messages["counts"]))[anchor_idx]
        shared_idx = np.flatnonzero(totals > 1)
        is_hot = totals[shared_idx] * (self.length + MAX_WINDOWS) > self.crowd_bytes
        shards = _element_senders(messages, "tags")[shared_idx]
        return _build_messages(number, shards, tags=tags[shared_idx], crowded=is_hot)

    def _shared_pieces(self, windows: ByteWindows, messages: pa.Table) -> Pieces:
        """Return candidate duplicate pieces, keying each window of a hot anchor by its own hash."""
        tags = flatten_values(messages["tags"]).astype(np.uint32)
        shared = _element_senders(messages, "tags").astype(np.int64) << 32 | tags
        pieces = windows.pieces()
        pieces = pieces[_is_in(self._addresses(pieces.anchor), shared)]
        is_hot = _is_in(
            self._addresses(pieces.anchor), shared[flatten_values(messages["crowded"])]
        )
        needs_rehash = np.repeat(is_hot, np.where(is_hot, pieces.windows, 1))
        pieces = pieces.cut(np.where(is_hot, 1, MAX_WINDOWS))
        pieces.anchor[needs_rehash] = windows.hashes(pieces.start[needs_rehash])
        return pieces

    def send_pieces(self, number: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send each piece's first occurrence in full, and its duplicates as spans or references."""
        shard = _Shard(rows)
        windows = shard.windows(self.length)
        pieces = self._shared_pieces(windows, messages)
        owners = shard.owners_at(pieces.start)
        original_idx = np.zeros(len(owners), np.int64)
        for start in range(0, len(owners), _PIECES_PER_BATCH):
            batch = slice(start, start + _PIECES_PER_BATCH)
            first_idx, inverse = distinct_records(windows.records(pieces[batch]))
            original_idx[batch] = start + first_idx[inverse]
        is_first = original_idx == np.arange(len(owners))
        is_copy = owners > owners[original_idx]
        dup_idx = np.flatnonzero(~is_first & ~is_copy)
        duplicates = (
            pieces.start[dup_idx],
            pieces.start[original_idx[dup_idx]],
            pieces.windows[dup_idx],
        )
        copies, pieces = pieces[is_copy], pieces[is_first]

        pieces = pieces[np.argsort(self._addresses(pieces.anchor))]
        addresses = self._addresses(pieces.anchor)
        outgoing = _build_messages(
            number,
            addresses >> 32,
            tags=addresses.astype(np.int32),
            places=pieces.start,
            owners=shard.owners_at(pieces.start),
        )
        offsets = sizes_to_offsets(list_sizes(outgoing["tags"]))
        outgoing = outgoing.append_column(
            "records", self._packed(windows, pieces, offsets)
        )
        # Merge on inclusive ends to keep adjacent spans separate; they may be in different texts.
        starts, inclusive_ends = _merged(
            copies.start, copies.start + copies.windows + self.length - 2
        )
        for name, values in (
            ("starts", starts),
            ("ends", inclusive_ends + 1),
            *zip(_DUPLICATE_FIELDS, duplicates),
        ):
            split_offsets = (
                np.linspace(0, len(values), len(offsets)).round().astype(np.int64)
            )
            outgoing = outgoing.append_column(name, as_lists(values, split_offsets))
        return outgoing

    def _packed(
        self, windows: ByteWindows, pieces: Pieces, cuts: np.ndarray
    ) -> pa.Array:
        """Serialize piece records into one binary value per pair of consecutive ``cuts`` offsets."""
        if self.bundled:
            offsets = (cuts * (self.length + MAX_WINDOWS)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(windows.records(pieces).ravel()),
            ]
            return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
        chunks = (
            windows.records(pieces[start:end]).ravel()
            for start, end in zip(cuts, cuts[1:])
        )
        return pa.array(
            [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks], pa.binary()
        )

    def _unpacked(self, messages: pa.Table) -> np.ndarray:
        width = self.length + MAX_WINDOWS
        if self.bundled:
            return flatten_bytes(messages["records"])[0].reshape(-1, width)
        decompressed = (
            pa.decompress(compressed.as_buffer(), count * width, "zstd")
            for compressed, count in zip(
                messages["records"], list_sizes(messages["tags"])
            )
        )
        return np.frombuffer(b"".join(decompressed), np.uint8).reshape(-1, width)

    def find_repeats(self, number: int, messages: pa.Table) -> pa.Table:
        width = self.length + MAX_WINDOWS
        records = self._unpacked(messages)
        tags, offsets, owners = (
            flatten_values(messages[n]) for n in ("tags", "places", "owners")
        )
        senders = _element_senders(messages, "tags")
        shards = [_element_senders(messages, "starts")]
        starts = [flatten_values(messages["starts"])]
        ends = [flatten_values(messages["ends"])]

        anchor_order = np.argsort(tags)
        anchor_offsets = run_offsets(tags[anchor_order])
        for chunk in chunk_slices(np.diff(anchor_offsets) * width, _BLOCK_BYTES):
            block = anchor_order[
                anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]
            ]
            piece_idx, start, end = self._repeated_spans(records[block], owners[block])
            shards.append(senders[block[piece_idx]])
            starts.append(offsets[block[piece_idx]] + start)
            ends.append(offsets[block[piece_idx]] + end)
        shards, starts, ends = map(np.concatenate, (shards, starts, ends))
        duplicates = {
            name: flatten_values(messages[name]) for name in _DUPLICATE_FIELDS
        }
        responses = [
            _build_messages(number, shards, starts=starts, ends=ends),
            _build_messages(number, _element_senders(messages, "twins"), **duplicates),
        ]
        return pa.concat_tables(responses, promote_options="default")

    def _repeated_spans(
        self, records: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the piece index, start and end of each window run shared with a lower doc id."""
        first_idx, inverse = distinct_records(records)
        min_owners = owners[first_idx]
        np.minimum.at(min_owners, inverse, owners)
        n_windows = records[:, -1].astype(np.int64)
        sizes = n_windows[first_idx] + self.length - 1
        window_owners = min_owner_per_window(
            records[first_idx, :-1], sizes, min_owners, self.length
        )[inverse]
        is_duplicate = (window_owners < owners[:, None]) & (
            np.arange(MAX_WINDOWS) < n_windows[:, None]
        )
        piece_idx, edges = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        return piece_idx[::2], edges[::2], edges[1::2] + self.length - 1

    def cut_spans(self, _: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts, ends = _expand_duplicate_spans(messages)
        # Shift offsets by the row index so that spans of adjacent texts are not merged.
        row_idx = shard.rows_at(starts)
        shifted_offsets = shard.bounds + np.arange(len(shard.bounds))
        starts, ends = _merged(starts + row_idx, ends + row_idx)
        span_offsets = np.searchsorted(starts, shifted_offsets)
        row_idx = np.repeat(np.arange(len(shard.ids)), np.diff(span_offsets))

        edges = np.column_stack([starts - row_idx, ends - row_idx]).ravel()
        run_lengths = np.diff(edges, prepend=0, append=len(shard.data))
        data = shard.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        offsets = shard.bounds - sizes_to_offsets(ends - starts)[span_offsets]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        deduplicated = pa.Array.from_buffers(pa.large_binary(), len(shard.ids), buffers)
        relative_offsets = [
            starts - shifted_offsets[row_idx],
            ends - shifted_offsets[row_idx],
        ]
        spans = pa.StructArray.from_arrays(relative_offsets, ["start", "end"])
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(shard.bounds),
                "removed": as_lists(spans, span_offsets),
                "kept": deduplicated.cast(pa.binary()),
            }
        )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _assign_shards(docs: DataFrame, count: int) -> DataFrame:
    """Return each row's ``shard``, ``doc_id`` and ``text``; the shard is stable across passes.

    Rows are hash-partitioned by id. Rows with duplicate ids are first salted with a serial number
    and materialized, so that even identical rows are spread across shards.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.lit(0).alias("serial")
    )
    duplicate_ids = texts.groupBy("doc_id").count().where(F.col("count") > 1)
    if not duplicate_ids.isEmpty():
        key = row_key(["doc_id"]).alias("key")
        keyed = texts.select("*", key)
        duplicate_keys = materialise_for_join(duplicate_ids.select(key))
        salt = F.monotonically_increasing_id()
        salted = materialize_to_parquet(
            keyed.join(duplicate_keys, "key", "left_semi").withColumn("serial", salt)
        )
        texts = keyed.join(duplicate_keys, "key", "left_anti").unionByName(salted)
    shard = F.pmod(F.xxhash64("doc_id", "serial"), F.lit(count)).cast("int")
    return texts.select(shard.alias("shard"), "doc_id", "text")


@dataclass(frozen=True)
class _Messages:
    """In-flight message ``rows``, possibly bundled, and the messages' Arrow ``schema``."""

    rows: DataFrame
    schema: pa.Schema


@dataclass(frozen=True)
class _MessageRouter:
    """Runs each step per shard or bucket and delivers its output messages along ``route``."""

    route: Route
    tasks: int

    def _dealt(self, df: DataFrame, by: str) -> GroupedData:
        return df.repartitionById(self.tasks, by).groupBy(by)

    def run(
        self, step: Callable, ddl: str, texts: DataFrame | None, inbox: _Messages | None
    ) -> DataFrame:
        """Apply ``step`` per shard or bucket to its ``texts``, its ``inbox``, or both cogrouped."""
        schema = inbox.schema if inbox and self.route.hops > 1 else None

        def apply_step(key: tuple, *tables: pa.Table) -> pa.Table:
            *others, last = tables
            return step(
                key[0].as_py(),
                *others,
                unpack_bundles(last, schema) if schema else last,
            )

        grouped = [] if texts is None else [self._dealt(texts, "shard")]
        grouped += [self._dealt(inbox.rows, "receiver")] if inbox else []
        if len(grouped) == 1:
            return grouped[0].applyInArrow(lambda key, rows: apply_step(key, rows), ddl)
        cogrouped = grouped[0].cogroup(grouped[1])
        return cogrouped.applyInArrow(
            lambda key, rows, messages: apply_step(key, rows, messages), ddl
        )

    def send(
        self, step: Callable, ddl: str, texts: DataFrame | None, inbox: _Messages | None
    ) -> _Messages:
        """Run a step that emits messages and route them to within one hop of their receivers."""
        route = self.route
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        if route.hops == 1:
            return _Messages(self.run(step, ddl, texts, inbox), schema)

        def run_and_bundle(number: int, *tables: pa.Table) -> pa.Table:
            return route.bundled(number, step(number, *tables), schema, hop=0)

        inbox = _Messages(self.run(run_and_bundle, BUNDLE_SCHEMA, texts, inbox), schema)
        for hop in range(1, route.hops):
            relay = partial(route.bundled, schema=schema, hop=hop)
            inbox = _Messages(self.run(relay, BUNDLE_SCHEMA, None, inbox), schema)
        return inbox


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    crowd_bytes: int = HOT_KEY_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a lower-id document.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal ``removed`` byte spans
    (zero-based, end-exclusive) and the ``kept`` bytes, which are binary because a span boundary may
    split a character. Duplicates are detected on the original input and never cross document
    boundaries.

    Each task holds about ``shard_bytes`` of text. An anchor is treated as a hot key if its pieces
    may exceed ``crowd_bytes``. Each shard or bucket writes to at most ``fan_out`` others. These
    three tuning parameters do not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with
    the same id, including exact duplicates, each produce an output row and are not deduplicated
    against each other. Rows with a null id are unchanged and do not affect other rows. Other
    columns are ignored, and empty input returns an empty result.
    """
    if min_length < 8 or fan_out < 2:
        raise ValueError("min_length must be at least 8, and fan_out at least 2")
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    n_shards = max(math.ceil(total_bytes / shard_bytes), _MIN_SHARDS)
    route = Route.between(n_shards, fan_out)
    texts = _assign_shards(docs, n_shards)
    steps = _DedupSteps(min_length, n_shards, crowd_bytes, bundled=route.hops > 1)
    router = _MessageRouter(route, min(n_shards, _MAX_TASKS))
    anchor_counts = router.send(steps.count_anchors, _COUNTS_SCHEMA, texts, None)
    shared_anchors = router.send(
        steps.find_shared_anchors, _SHARED_TAGS_SCHEMA, None, anchor_counts
    )
    pieces = router.send(steps.send_pieces, _PIECES_SCHEMA, texts, shared_anchors)
    spans = router.send(steps.find_repeats, _SPANS_SCHEMA, None, pieces)
    return router.run(steps.cut_spans, _RESULT_SCHEMA, texts, spans)
