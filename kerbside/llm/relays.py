"""Multi-hop message routing that avoids shuffling one row per pair of shards.

With a million shards, one row per sender-receiver pair would be almost empty. Instead, messages
are batched into compressed bundles and routed over a few hops, as in a butterfly network. Each hop
replaces one digit of the current node id with the matching digit of the receiver's id. A node's
fan-in and fan-out are therefore bounded by the base, and it holds about one sender's output.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import run_offsets
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

BUNDLE_SCHEMA = "receiver int, size bigint, bundle binary"


@dataclass(frozen=True)
class Route:
    """Routing scheme for node ids with ``hops`` digits in the given ``base``."""

    base: int
    hops: int

    @classmethod
    def between(cls, n_nodes: int, fan_out: int) -> "Route":
        """Return the fewest-hop route for ``n_nodes`` that each emit at most ``fan_out`` rows."""
        hops = next(count for count in itertools.count(1) if fan_out**count >= n_nodes)
        return cls(
            next(base for base in itertools.count(1) if base**hops >= n_nodes), hops
        )

    def bundled(
        self, node_id: int, messages: pa.Table, schema: pa.Schema, hop: int
    ) -> pa.Table:
        """Compress a node's ``messages`` into one row per next-hop node, set as ``receiver``."""
        stride = self.base**hop
        digits = messages["receiver"].to_numpy() // stride % self.base
        next_nodes = node_id + (digits - node_id // stride % self.base) * stride
        order = np.argsort(next_nodes, kind="stable")
        sorted_messages = (
            messages.select(schema.names).cast(schema).take(order).combine_chunks()
        )
        offsets = run_offsets(next_nodes[order])
        groups = (
            sorted_messages[start:end] for start, end in itertools.pairwise(offsets)
        )
        serialized = [group.to_batches()[0].serialize() for group in groups]
        compressed = [pa.compress(batch, "zstd", asbytes=True) for batch in serialized]
        return pa.table(
            {
                "receiver": pa.array(next_nodes[order[offsets[:-1]]], pa.int32()),
                "size": pa.array([batch.size for batch in serialized], pa.int64()),
                "bundle": pa.array(compressed, pa.binary()),
            }
        )


def unpack_bundles(bundles: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress and deserialize ``bundles`` into a single table of messages."""
    batches = [
        pa.ipc.read_record_batch(
            pa.decompress(bundle.as_buffer(), size.as_py(), "zstd"), schema
        )
        for size, bundle in zip(bundles["size"], bundles["bundle"], strict=True)
    ]
    return (
        pa.Table.from_batches(batches).combine_chunks()
        if batches
        else schema.empty_table()
    )
