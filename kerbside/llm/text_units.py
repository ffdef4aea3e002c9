"""Split batches of texts into units and join consecutive units into pieces using Arrow kernels.

Units (code points, words or lines) are zero-copy views that concatenate to the original text. Long
texts are processed in segments, so the number of units in memory does not grow with text length.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    flatten_bytes,
    list_sizes,
    chunk_slices,
)
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)


def _starts_code_point(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _starts_word(data: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.roll(is_space, 1) & ~is_space


def _starts_line(data: np.ndarray) -> np.ndarray:
    return np.roll(data == 0x0A, 1)


# Functions that flag the first byte of each unit. Words and lines keep their trailing whitespace.
UNIT_STARTS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": _starts_code_point,
    "word": _starts_word,
    "line": _starts_line,
}


def _binary_views(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into a list of units as bytes; null and empty texts give empty lists."""
    data, offsets = flatten_bytes(texts)
    is_start = np.append(UNIT_STARTS[unit](data), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    return as_lists(
        _binary_views(data, starts), np.searchsorted(starts, offsets.astype(np.int32))
    )


def split_at_units(units: pa.ListArray, cuts: Sequence[np.ndarray]) -> list[pa.Array]:
    """Return the text before, between and after ``cuts``, the ascending unit offsets per row."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    flat_indices = pa.array(np.arange(len(flat_units), dtype=np.int32))
    positions = pc.subtract(flat_indices, pc.take(units.offsets, parent_indices))
    piece_ids = pa.scalar(0, pa.int8())
    for cut in cuts:
        is_after_cut = pc.greater_equal(
            positions, pc.take(pa.array(cut, pa.int32()), parent_indices)
        )
        piece_ids = pc.add(piece_ids, is_after_cut.cast(pa.int8()))
    bounds = [0, *cuts, pc.list_value_length(units).to_numpy()]

    def build_piece(piece_id: int) -> pa.Array:
        piece_units = pc.filter(
            flat_units, pc.equal(piece_ids, pa.scalar(piece_id, pa.int8()))
        )
        return pc.binary_join(
            as_lists(
                piece_units, sizes_to_offsets(bounds[piece_id + 1] - bounds[piece_id])
            ),
            b"",
        )

    return [build_piece(piece_id) for piece_id in range(len(cuts) + 1)]


def _segment_texts(texts: pa.Array, unit: str, chunk_bytes: int) -> pa.ListArray:
    """Split each text into one or more segments, at the next unit start every ``chunk_bytes``."""
    data, offsets = flatten_bytes(texts)
    split_points = []
    for start in range(chunk_bytes, len(data), chunk_bytes):
        is_start = UNIT_STARTS[unit](data[start - 1 : start + chunk_bytes])[1:]
        if is_start.any():
            split_points.append(start + is_start.argmax())
    inner_splits = np.setdiff1d(split_points, offsets).astype(np.int64)
    segment_offsets = np.arange(len(offsets)) + np.searchsorted(inner_splits, offsets)
    return as_lists(
        _binary_views(data, np.sort(np.concatenate([offsets, inner_splits]))),
        segment_offsets,
    )


def split_texts(
    texts: pa.Array, unit: str, random_values: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, list[pa.Array]]:
    """Split a non-empty batch of texts at random positions, returning unit counts and pieces.

    Each row of ``random_values`` has one integer per text, giving a cut at that value modulo
    ``unit_count + 1``. About ``chunk_bytes`` bytes are split into units at a time.
    """
    segmented = _segment_texts(texts, unit, chunk_bytes)
    segments = segmented.values
    segment_offsets = segmented.offsets.to_numpy()
    chunks = chunk_slices(pc.binary_length(segments).to_numpy(), chunk_bytes)
    get_units = lru_cache(maxsize=1)(lambda i: split_units(segments[chunks[i]], unit))
    sizes = np.concatenate([list_sizes(get_units(i)) for i in range(len(chunks))])
    unit_offsets = sizes_to_offsets(sizes)
    unit_counts = np.diff(unit_offsets[segment_offsets])
    batch_cuts = unit_offsets[segment_offsets[:-1]] + np.sort(
        random_values % (unit_counts + 1), axis=0
    )
    segment_cuts = np.clip(
        np.repeat(batch_cuts, np.diff(segment_offsets), axis=1) - unit_offsets[:-1],
        0,
        sizes,
    )
    chunk_pieces = [
        split_at_units(get_units(i), segment_cuts[:, rows])
        for i, rows in enumerate(chunks)
    ]
    pieces = (
        as_lists(pa.concat_arrays(piece), segment_offsets)
        for piece in zip(*chunk_pieces, strict=True)
    )
    return unit_counts, [pc.binary_join(piece, b"") for piece in pieces]
