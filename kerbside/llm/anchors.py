"""Minimizer-based text segmentation: identical byte windows land in pieces with the same anchor.

A window's anchor is the minimum hash of its shorter substrings (a minimizer), so it depends only on
the window's bytes. Adjacent windows usually share an anchor; a run of such windows forms a piece.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.llm.arrays import (
    sliding_uint64,
    local_indices,
    run_start_mask,
    splitmix64,
)
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_WINDOWS = 27

_CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Runs of ``windows`` consecutive windows that begin at ``start`` and share an ``anchor``."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Pieces":
        return Pieces(self.start[index], self.windows[index], self.anchor[index])

    def cut(self, max_windows: np.ndarray | int) -> "Pieces":
        """Split the pieces so that each has at most ``max_windows`` windows."""
        max_windows = np.broadcast_to(max_windows, self.windows.shape)
        split_counts = -(-self.windows // max_windows)
        parent_idx = np.repeat(np.arange(len(split_counts)), split_counts)
        offsets = local_indices(split_counts) * max_windows[parent_idx]
        window_counts = np.minimum(
            self.windows[parent_idx] - offsets, max_windows[parent_idx]
        )
        return Pieces(
            self.start[parent_idx] + offsets, window_counts, self.anchor[parent_idx]
        )


class ByteWindows:
    """Sliding windows of ``window_size`` bytes over the concatenated texts in ``data``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window_size: int):
        self._bounds, self._length = offsets, window_size
        self._data = np.concatenate(
            [data, np.zeros(window_size + MAX_WINDOWS, np.uint8)]
        )

    def pieces(self) -> Pieces:
        """Group windows into ordered pieces, excluding windows that cross a text boundary."""
        run_starts = [np.zeros(1, np.int64)]
        anchors = [self._anchors(0, 1)]
        for start in range(0, self._bounds[-1], _CHUNK_BYTES):
            chunk_anchors = self._anchors(start, _CHUNK_BYTES + 1)
            change_idx = np.flatnonzero(chunk_anchors[1:] != chunk_anchors[:-1]) + 1
            run_starts.append(change_idx + start)
            anchors.append(chunk_anchors[change_idx])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)

        stops = np.append(
            np.maximum(self._bounds[1:] - self._length + 1, self._bounds[:-1]), 0
        )
        split_points = np.sort(np.concatenate([run_starts, self._bounds, stops]))
        split_points = split_points[run_start_mask(split_points)]
        starts = split_points[:-1]
        piece_anchors = splitmix64(anchors)[
            np.searchsorted(run_starts, starts, "right") - 1
        ]
        in_bounds = starts < stops[np.searchsorted(self._bounds, starts, "right") - 1]
        return Pieces(starts, np.diff(split_points), piece_anchors)[in_bounds].cut(
            MAX_WINDOWS
        )

    def _anchors(self, start: int, count: int) -> np.ndarray:
        """Compute anchors for up to ``count`` windows from ``start``, on half-window substrings."""
        words = sliding_uint64(self._data[start : start + count + self._length - 1])[
            :-7
        ]
        words = words * _HASH_MULTIPLIER
        words ^= words >> np.uint64(32)
        substring_length = 8 * max(1, self._length // 16)
        hashes = words * _HASH_MULTIPLIER
        for offset in range(8, substring_length, 8):
            hashes = hashes[:-8] + words[offset:]
            hashes *= _HASH_MULTIPLIER
        span = 1
        num_substrings = self._length - substring_length + 1
        while span < num_substrings:
            step = min(span, num_substrings - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the full window at each offset in ``starts``."""
        words = sliding_uint64(self._data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, self._length - 8, 8), self._length - 8):
            hashes = splitmix64(hashes + words[starts + offset])
        return hashes

    def records(self, pieces: Pieces) -> np.ndarray:
        """Encode each piece as a fixed-width record: text, zero padding, then the window count."""
        width = self._length + MAX_WINDOWS
        records = sliding_window_view(self._data, width)[pieces.start]
        window_counts = pieces.windows.astype(np.uint8)
        is_text = np.arange(1, MAX_WINDOWS + 1, dtype=np.uint8) < window_counts[:, None]
        records[:, self._length :] *= is_text
        records[:, -1] = window_counts
        return records


def distinct_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct record, in order, and the inverse indices."""
    num_rows, width = records.shape
    binary_array = pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(records.ravel())]
    )
    inverse_indices = binary_array.dictionary_encode().indices.to_numpy()
    return (
        np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse_indices))),
        inverse_indices,
    )
