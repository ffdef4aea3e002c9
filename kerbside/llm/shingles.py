"""Build word shingle sets and their min-max hash signatures for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    local_indices,
    run_start_mask,
    splitmix64,
)
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLES_PER_BATCH = 4_096


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and each text's offsets into those hashes."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64(data)
    hashes = splitmix64(blocks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    word_ids = np.repeat(long_words, tail_counts)
    tail_offsets = 8 * (local_indices(tail_counts) + 1)
    tail_blocks = (
        blocks[starts[word_ids] + tail_offsets]
        & _BYTE_MASKS[np.minimum(sizes[word_ids] - tail_offsets, 8)]
    )
    np.add.at(hashes, word_ids, splitmix64(tail_blocks + splitmix64(tail_offsets)))
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return splitmix64(hashes + sizes.astype(np.uint64)), word_offsets


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text, as flat ``values`` with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each text.

        A text with fewer than ``width`` words has one shingle; a text with no words has none.
        """
        word_hashes, word_offsets = _word_hashes(texts)
        word_counts = np.diff(word_offsets)
        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for step in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[step : step + len(hashes)]
        text_starts = word_offsets[:-1] + width * np.arange(len(word_counts))
        values = splitmix64(
            hashes[np.repeat(text_starts, sizes) + local_indices(sizes)]
        )

        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(
            values[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set; identical sets have identical checksums."""
        non_empty = np.flatnonzero(self.sizes)
        checksums = np.zeros((2, len(self.sizes)), np.uint64)
        for i, values in enumerate((self.values, splitmix64(self.values))):
            checksums[i, non_empty] = np.add.reduceat(values, self.bounds[non_empty])
        return checksums.view(np.int64)

    def signatures(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return each set's minimum and maximum under each permutation of the 32-bit integers.

        Each value matches between two sets with probability equal to their Jaccard similarity, so
        one permutation gives two values (Ji et al., "Min-max hash for Jaccard similarity", 2013).
        The result has shape ``(num_sets, num_permutations, 2)``, with zeros for empty sets.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        coefficients = splitmix64(
            np.arange(1, 2 * num_permutations + 1) + (seed << 32)
        ).astype(np.uint32)
        elements = self.values.astype(np.uint32)
        permuted = np.empty_like(elements)
        signatures = np.zeros((len(self.sizes), num_permutations, 2), np.uint32)
        for i, (multiplier, increment) in enumerate(coefficients.reshape(-1, 2)):
            np.multiply(elements, multiplier | np.uint32(1), out=permuted)
            permuted += increment
            signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def band_keys(
        self, num_bands: int, permutations_per_band: int, seed: int
    ) -> np.ndarray:
        """Return one LSH bucket key per set and band, salted so that bands use different keys."""
        signatures = self.signatures(num_bands * permutations_per_band, seed).view(
            np.uint64
        )
        banded = signatures.reshape(len(self.sizes), num_bands, permutations_per_band)
        keys = splitmix64(np.arange(1, num_bands + 1))
        for step in range(permutations_per_band):
            keys = splitmix64(keys + banded[:, :, step])
        return keys.view(np.int64)

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in ``other``."""
        common = np.intersect1d(self.values, other.values)
        left_coords = self._holdings(common)
        right_coords = other._holdings(common)
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(common), _SHINGLES_PER_BATCH):
            col_range = range(start, min(start + _SHINGLES_PER_BATCH, len(common)))
            product = (
                self._incidence(*left_coords, col_range)
                @ other._incidence(*right_coords, col_range).T
            )
            counts += product.astype(np.int64)
        return counts

    def _holdings(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set and shingle indices for each occurrence of the sorted ``common`` shingles."""
        cols = np.searchsorted(common, self.values)
        matches = np.flatnonzero(cols < np.searchsorted(common, self.values, "right"))
        return np.searchsorted(self.bounds, matches, "right") - 1, cols[matches]

    def _incidence(
        self, rows: np.ndarray, cols: np.ndarray, col_range: range
    ) -> np.ndarray:
        in_range = (cols >= col_range.start) & (cols < col_range.stop)
        matrix = np.zeros((len(self.sizes), len(col_range)), np.float32)
        matrix[rows[in_range], cols[in_range] - col_range.start] = 1
        return matrix
