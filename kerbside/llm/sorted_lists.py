"""The threshold algorithm (Fagin, Lotem and Naor, 2001) on one shard of integer vectors.

The shard is indexed by one sorted list per dimension. An anchor scans a list in descending order
if its component is positive, in ascending order if it is negative, and skips the list if it is 0.
Each visited row is scored in full. No unvisited row can score above the *threshold*, the dot
product of the anchor with the next entries in its lists.

A *window* is a query for an anchor's top-k rows with scores from ``low`` to ``high``. It is complete
only when the threshold is strictly below its cutoff score, because an unvisited row with an equal
score could still win the tie-break with a smaller id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    sizes_to_offsets,
    flatten_values,
    list_sizes,
    local_indices,
)
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# Scan anchors in batches so that one matrix product scores a row against all of them.
_ANCHORS_PER_BATCH = 128
_ROWS_PER_BATCH = 2_048

_NO_ROW = np.iinfo(np.int64).max


def _as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < list_sizes(vectors)[:, None]] = flatten_values(vectors)
    return matrix


def _exact_dot_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact pairwise dot products, using floating point when it is safe.

    Floating point is much faster, and exact as long as no partial sum can exceed 2^53.
    """
    upper_bound = float(np.abs(anchors).sum(axis=1).max()) * float(np.abs(rows).max())
    if upper_bound < 2**53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


class TopKCandidates:
    """The running top ``count`` rows for each window, with ties broken by lowest row index."""

    def __init__(
        self, sizes: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int
    ):
        """Initialise the windows, grouped by anchor: anchor ``a`` has ``sizes[a]``, at least one."""
        self._sizes = sizes
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._highs = highs
        self.scores = np.repeat(lows[:, None], count, axis=1)
        self.rows = np.full(self.scores.shape, _NO_ROW)

    def floors(self) -> np.ndarray:
        """Return, per anchor, the minimum score that could still qualify for one of its windows."""
        return np.minimum.reduceat(self.scores[:, -1], self._firsts)

    def offer(
        self, anchor_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (anchor, row) pairs into the top-k results of each of the anchor's windows."""
        sizes = self._sizes[anchor_indices]
        count = self.scores.shape[1]
        windows = np.repeat(self._firsts[anchor_indices], sizes) + local_indices(sizes)
        rows = np.repeat(rows, sizes)
        scores = np.repeat(scores, sizes)
        cutoff_score = self.scores[windows, -1]
        cutoff_row = self.rows[windows, -1]
        qualifies = (scores > cutoff_score) | (
            (scores == cutoff_score) & (rows < cutoff_row)
        )
        qualifies &= scores <= self._highs[windows]
        changed = np.unique(windows[qualifies])
        windows = np.concatenate([windows[qualifies], np.repeat(changed, count)])
        rows = np.concatenate([rows[qualifies], self.rows[changed].ravel()])
        scores = np.concatenate([scores[qualifies], self.scores[changed].ravel()])
        order = np.lexsort((rows, -scores, windows))
        top_k = order[
            np.searchsorted(windows[order], changed)[:, None] + np.arange(count)
        ]
        self.scores[changed], self.rows[changed] = scores[top_k], rows[top_k]


class SortedLists:
    """An index of matrix rows, sorted in ascending order by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(vectors, axis=0).astype(np.int32)

    def _read(self, anchors: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the rows at depths ``[start, end)`` of the lists any anchor scans (sorted access)."""
        if not anchors.any(axis=1).all():
            return np.arange(len(self._vectors))
        descending_rows = self._lists[::-1][start:end, (anchors > 0).any(axis=0)]
        ascending_rows = self._lists[start:end, (anchors < 0).any(axis=0)]
        return np.concatenate([descending_rows.ravel(), ascending_rows.ravel()])

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        dimensions = np.arange(self._vectors.shape[1])
        highest = self._vectors[self._lists[-1 - depth], dimensions]
        lowest = self._vectors[self._lists[depth], dimensions]
        return np.maximum(anchors, 0) @ highest + np.minimum(anchors, 0) @ lowest

    def scored_pairs(
        self, anchors: np.ndarray, top_k: TopKCandidates, is_unvisited: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield anchors, rows and scores that may improve ``top_k`` until all windows are complete.

        The caller must pass each batch to ``top_k.offer`` as it arrives. Only rows flagged in
        ``is_unvisited`` are scored, and their flags are cleared in place. The scan depth doubles
        between threshold checks. A zero anchor ties on every row, so it requires a full scan.
        """
        active, depth = np.arange(len(anchors)), 0
        while len(active):
            is_candidate = np.zeros_like(is_unvisited)
            is_candidate[self._read(anchors[active], depth, 2 * depth + 1)] = True
            new_rows = np.flatnonzero(is_candidate & is_unvisited)
            is_unvisited[new_rows], depth = False, 2 * depth + 1
            for start in range(0, len(new_rows), _ROWS_PER_BATCH):
                rows = new_rows[start : start + _ROWS_PER_BATCH]
                scores = _exact_dot_products(anchors[active], self._vectors[rows])
                anchor_indices, row_indices = np.nonzero(
                    scores >= top_k.floors()[active, None]
                )
                yield active[anchor_indices], rows[row_indices], scores[
                    anchor_indices, row_indices
                ]
            if not is_unvisited.any():
                return
            active = active[
                self._thresholds(anchors[active], depth) >= top_k.floors()[active]
            ]


def top_k_in_shard(
    anchors: pa.Table, shard: pa.Table, count: int, same_label: bool
) -> pa.Table:
    """Return the top ``count`` rows of ``shard`` for each anchor window, excluding self-matches.

    Rows must match the anchor's label if ``same_label`` is true, and differ from it otherwise.
    Both tables have ``vec_id``, a numeric ``label`` and ``vector``; anchors also have ``windows``.
    """
    anchors, shard = anchors.sort_by("label"), shard.sort_by("vec_id")
    width = max(
        list_sizes(table["vector"]).max(initial=1) for table in (anchors, shard)
    )
    index = SortedLists(_as_matrix(shard["vector"], width))
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].to_numpy()

    def search_batch(batch: pa.Table) -> pa.Table:
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_labels = batch["label"].to_numpy()
        sizes = list_sizes(batch["windows"])
        fields = pc.list_flatten(batch["windows"]).flatten()
        window_ids, lows, highs = (field.to_numpy() for field in fields)
        top_k = TopKCandidates(sizes, lows, highs, count)
        is_unvisited = np.isin(labels, anchor_labels) | (not same_label)
        vectors = _as_matrix(batch["vector"], width)
        for anchor_indices, rows, scores in index.scored_pairs(
            vectors, top_k, is_unvisited
        ):
            is_eligible = (labels[rows] == anchor_labels[anchor_indices]) == same_label
            is_eligible &= ids[rows] != anchor_ids[anchor_indices]
            top_k.offer(
                anchor_indices[is_eligible], rows[is_eligible], scores[is_eligible]
            )
        windows, ranks = np.nonzero(top_k.rows != _NO_ROW)
        return pa.table(
            {
                "anchor_id": np.repeat(anchor_ids, sizes)[windows],
                "window_id": window_ids[windows],
                "high": highs[windows],
                "vec_id": ids[top_k.rows[windows, ranks]],
                "score": top_k.scores[windows, ranks],
            }
        )

    starts = range(0, len(anchors), _ANCHORS_PER_BATCH)
    return pa.concat_tables(
        search_batch(anchors.slice(start, _ANCHORS_PER_BATCH)) for start in starts
    )
