"""Find duplicate substrings within a text block using its Burrows-Wheeler transform (BWT).

The LCP array is built with the breadth-first method of Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from kerbside.llm.arrays import run_offsets, run_start_mask
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end in a unique 0 sentinel.

    Uses prefix doubling: each round doubles the compared length and re-sorts only tied suffixes.
    """
    size = len(text)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.concatenate([text, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = positions = np.arange(size)
    while len(rows):
        packed = keys << position_bits | positions
        packed.sort()
        positions = packed & ((1 << position_bits) - 1)
        is_run_start = run_start_mask(packed >> position_bits)
        suffixes[rows] = positions
        rank[positions] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = rank[positions] << position_bits | rank[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``limit``.

    Round ``n`` processes intervals of suffixes that share ``n`` symbols. Backward extension by
    each preceding symbol yields intervals that share ``n + 1``. If such an interval ends at an
    unvisited boundary, the LCP at that boundary is ``n``, and only those intervals advance to the
    next round. Boundaries still unvisited after ``limit`` rounds lie inside a repeat.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_symbol = bwt[symbol_order].astype(np.int64) << 32
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    source_interval = np.empty(size, np.int64)
    rows = np.arange(size)
    intervals = np.zeros(size, np.int64)
    for length in range(limit):
        targets = lf_mapping[rows]
        source_interval[targets] = intervals
        targets.sort()
        targets = targets.astype(np.int64)
        offsets = run_offsets(first_symbol[targets] | source_interval[targets])
        boundaries = targets[offsets[1:] - 1] + 1
        unvisited = np.flatnonzero(lcp[boundaries] == limit)
        if not len(unvisited):
            break
        boundaries = boundaries[unvisited]
        sizes = np.diff(offsets)[unvisited]
        lcp[boundaries] = length
        intervals = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.arange(len(intervals)) + (boundaries - np.cumsum(sizes))[intervals]
    return lcp[:size]


def min_owner_per_window(
    chunks: np.ndarray, sizes: np.ndarray, owners: np.ndarray, window_size: int
) -> np.ndarray:
    """For each window of ``window_size`` bytes, return the minimum owner of any chunk containing it.

    ``chunks`` has one row of bytes per chunk, and ``sizes`` gives each row's valid length. The
    result has one column per window start; values are undefined where a window overruns its chunk.
    """
    num_chunks, width = chunks.shape
    byte_to_symbol = (
        np.cumsum(np.bincount(chunks.ravel(), minlength=256) > 0, dtype=np.uint16) + 1
    )
    symbols = np.empty((num_chunks, width + 1), np.uint16)
    symbols[:, :width] = byte_to_symbol[chunks]
    symbols[np.arange(num_chunks), sizes] = 1
    valid_mask = np.arange(width + 1) <= sizes[:, None]
    text = np.append(symbols[valid_mask], np.uint16(0))

    suffixes = suffix_array(text)
    group_starts = np.flatnonzero(
        lcp_array(text[suffixes - 1], window_size) < window_size
    )
    position_owners = np.append(np.repeat(owners, sizes + 1), 0)
    group_min = np.minimum.reduceat(position_owners[suffixes], group_starts)
    position_owners[suffixes] = np.repeat(
        group_min, np.diff(group_starts, append=len(text))
    )

    min_owners = np.zeros(symbols.shape, np.int64)
    min_owners[valid_mask] = position_owners[:-1]
    return min_owners[:, : width - window_size + 1]
