"""Compute the longest common prefix (LCP) array of a task's text via its Burrows-Wheeler transform.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), with each level of the search vectorised.
"""

import numpy as np

from pubworks.llm.batches import sliding_uint64, concat_ranges, run_offsets

_SENTINEL = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, in byte order with the empty suffix first."""
    n_suffixes = len(text) + 1
    starts = np.arange(n_suffixes)
    unresolved_rows = np.arange(n_suffixes)
    ranks = np.empty(n_suffixes, np.int64)
    depth = 7
    lengths = np.minimum(len(text) - starts, depth).astype(np.uint64)
    keys = sliding_uint64(text)[:n_suffixes].byteswap() >> 8 << 8 | lengths
    while len(unresolved_rows):
        order = np.argsort(keys)
        starts[unresolved_rows] = suffixes = starts[unresolved_rows[order]]
        boundaries = run_offsets(keys[order])
        sizes = np.diff(boundaries)
        ranks[suffixes] = np.repeat(unresolved_rows[boundaries[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        unresolved_rows = unresolved_rows[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * n_suffixes + ranks[suffixes + depth]
        depth *= 2
    return starts


def transform(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the BWT: the symbol preceding each sorted suffix, or a sentinel for the full text."""
    return np.r_[np.int16(_SENTINEL), text.astype(np.int16)][starts]


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, up to `limit` bytes.

    Level `n` holds the row intervals of strings of `n + 1` symbols. An interval that ends at a new
    boundary gives an LCP of exactly `n` there, and only such intervals are extended by one
    symbol to the left. Values are thus found in increasing order, and the search stops at `limit`,
    however long the repeats are.
    """
    n_rows = len(bwt)
    order = np.argsort(bwt, kind="stable")
    boundaries = run_offsets(bwt[order])
    lows, highs = boundaries[:-1], boundaries[1:]

    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_row, next_row = np.empty((3, n_rows), np.int32)
    lf_mapping[order] = np.arange(n_rows)
    prev_row[order[1:]], next_row[order[:-1]] = order[:-1], order[1:]
    prev_row[order[lows]], next_row[order[highs - 1]] = -1, n_rows

    lcp = np.full(n_rows + 1, limit, np.int32)
    lcp[0] = 0
    for level in range(limit):
        is_new = lcp[highs] == limit
        lows, highs = lows[is_new], highs[is_new]
        if not len(lows):
            break
        lcp[highs] = level
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        mapped_rows = lf_mapping[rows]
        # A symbol's first and last row in an interval bound its extension. Extensions are disjoint.
        lows = np.sort(mapped_rows[prev_row[rows] < np.repeat(lows, widths)])
        highs = np.sort(mapped_rows[next_row[rows] >= np.repeat(highs, widths)]) + 1
    return lcp[:-1]
