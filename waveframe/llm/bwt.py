"""Find repeated fixed-length substrings in a bounded block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first algorithm of Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013), truncated at
the target length. The block is treated as cyclic, so it needs no terminator and may contain any byte.
"""

import numpy as np

from waveframe.functions.arrow import run_bounds
from waveframe.llm.batches import concat_ranges


def find_repeated_positions(
    block: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose next ``length`` bytes also occur at an earlier eligible one."""
    suffix_array = build_suffix_array(block, length)
    lcp = compute_lcp_array(block[suffix_array - 1], length)
    group_starts = np.flatnonzero(lcp < length)
    first_positions = np.minimum.reduceat(
        np.where(eligible[suffix_array], suffix_array, len(block)), group_starts
    )
    is_duplicate = eligible.copy()
    is_duplicate[first_positions[first_positions < len(block)]] = False
    return is_duplicate


def build_suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` bytes, enough for a search to that depth.

    Each pass packs as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    rank, prefix_length = block.astype(np.uint64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 8)
        sort_key = rank.copy()
        for slot in range(1, 64 // rank_bits):
            sort_key <<= np.uint64(rank_bits)
            sort_key |= np.roll(rank, -slot * prefix_length)
        order = np.argsort(sort_key)
        prefix_length *= 64 // rank_bits
        if prefix_length >= depth:
            return order
        sort_key = sort_key[order]
        rank[order] = np.concatenate(([0], np.cumsum(sort_key[1:] != sort_key[:-1])))


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row, capped at ``max_length``.

    Rows that share a prefix form an interval. Extending every interval backwards by one byte gives the intervals of
    prefixes one byte longer. The first time an interval ends at a boundary, that boundary's LCP value is known.
    """
    size = len(bwt)
    extend_backward = _BackwardExtension(bwt)
    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size])
    for length in range(max_length):
        low, high = extend_backward(low, high)
        unvisited = np.flatnonzero(lcp[high] == max_length)
        if not len(unvisited):
            break
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]


class _BackwardExtension:
    """Extends disjoint row intervals backwards by each preceding byte, using the run-length encoded BWT."""

    def __init__(self, bwt: np.ndarray) -> None:
        self.bounds = run_bounds(bwt)
        run_lengths = np.diff(self.bounds)
        n_runs = len(run_lengths)
        self.run_of = np.repeat(np.arange(n_runs), run_lengths)
        symbols = bwt[self.bounds[:-1]]
        order = np.argsort(symbols, kind="stable")
        # Offset that the last-to-first (LF) mapping adds to the rows of each run.
        self.shift = np.empty(n_runs, np.int64)
        self.shift[order] = np.cumsum(run_lengths[order]) - self.bounds[order + 1]
        # Indices of the previous and next run of the same byte.
        matches = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
        self.before = np.full(n_runs, -1)
        self.after = np.full(n_runs, n_runs)
        self.before[order[matches + 1]], self.after[order[matches]] = (
            order[matches],
            order[matches + 1],
        )

    def __call__(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_run = self.run_of[low]
        last_run = self.run_of[high - 1]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        shift = self.shift[first_run[single_run]]

        run_counts = last_run[multi_run] - first_run[multi_run] + 1
        runs = concat_ranges(first_run[multi_run], run_counts)
        interval_ids = np.repeat(multi_run, run_counts)
        starts = np.flatnonzero(self.before[runs] < first_run[interval_ids])
        ends = np.flatnonzero(self.after[runs] > last_run[interval_ids])
        lows = (
            np.maximum(self.bounds[runs[starts]], low[interval_ids[starts]])
            + self.shift[runs[starts]]
        )
        highs = (
            np.minimum(self.bounds[runs[ends] + 1], high[interval_ids[ends]])
            + self.shift[runs[ends]]
        )
        # The new intervals are also disjoint, so sorting aligns each lower bound with its upper bound.
        return np.append(low[single_run] + shift, np.sort(lows)), np.append(
            high[single_run] + shift, np.sort(highs)
        )
