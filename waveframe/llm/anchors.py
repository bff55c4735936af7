"""Content-defined anchors (minimizers): a short substring of each text window, selected from the window's bytes alone.

Identical windows have identical anchors regardless of position, and adjacent windows usually share one. This is
winnowing, from Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Number of windows processed per chunk.
_CHUNK_SIZE = 1 << 16


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share the same anchor position."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs that cover every window of each text in a :func:`to_byte_buffer` result exactly once."""
    start_limits = offsets[1:] - window_bytes + 1
    text_boundaries = np.union1d(offsets, start_limits)
    for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_SIZE):
        words = _words(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_bytes - 1],
            min(anchor_bytes, 8),
        )
        minimizers = _find_minimizers(
            words[: len(words) - anchor_bytes + 1], window_bytes - anchor_bytes + 1
        )
        is_boundary = np.concatenate(
            ([True], minimizers[1:] != minimizers[:-1], [True])
        )
        is_boundary[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        run_starts = run_bounds[:-1] + chunk_start
        text_idx = np.searchsorted(offsets, run_starts, side="right") - 1
        valid_runs = np.flatnonzero(run_starts < start_limits[text_idx])
        if len(valid_runs):
            hashes = _hashes(words, minimizers[run_bounds[valid_runs]], anchor_bytes)
            yield AnchorRuns(
                text_idx[valid_runs],
                (run_starts - offsets[text_idx])[valid_runs],
                np.diff(run_bounds)[valid_runs],
                hashes,
            )


def _words(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` bytes starting at each position as a little-endian integer."""
    padded = np.append(data, np.zeros(7, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * width) - 1
    )


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size`` words."""
    keys = words * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & _POSITION_MASK).view(np.int64)


def _hashes(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    state = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        state = (state ^ words[positions + offset]) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state.view(np.int64)
