"""Downsample series to a piecewise linear approximation with bounded reconstruction error.

A greedy pass connects each retained sample (knot) to the farthest sample reachable within the tolerance. Blocks are
simplified in parallel, then segments are merged across block boundaries: each block is split into a few *pieces*
summarized by their convex hulls, since a line within tolerance of a hull's vertices is within tolerance of all its
samples. A second greedy pass over the hulls of a whole series skips every piece that one segment can span. That pass
reads at most a few hundred points per block, never the raw samples.
"""

from bisect import insort
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from waveframe.functions.arrow import map_groups
from waveframe.model import SERIES_KEYS
from waveframe.operators.series import (
    SAMPLE_ARRAY_COLUMNS,
    SAMPLE_ARRAYS_SCHEMA,
    explode_samples,
    map_blocks,
    build_raw_chunks,
)
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

TOLERANCE_MV = 0.05

# Voltages are quantized, so errors often equal the tolerance exactly; rounding error must not push them over it.
_EPSILON_MV = 1e-10
# Number of samples before a block boundary from which adjacent blocks select their shared knot.
_BOUNDARY_SAMPLES = 256
# Number of mergeable segments at each end of a block, and maximum number of extra candidate endpoints within them.
_OPEN_LINES, _EXTRA_ENDS = 4, 16
_MAX_HULL_VERTICES = 12
# Segments of up to this many samples are evaluated from every start sample in one vectorized pass.
_SHORT_SEGMENT_SAMPLES = 24


def simplify_series(signals: DataFrame, tolerance: float = TOLERANCE_MV) -> DataFrame:
    """Downsample each series, retaining its endpoints, so linear interpolation restores it within ``tolerance``."""
    size = get_tuning_config(signals).block_samples
    tolerance = tolerance + _EPSILON_MV
    halo = max(min(_BOUNDARY_SAMPLES, size // 2), 1)
    split_block = partial(_split_into_pieces, size=size, halo=halo, tolerance=tolerance)
    pieces = map_blocks(
        build_raw_chunks(signals),
        size,
        halo,
        split_block,
        f"ends_at double, hull array<double>, {SAMPLE_ARRAYS_SCHEMA}",
    )
    pieces = materialize(
        pieces.select(*SERIES_KEYS, "ends_at", "hull", *SAMPLE_ARRAY_COLUMNS), "pieces"
    )
    simplify_hulls = partial(_simplify_across_hulls, tolerance=tolerance)
    endpoints = map_groups(
        pieces.drop(*SAMPLE_ARRAY_COLUMNS),
        SERIES_KEYS,
        ["ends_at"],
        simplify_hulls,
        "ends_at double, spanned boolean",
    )
    array_exprs = (
        f"if(spanned, slice({name}, -1, 1), {name}) AS {name}"
        for name in SAMPLE_ARRAY_COLUMNS
    )
    simplified = pieces.join(
        endpoints.hint("shuffle_hash"), [*SERIES_KEYS, "ends_at"]
    ).selectExpr(*SERIES_KEYS, *array_exprs)
    return explode_samples(simplified, SERIES_KEYS)


def _split_into_pieces(
    sample_idx, time_s, voltage, start, n_samples, *, size, halo, tolerance
):
    """Split a block into consecutive, disjoint pieces, each with its hull and the knots to use if no segment spans it."""

    def select_knots_between(begin: int, end: int) -> np.ndarray:
        return begin + _select_knots(
            time_s[begin : end + 1], voltage[begin : end + 1], tolerance
        )

    def find_boundary_knot(boundary: int) -> int:
        return (
            boundary
            - halo
            + _most_central_index(
                time_s[boundary - halo : boundary], voltage[boundary - halo : boundary]
            )
        )

    block_offset = min(start, halo)
    first = find_boundary_knot(block_offset) if start else 0
    last = (
        find_boundary_knot(block_offset + size)
        if start + size < n_samples
        else len(time_s) - 1
    )
    knots = select_knots_between(first, last)
    endpoints = (
        np.unique([first, last])
        if n_samples <= size
        else _candidate_endpoints(time_s, voltage, knots)
    )
    for begin, end in pairwise(endpoints if start else [-1, *endpoints]):
        is_knot_aligned = begin < 0 or begin in knots and end in knots
        piece_knots = (
            knots[(begin < knots) & (knots <= end)]
            if is_knot_aligned
            else select_knots_between(begin, end)[1:]
        )
        hull = _build_hull_constraints(
            time_s[begin + 1 : end + 1], voltage[begin + 1 : end + 1]
        )
        yield time_s[end], hull.ravel(), sample_idx[piece_knots], time_s[
            piece_knots
        ], voltage[piece_knots]


def _simplify_across_hulls(hull, *, tolerance):
    times, upper_voltages, lower_voltages, end_voltages = hull.reshape(-1, 4).T
    candidates = np.flatnonzero(~np.isnan(end_voltages))
    origin = candidates[0]
    yield times[origin], True
    while origin < candidates[-1]:
        endpoint = _find_farthest_endpoint(
            times, upper_voltages, lower_voltages, end_voltages, origin, tolerance
        )
        origin = endpoint or candidates[np.searchsorted(candidates, origin) + 1]
        yield times[origin], bool(endpoint)


def _most_central_index(times: np.ndarray, voltages: np.ndarray) -> int:
    """Return the index of the sample nearest the signal's midline, since segments starting at a local peak are short."""
    if len(times) < 2:
        return 0
    halves = zip(np.array_split(times, 2), np.array_split(voltages, 2))
    (t0, v0), (t1, v1) = (
        ((t[0] + t[-1]) / 2, (v.min() + v.max()) / 2) for t, v in halves
    )
    return int(np.abs(voltages - v0 - (times - t0) * ((v1 - v0) / (t1 - t0))).argmin())


def _candidate_endpoints(
    times: np.ndarray, voltages: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    leading_knots = knots[: _OPEN_LINES + 1]
    trailing_knots = knots[-_OPEN_LINES - 1 :]
    errors = np.abs(voltages - np.interp(times, times[knots], voltages[knots]))
    buckets = np.array_split(np.arange(knots[0], knots[-1] + 1), _EXTRA_ENDS)
    extra = np.array(
        [bucket[errors[bucket].argmin()] for bucket in buckets if len(bucket)]
    )
    return np.unique(
        np.concatenate(
            [
                leading_knots,
                trailing_knots,
                extra[(extra < leading_knots[-1]) | (extra > trailing_knots[0])],
            ]
        )
    )


def _build_hull_constraints(times: np.ndarray, voltages: np.ndarray) -> np.ndarray:
    """Return constraint rows of (time, upper hull voltage, lower hull voltage, endpoint voltage).

    A segment must not pass more than the tolerance below the upper hull or above the lower hull.
    """
    (upper_times, upper_voltages), (lower_times, negated_lower_voltages) = _upper_hull(
        times, voltages
    ), _upper_hull(times, -voltages)
    rows = np.full(
        (len(upper_times) + len(lower_times) + 1, 4),
        [times[-1], -np.inf, np.inf, np.nan],
    )
    rows[:-1, 0] = np.append(upper_times, lower_times)
    rows[: len(upper_times), 1], rows[len(upper_times) : -1, 2], rows[-1, 3] = (
        upper_voltages,
        -negated_lower_voltages,
        voltages[-1],
    )
    return rows


def _upper_hull(
    times: np.ndarray, voltages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper convex hull. If it exceeds the vertex limit, shift the main vertices up to bound all points."""
    vertices = sorted({0, len(times) - 1})
    above = np.arange(len(times))
    while True:
        excess = voltages[above] - np.interp(
            times[above], times[vertices], voltages[vertices]
        )
        max_excess = excess.max(initial=0)
        if not max_excess > 0 or len(vertices) == _MAX_HULL_VERTICES:
            return times[vertices], voltages[vertices] + max_excess
        insort(vertices, above[excess.argmax()])
        above = above[excess > 0]


def _select_knots(
    times: np.ndarray, voltages: np.ndarray, tolerance: float
) -> np.ndarray:
    short_segment_ends = _find_short_segment_ends(times, voltages, tolerance).tolist()
    knots = [0]
    while (origin := knots[-1]) < len(times) - 1:
        endpoint = short_segment_ends[origin] or _find_farthest_endpoint(
            times, voltages, voltages, voltages, origin, tolerance
        )
        knots.append(endpoint or origin + 1)
    return np.array(knots)


def _find_short_segment_ends(
    times: np.ndarray, voltages: np.ndarray, tolerance: float
) -> np.ndarray:
    """Vectorized :func:`_find_farthest_endpoint` for samples whose feasible slope range empties early; 0 for the rest."""
    min_slopes = np.full(len(times), -np.inf)
    max_slopes = np.full(len(times), np.inf)
    endpoints = np.zeros(len(times), int)
    for lag in range(1, min(_SHORT_SEGMENT_SAMPLES, len(times))):
        dt = times[lag:] - times[:-lag]
        dv = voltages[lag:] - voltages[:-lag]
        low = min_slopes[:-lag]
        high = max_slopes[:-lag]
        slope = dv / dt
        feasible = np.flatnonzero((low <= slope) & (slope <= high))
        endpoints[feasible] = feasible + lag
        np.maximum(low, (dv - tolerance) / dt, out=low)
        np.minimum(high, (dv + tolerance) / dt, out=high)
    return np.where(min_slopes > max_slopes, endpoints, 0)


def _find_farthest_endpoint(
    times: np.ndarray,
    upper_voltages: np.ndarray,
    lower_voltages: np.ndarray,
    end_voltages: np.ndarray,
    origin: int,
    tolerance: float,
) -> int:
    """Return the index of the farthest valid endpoint for a segment starting at ``origin``, or 0 if there is none.

    Each point narrows the range of feasible slopes, and the search stops once that range is empty.
    """
    min_slope = -np.inf
    max_slope = np.inf
    endpoint = 0
    begin = origin + 1
    window_size = 4 * _SHORT_SEGMENT_SAMPLES
    while begin < len(times) and min_slope <= max_slope:
        window = slice(begin, begin + window_size)
        dt = times[window] - times[origin]
        min_slopes = np.maximum.accumulate(
            np.maximum(
                (upper_voltages[window] - end_voltages[origin] - tolerance) / dt,
                min_slope,
            )
        )
        max_slopes = np.minimum.accumulate(
            np.minimum(
                (lower_voltages[window] - end_voltages[origin] + tolerance) / dt,
                max_slope,
            )
        )
        slopes = (end_voltages[window] - end_voltages[origin]) / dt
        if len(
            feasible := np.flatnonzero((min_slopes <= slopes) & (slopes <= max_slopes))
        ):
            endpoint = begin + int(feasible[-1])
        min_slope = min_slopes[-1]
        max_slope = max_slopes[-1]
        begin = begin + window_size
        window_size = 2 * window_size
    return endpoint
