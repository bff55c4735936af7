"""Uniform time grids and linear resampling of packed series onto them.

Each chunk covers the grid points from its first sample (inclusive) to the first sample of the next chunk (exclusive).
Chunks are interpolated independently, so the grid is never joined to the samples and the exploded result is never
shuffled.

Grid points far outnumber samples, so the output is ordered to compress well in columnar files: records are interleaved
in *tiles* covering the same ``grid_idx`` range, and leads that share a grid are interleaved within each tile, which
keeps equal timestamps close together.
"""

import math
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, size, try_divide, zeroifnull

from waveframe.functions.arrow import map_rows_interleaved, map_rows
from waveframe.functions.columns import is_finite
from waveframe.model import BEAT_WIDTH, RECORD_KEYS, SERIES_KEYS
from waveframe.operators.annotations import count_beats
from waveframe.operators.series import (
    explode_samples,
    series_extents,
    append_next_sample,
)
from waveframe.tuning import get_fan_out_task_count, get_tuning_config

COMMON_RATE_HZ = 250

# Gaps of up to this many seconds are linearly interpolated; longer gaps are left unfilled.
MAX_GAP_S = 0.25

_GRID_TIME_EXPR = "t_start + grid_idx * step AS time_s"

_TICK_LIMITS = np.iinfo(np.int64)

# Maximum indices per array when exploding a count into rows.
_EXPANSION_ROWS = 1 << 14

# Grid points per tile. Several tiles fit in Snappy's 64 KiB match window.
_TILE_POINTS = 1 << 9
# Consecutive grid points per lead when interleaving. Snappy largely stops searching after going much longer than this
# without a match, so single-lead tiles are also grouped separately.
_INTERLEAVE_POINTS = 8

# Samples per grid point above which a chunk is pruned before the shuffle.
_PRUNING_RATIO = 4


def compute_series_extents(
    signals: DataFrame, annotations: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Return the length, time span, record beat count, grid size and grid step of each series."""
    extents = (
        series_extents(signals)
        .join(count_beats(annotations), RECORD_KEYS, "left")
        .fillna({"n_beats": 0})
    )
    return with_grid(extents, width)


def with_grid(df: DataFrame, width: int | Column = BEAT_WIDTH) -> DataFrame:
    """Add ``n_points`` and ``step`` for a grid of ``n_beats * width`` points over ``[t_start, t_end)``."""
    n_points = col("n_beats") * width
    return df.withColumns(
        {
            "n_points": n_points,
            "step": try_divide(col("t_end") - col("t_start"), n_points),
        }
    )


def build_uniform_grid(extents: DataFrame) -> DataFrame:
    """Return ``grid_idx`` and ``time_s`` for every point of the grids from :func:`compute_series_extents`."""
    grids = extents.groupBy("record_id", "t_start", "step", "n_points")
    grids = grids.agg(expr("sort_array(collect_list(lead_no)) AS leads"))
    points = (
        _explode_index_ranges(grids, "n_points")
        .repartitionByRange(get_fan_out_task_count(extents), "_first", "record_id")
        .selectExpr("*", f"explode(sequence(_first, _last, {_TILE_POINTS})) AS tile")
        .sortWithinPartitions(size("leads"), "tile")
        .selectExpr(
            "*",
            f"explode(sequence(tile, least(tile + {_TILE_POINTS - 1}, _last), {_INTERLEAVE_POINTS})) AS turn",
        )
        .selectExpr("*", "explode(leads) AS lead_no")
        .selectExpr(
            "*",
            f"explode(sequence(turn, least(turn + {_INTERLEAVE_POINTS - 1}, _last))) AS grid_idx",
        )
    )
    return points.selectExpr(*SERIES_KEYS, "grid_idx", _GRID_TIME_EXPR)


def build_inclusive_grid(
    df: DataFrame, start: str = "start_s", stop: str = "stop_s", steps: str = "steps"
) -> DataFrame:
    """Explode each row into ``steps`` evenly spaced times, including both endpoints.

    Adds ``grid_idx`` and ``time_s``. A single step yields only the start time. Rows without finite bounds or without
    a positive count are dropped.
    """
    points = _explode_grid_indices(df.filter(is_finite(start) & is_finite(stop)), steps)
    offset = try_divide(col("grid_idx") * (col(stop) - col(start)), col(steps) - 1)
    return points.withColumns(
        {
            "grid_idx": col("grid_idx").cast(df.schema[steps].dataType),
            "time_s": col(start) + zeroifnull(offset),
        }
    )


def resample_record(series: DataFrame, width: int = BEAT_WIDTH) -> DataFrame:
    """Resample packed series with an ``n_beats`` column to ``width`` points per beat, one row per point.

    The grid is uniform over the whole series, so a beat spans ``width`` points only on average.
    """
    grid_keys = ["grid_from", "record_id", "grid_to", "t_start", "step"]
    chunks = split_grid_ranges(series, width).selectExpr(
        *grid_keys,
        "array(lead_no) AS leads",
        "if(next_time IS NULL, time_s, array_append(time_s, next_time)) AS time_s",
        "if(next_time IS NULL, voltage, array_append(voltage, next_voltage)) AS voltage",
    )
    repartitioned = chunks.repartition(
        get_fan_out_task_count(series), "record_id", "grid_from"
    ).sortWithinPartitions(*grid_keys, "leads")
    output_schema = "n_leads int, start bigint, lead_no array<int>, grid_idx array<bigint>, voltage array<double>"
    with_lengths = repartitioned.withColumn("lengths", array(size("time_s")))
    tiles = map_rows_interleaved(
        with_lengths, _interpolate_grid_tiles, output_schema, grid_keys, grouped=True
    )
    return explode_samples(tiles, grid_keys).selectExpr(
        *SERIES_KEYS, "grid_idx", _GRID_TIME_EXPR, "voltage"
    )


def assign_grid_ranges(
    series: DataFrame, width: int | Column = BEAT_WIDTH
) -> DataFrame:
    """Assign each chunk its grid index range ``[grid_from, grid_to)``, dropping series that have no grid."""
    return with_grid(series.filter("n_samples > 1 AND n_beats > 0"), width).selectExpr(
        "*",
        f"{_first_grid_index_sql('t_first')} AS grid_from",
        f"if(next_time IS NULL, n_points, {_first_grid_index_sql('next_time')}) AS grid_to",
    )


def split_grid_ranges(series: DataFrame, width: int) -> DataFrame:
    """Split the ranges from :func:`assign_grid_ranges` into one row per overlapping ``part`` of ``part_rows`` points.

    This bounds the work per part, both when one long gap covers nearly the whole grid and when a long series has
    only a short grid.
    """
    part_rows = get_tuning_config(series).part_rows
    chunks = _prune_samples(
        assign_grid_ranges(series, width).filter("grid_from < grid_to")
    )
    parts = chunks.selectExpr(
        "*",
        f"explode(sequence(grid_from div {part_rows}, (grid_to - 1) div {part_rows})) AS part",
    )
    return parts.withColumns(
        {
            "grid_from": expr(f"greatest(grid_from, part * {part_rows})"),
            "grid_to": expr(f"least(grid_to, (part + 1) * {part_rows})"),
        }
    )


def interpolate_grid_points(
    grid_from,
    grid_to,
    t_start,
    step,
    time_s,
    voltage,
    next_time,
    next_voltage,
    *,
    batch=1 << 16,
):
    """Interpolate a chunk at its grid points, yielding batches of ``(first grid_idx, times, voltages)``."""
    samples = append_next_sample(time_s, voltage, next_time, next_voltage)
    for first_idx in range(grid_from, grid_to, batch):
        times = t_start + np.arange(first_idx, min(first_idx + batch, grid_to)) * step
        yield first_idx, times, np.interp(times, *samples)


def resample_to_rate(
    series: DataFrame, rate_hz: float = COMMON_RATE_HZ, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Resample packed series at the times ``tick / rate_hz``, leaving gaps longer than ``max_gap_s`` unfilled.

    Returns one row per chunk with ``tick`` and ``voltage`` arrays, which :func:`explode_ticks` unpacks. The full
    64-bit tick range is supported; :func:`find_tick_overflow_rows` reports the samples that fall outside it.
    """
    kernel = partial(_interpolate_ticks, rate=rate_hz, max_gap=max_gap_s)
    return map_rows(series, kernel, "tick array<bigint>, voltage array<double>")


def find_tick_overflow_rows(
    signals: DataFrame, rate_hz: float = COMMON_RATE_HZ
) -> DataFrame:
    """Return the rows whose timestamp is finite but outside the representable tick range."""
    return signals.filter(
        is_finite("time_s")
        & ~col("time_s").between(_TICK_LIMITS.min / rate_hz, _TICK_LIMITS.max / rate_hz)
    )


def explode_ticks(packed: DataFrame, rate_hz: float = COMMON_RATE_HZ) -> DataFrame:
    """Explode resampled chunks into one row per series and tick."""
    return explode_samples(packed, SERIES_KEYS).select(
        *SERIES_KEYS, "tick", (col("tick") / rate_hz).alias("time_s"), "voltage"
    )


def _first_grid_index_sql(time_expr: str) -> str:
    """Build SQL for the first grid index at or after ``time_expr``, correcting off-by-one rounding in either direction."""
    estimate = f"ceil(try_divide({time_expr} - t_start, step))"
    too_high = f"t_start + ({estimate} - 1) * step >= {time_expr}"
    too_low = f"t_start + {estimate} * step < {time_expr}"
    return f"least(greatest({estimate} - bigint({too_high}) + bigint({too_low}), 0), n_points)"


def _prune_samples(chunks: DataFrame) -> DataFrame:
    """Prune chunks with far more samples than grid points to their endpoints and the samples adjacent to a point."""
    prev_grid_idx, next_grid_idx = (
        _first_grid_index_sql(f"get(time_s, i + {offset})") for offset in (-1, 1)
    )
    needed_indices = f"filter(sequence(0, int(size) - 1), i -> i IN (0, size - 1) OR {prev_grid_idx} < {next_grid_idx})"
    with_indices = chunks.selectExpr(
        "*",
        f"if(size > {_PRUNING_RATIO} * (grid_to - grid_from), {needed_indices}, NULL) AS needed",
    )
    pruned_columns = {
        name: expr(f"coalesce(transform(needed, i -> {name}[i]), {name})")
        for name in ("time_s", "voltage")
    }
    return with_indices.withColumns(pruned_columns).drop("needed", "size", "sample_idx")


def _explode_grid_indices(df: DataFrame, count: str) -> DataFrame:
    """Explode each row into ``grid_idx`` 0 to ``count`` - 1, in two stages to distribute large counts across tasks."""
    ranges = _explode_index_ranges(df, count).repartition(
        get_fan_out_task_count(df), *df.columns, "_first"
    )
    return ranges.selectExpr(
        *df.columns, "explode(sequence(_first, _last)) AS grid_idx"
    )


def _explode_index_ranges(df: DataFrame, count: str) -> DataFrame:
    """Explode each row into bounded index ranges ``[_first, _last]`` that together cover ``[0, count)``."""
    range_start_expr = (
        f"explode(sequence(0L, {count} - 1, {_EXPANSION_ROWS})) AS _first"
    )
    range_starts = df.filter(f"{count} > 0").selectExpr("*", range_start_expr)
    return range_starts.selectExpr(
        "*", f"least({count}, _first + {_EXPANSION_ROWS}) - 1 AS _last"
    )


def _interpolate_grid_tiles(
    grid_from, grid_to, t_start, step, leads, lengths, time_s, voltage
):
    split_indices = lengths.cumsum()[:-1]
    # Copy once up front; otherwise NumPy would copy the read-only arrays for every tile.
    samples_by_lead = list(
        zip(
            np.split(time_s.copy(), split_indices),
            np.split(voltage.copy(), split_indices),
        )
    )
    for tile_start in range(
        grid_from - grid_from % _TILE_POINTS, grid_to, _TILE_POINTS
    ):
        first_idx = max(tile_start, grid_from)
        times = (
            t_start
            + np.arange(first_idx, min(tile_start + _TILE_POINTS, grid_to)) * step
        )
        voltages = np.array([np.interp(times, *samples) for samples in samples_by_lead])
        lead_idx, point_idx = _interleaved_indices(*voltages.shape)
        yield len(leads), first_idx, leads[lead_idx], first_idx + point_idx, voltages[
            lead_idx, point_idx
        ]


@cache
def _interleaved_indices(n_leads: int, n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lead index and point index of each row in a tile."""
    group_ids = np.arange(n_leads * n_points) % n_points // _INTERLEAVE_POINTS
    return np.divmod(group_ids.argsort(kind="stable"), n_points)


def _candidate_ticks(start_time: float, end_time: float, rate: float) -> np.ndarray:
    if abs(start_time * rate) > 2 * _TICK_LIMITS.max:
        return np.empty(0, np.int64)
    # At large magnitudes, many ticks round to the same floating-point time.
    margin = int(4 * math.ulp(start_time * rate))
    first = max(math.floor(start_time * rate) - margin, _TICK_LIMITS.min)
    last = min(math.ceil(end_time * rate) + margin, _TICK_LIMITS.max)
    return (
        first + np.arange(last - first + 1) if first <= last else np.empty(0, np.int64)
    )


def _interpolate_ticks(time_s, voltage, next_time, next_voltage, *, rate, max_gap):
    times, voltages = append_next_sample(time_s, voltage, next_time, next_voltage)
    gaps = np.flatnonzero(np.diff(times) > max_gap)
    segment_starts = times[np.append(0, gaps + 1)]
    segment_ends = times[np.append(gaps, -1)]
    # Generate a superset of ticks for each contiguous segment, then keep those whose computed time falls inside it.
    candidates = [
        _candidate_ticks(start, end, rate)
        for start, end in zip(segment_starts.tolist(), segment_ends.tolist())
    ]
    ticks = np.concatenate(candidates)
    segment_idx = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    tick_times = ticks / rate
    in_range = (
        (segment_starts[segment_idx] <= tick_times)
        & (tick_times <= segment_ends[segment_idx])
        & (tick_times < (np.inf if next_time is None else next_time))
    )
    yield ticks[in_range], np.interp(tick_times[in_range], times, voltages)
