"""Measure the reconstruction error and beat misalignment introduced by uniform resampling."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, last, lit, sqrt

from waveframe.functions.arrow import map_rows
from waveframe.model import BEAT_KEYS, BEAT_WIDTH, SERIES_KEYS
from waveframe.operators.annotations import (
    count_beats,
    drop_first_annotation,
    retime_beats,
)
from waveframe.operators.positions import build_sample_runs, lookup_annotation_times
from waveframe.operators.resample import assign_grid_ranges
from waveframe.operators.series import pack_series, append_next_sample
from waveframe.sources.scratch import materialize_in_small_batches

CANDIDATE_WIDTHS = (64, 256, BEAT_WIDTH)


def locate_beats_on_grid(
    signals: DataFrame, annotations: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Return each annotation's actual ``grid_position`` in the resampled series and the offset of its nominal start."""
    beats = retime_beats(drop_first_annotation(annotations), width)
    series = pack_series(signals, count_beats(annotations)).filter("n_samples > 1")
    position_expr = f"{width} * n_beats * (time_s - t_start) / (t_end - t_start)"
    return lookup_annotation_times(
        build_sample_runs(series, keep=["n_beats", "t_start", "t_end"]), beats
    ).selectExpr(
        *BEAT_KEYS,
        "time_s AS peak_time_s",
        f"{position_expr} AS grid_position",
        "start_time",
        f"start_time - {position_expr} AS misalignment",
    )


def resampling_error(
    signals: DataFrame, annotations: DataFrame, widths: Sequence[int] = CANDIDATE_WIDTHS
) -> DataFrame:
    """Compute the error, per series and width, of interpolating the resampled series back to the original timestamps.

    Only the two grid points around each sample are computed, never the full grid. Grid points just outside a chunk
    come from the other chunks, via a window function over one small row per chunk.
    """
    series = pack_series(signals, count_beats(annotations)).withColumn(
        "width", explode(lit(list(widths)))
    )
    chunks = assign_grid_ranges(series, col("width"))
    grid_keys = [*SERIES_KEYS, "width"]
    chunk_keys = [*SERIES_KEYS, "width", "start"]
    endpoints = map_rows(
        chunks,
        _interpolate_endpoints,
        "first_value double, last_value double",
        chunk_keys,
    )
    preceding_window, following_window = (
        Window.partitionBy(grid_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("start"), desc("start"))
    )
    boundaries = endpoints.select(
        *chunk_keys,
        last("last_value", ignorenulls=True).over(preceding_window).alias("before"),
        last("first_value", ignorenulls=True).over(following_window).alias("after"),
    )
    errors = map_rows(
        chunks.join(boundaries.hint("shuffle_hash"), chunk_keys),
        _compute_resampling_errors,
        "squares double, worst double",
    )
    totals = errors.groupBy(grid_keys).agg(
        F.sum("size").alias("n_samples"),
        sqrt(F.sum("squares") / F.sum("size")).alias("rmse"),
        F.max("worst").alias("max_error"),
    )
    return materialize_in_small_batches(totals, "errors")


def _interpolate_endpoints(
    grid_from, grid_to, t_start, step, time_s, voltage, next_time, next_voltage
):
    if grid_from == grid_to:
        yield None, None
        return
    times = t_start + np.array([grid_from, grid_to - 1]) * step
    yield tuple(
        np.interp(times, *append_next_sample(time_s, voltage, next_time, next_voltage))
    )


def _compute_resampling_errors(
    grid_from,
    grid_to,
    n_points,
    before,
    after,
    t_start,
    step,
    time_s,
    voltage,
    next_time,
    next_voltage,
):
    lower_idx = np.floor((time_s - t_start) / step)
    grid_idx = np.unique(
        np.clip(
            np.append(lower_idx, lower_idx + 1),
            max(grid_from - 1, 0),
            min(grid_to, n_points - 1),
        )
    )
    times = t_start + grid_idx * step
    values = np.interp(
        times, *append_next_sample(time_s, voltage, next_time, next_voltage)
    )
    values[grid_idx < grid_from] = before
    values[grid_idx >= grid_to] = after
    error = np.interp(time_s, times, values) - voltage
    yield error @ error, np.abs(error).max()
