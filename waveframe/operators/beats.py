"""Segment series into beats and normalize them to a common length.

A beat segment is itself a packed series, keyed by record, lead and ``beat_idx``. A typical beat is a single chunk.
An annotation with an extreme length can span days of samples; it has many chunks and is processed like any long series.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waveframe.functions.arrow import (
    Kernel,
    array_columns,
    map_rows_interleaved,
    map_rows,
    scalar_columns,
)
from waveframe.model import BEAT_KEYS, BEAT_WIDTH, SHAPE_WIDTH
from waveframe.operators.annotations import drop_first_annotation, filter_beats
from waveframe.operators.positions import (
    PAGE_KEYS,
    RANGE_COLUMNS,
    RUN_COLUMNS,
    cut_overlap,
    join_overlapping_ranges,
    page_index,
    build_sample_runs,
    explode_existing_pages,
    explode_pages,
    with_sample_range,
)
from waveframe.operators.records import prefilter_records
from waveframe.operators.series import (
    LAYOUT_COLUMNS,
    build_clean_chunks,
    explode_samples,
    attach_chunk_layout,
    append_next_sample,
)
from waveframe.operators.wavelet import filtered_runs
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_fan_out_task_count, get_tuning_config

# Column metadata on ``start`` that guarantees every beat is a single chunk.
_WHOLE_BEATS_METADATA = {"whole_beats": True}

# Size of a range row, excluding its ``beat_type``.
_RANGE_ROW_BYTES = 80

# Points per chunk when upsampled beats are interleaved.
_INTERLEAVE_POINTS = 128
# Approximate number of upsampled points per task, as a multiple of ``part_rows``.
_PARTS_PER_TASK = 4

_POINT_SCHEMA = "start bigint, time_s array<double>, voltage array<double>"


def segment_beats(
    signals: DataFrame,
    to_runs: Callable[[DataFrame], DataFrame],
    beats: DataFrame,
    keep: Sequence[str] = ("beat_type",),
    source: DataFrame | None = None,
) -> DataFrame:
    """Extract each beat from the runs of both leads at its original length, passing through its ``keep`` columns.

    ``to_runs`` converts ``signals`` to runs; any columns it adds are also passed through. It is applied again to the
    few records with a beat too long for one row. The query plan depends on the number and lengths of the beats;
    pass their original annotations as ``source`` to compute those statistics more cheaply.
    """
    config = get_tuning_config(signals)
    ranges = with_sample_range(beats).select(
        "record_id", "beat_idx", *keep, *RANGE_COLUMNS
    )
    max_rr, n_bytes = _compute_annotation_stats(beats if source is None else source)
    broadcast = n_bytes <= config.broadcast_bytes
    if max_rr <= config.block_samples:
        return _segment_short_beats(to_runs(signals), ranges, broadcast).withMetadata(
            "start", _WHOLE_BEATS_METADATA
        )
    ranges = materialize(ranges, "ranges")
    is_long = expr(f"last_sample - first_sample >= {config.block_samples}")
    long_beat_runs = materialize(
        to_runs(prefilter_records(signals, ranges.filter(is_long))), "runs"
    )
    short_beats = _segment_short_beats(
        to_runs(signals), ranges.filter(~is_long), broadcast
    )
    return short_beats.unionByName(_cut_long(long_beat_runs, ranges.filter(is_long)))


def extract_raw_beats(signals: DataFrame, annotations: DataFrame) -> DataFrame:
    """Extract beats of every annotation type from the unfiltered leads."""
    beats = drop_first_annotation(annotations)
    return segment_beats(
        signals,
        lambda df: build_sample_runs(build_clean_chunks(df)),
        beats,
        source=annotations,
    )


def extract_filtered_heartbeats(
    signals: DataFrame, annotations: DataFrame, keep: Sequence[str] = ("beat_type",)
) -> DataFrame:
    """Extract true heartbeats of two or more samples from baseline-corrected leads, the input to all beat analyses."""
    beats = filter_beats(drop_first_annotation(annotations))
    return segment_beats(
        signals, filtered_runs, beats, keep, source=annotations
    ).filter("n_samples > 1")


def upsample_beats(
    segments: DataFrame, width: int = BEAT_WIDTH, by_time: bool = False
) -> DataFrame:
    """Upsample the times and voltages of beat segments to ``width`` points by inserting midpoints.

    Intervals are bisected left to right in repeated passes until the beat is long enough, which preserves all original
    samples. A single sample is repeated; beats that already have at least ``width`` points are unchanged.

    With ``by_time``, the same points are emitted in short chunks, interleaving beats that overlap in time. Leads, or
    recorders with the same sample rate, share many timestamps, so this order compresses far better in columnar files.
    """
    if not by_time:
        return _map_beats(segments, partial(_upsample_kernel, width=width))
    ordered = segments.sortWithinPartitions("t_first", *BEAT_KEYS)
    kernel = partial(_upsample_interleaved_kernel, width=width)
    return map_rows_interleaved(
        ordered, kernel, f"t_first double, {_POINT_SCHEMA}", _get_beat_columns(segments)
    ).drop("t_first")


def repartition_by_time(
    segments: DataFrame, n_beats: int, width: int = BEAT_WIDTH
) -> DataFrame:
    """Range-partition beat segments by time, sizing partitions for about ``n_beats`` beats of ``width`` points each.

    AQE would size them by the much smaller input, producing files large enough to overflow Parquet's dictionaries.
    """
    n_partitions = max(
        n_beats * width // (_PARTS_PER_TASK * get_tuning_config(segments).part_rows),
        get_fan_out_task_count(segments),
    )
    return segments.repartitionByRange(n_partitions, "t_first", "record_id", "beat_idx")


def resample_beats(segments: DataFrame, width: int = BEAT_WIDTH) -> DataFrame:
    """Resample beats of two or more samples at ``width`` evenly spaced times from their first to their last sample."""
    return _map_beats(
        _filter_resamplable(segments, width), partial(_resample_kernel, width=width)
    )


def beat_shapes(segments: DataFrame, width: int = SHAPE_WIDTH) -> DataFrame:
    """Return one row per beat and lead, with the voltages of :func:`resample_beats` in the ``shape`` array."""
    return map_rows(
        whole_beats(segments, width),
        partial(_shape_kernel, width=width),
        "shape array<double>",
    )


def materialize_beat_shapes(signals: DataFrame, annotations: DataFrame) -> DataFrame:
    """Materialize the shapes of all baseline-corrected heartbeats for reuse by multi-pass algorithms."""
    return materialize(
        beat_shapes(extract_filtered_heartbeats(signals, annotations)), "shapes"
    )


def whole_beats(segments: DataFrame, width: int) -> DataFrame:
    """Return one bounded-size row per beat, with arrays that :func:`resample_shape` converts to ``width`` points.

    Single-chunk beats are unchanged. If any beat spans several chunks, all beats are resampled and then reassembled.
    """
    keys = _get_beat_columns(segments)
    if segments.schema["start"].metadata == _WHOLE_BEATS_METADATA:
        return _filter_resamplable(segments, width).select(*keys, "time_s", "voltage")
    return (
        resample_beats(segments, width)
        .filter("size(voltage) > 0")
        .groupBy(keys)
        .agg(
            expr(f"CAST(sequence(0, {width - 1}) AS array<double>) AS time_s"),
            expr(
                "flatten(sort_array(collect_list(struct(start, voltage))).voltage) AS voltage"
            ),
        )
    )


def resample_shape(time_s: np.ndarray, voltage: np.ndarray, width: int) -> np.ndarray:
    """Interpolate a whole beat's voltages at ``width`` evenly spaced times. For use in kernels."""
    return np.interp(
        _evenly_spaced_times(time_s[0], time_s[-1], width), time_s, voltage
    )


def split_beats(
    lengths: np.ndarray, time_s: np.ndarray, voltage: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the concatenated arrays of whole beats into per-beat times and voltages. For use in kernels."""
    offsets = lengths.cumsum()[:-1]
    return list(zip(np.split(time_s, offsets), np.split(voltage, offsets)))


def explode_points(packed: DataFrame) -> DataFrame:
    """Explode segmented, upsampled or resampled beats into one row per point, indexed by ``point_idx``."""
    extra_columns = [
        name for name in _get_beat_columns(packed) if name not in BEAT_KEYS
    ]
    points = explode_samples(packed, BEAT_KEYS + extra_columns, position="point_idx")
    return points.selectExpr(
        *BEAT_KEYS,
        "int(point_idx) AS point_idx",
        *array_columns(packed),
        *extra_columns,
    )


def _get_beat_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in scalar_columns(df)
        if name not in LAYOUT_COLUMNS + RANGE_COLUMNS
    ]


def _compute_annotation_stats(annotations: DataFrame) -> tuple[int, float]:
    """Return the maximum ``rr`` and an upper bound on the byte size of the short ranges after exploding by page."""
    config = get_tuning_config(annotations)
    n_pages_sql = f"(least(rr, {config.block_samples}) / {config.page_samples} + 2)"
    n_bytes_sql = f"sum({n_pages_sql} * ({_RANGE_ROW_BYTES} + coalesce(octet_length(beat_type), 0)))"
    return (
        annotations.filter("rr > 0")
        .selectExpr("coalesce(max(rr), 0)", f"coalesce({n_bytes_sql}, 0)")
        .first()
    )


def _get_passthrough_columns(runs: DataFrame, ranges: DataFrame) -> list[str]:
    return [
        *_get_beat_columns(ranges),
        *scalar_columns(runs.drop(*PAGE_KEYS, *RUN_COLUMNS)),
    ]


def _map_beats(segments: DataFrame, kernel: Kernel) -> DataFrame:
    return map_rows(segments, kernel, _POINT_SCHEMA, _get_beat_columns(segments))


def _filter_resamplable(segments: DataFrame, width: int) -> DataFrame:
    if width < 2:
        raise ValueError("A resampled beat needs at least two points")
    return segments.filter("n_samples > 1")


def _segment_short_beats(
    runs: DataFrame, ranges: DataFrame, broadcast: bool
) -> DataFrame:
    """Extract single-chunk beats, co-located by page. Samples are shuffled once, before or after the range join."""
    keys = _get_passthrough_columns(runs, ranges)
    first_page, last_page = (page_index(runs, bound) for bound in RANGE_COLUMNS)

    def collect_slices(overlaps: DataFrame, repartition: bool) -> DataFrame:
        slice_sql = f"struct(time_s[0] AS t_run, low, high, {cut_overlap('time_s')}, {cut_overlap('voltage')}) AS piece"
        slices = overlaps.select(
            *keys, first_page.alias("page") if repartition else "page", expr(slice_sql)
        )
        return (
            (slices.repartition(*PAGE_KEYS) if repartition else slices)
            .groupBy(*keys, "page")
            .agg(
                expr("sort_array(collect_list(piece)) AS pieces"),
                expr("sum(piece.high - piece.low + 1) AS size"),
            )
        )

    if broadcast:
        grouped = collect_slices(
            join_overlapping_ranges(runs, explode_pages(ranges), broadcast),
            repartition=True,
        )
    else:
        # Both joins reuse the same shuffle of the runs. Only the few beats that cross a page boundary are reshuffled.
        single_page = collect_slices(
            join_overlapping_ranges(
                runs, explode_pages(ranges.filter(first_page == last_page))
            ),
            repartition=False,
        )
        grouped = single_page.union(
            collect_slices(
                join_overlapping_ranges(
                    runs, explode_pages(ranges.filter(first_page < last_page))
                ),
                repartition=True,
            )
        )
    beats = grouped.selectExpr(
        *keys,
        "size",
        "flatten(transform(pieces, piece -> sequence(piece.low, piece.high))) AS sample_idx",
        "flatten(pieces.time_s) AS time_s",
        "flatten(pieces.voltage) AS voltage",
    )
    return beats.selectExpr(
        "*",
        "0L AS start",
        "time_s[0] AS t_first",
        "double(NULL) AS next_time",
        "double(NULL) AS next_voltage",
        "size AS n_samples",
        "time_s[0] AS t_start",
        "element_at(time_s, -1) AS t_end",
    )


def _cut_long(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    paged_ranges = explode_existing_pages(ranges, runs)
    array_exprs = [
        "sequence(low, high) AS sample_idx",
        cut_overlap("time_s"),
        cut_overlap("voltage"),
    ]
    boundary_exprs = [
        "time_s[0] AS t_first",
        "element_at(time_s, -1) AS t_last",
        "voltage[0] AS v_first",
    ]
    chunks = join_overlapping_ranges(runs, paged_ranges).selectExpr(
        *_get_passthrough_columns(runs, ranges), "high - low + 1 AS size", *array_exprs
    )
    return attach_chunk_layout(
        materialize(chunks.selectExpr("*", *boundary_exprs), "long-beats"), BEAT_KEYS
    )


def _compute_midpoint_positions(length: int, width: int) -> np.ndarray:
    """Return the positions of the upsampled points as fractional indices into the original beat."""
    if length == 1:
        return np.zeros(width)
    full_passes = ((width - 1) // (length - 1)).bit_length() - 1
    last_pass_gaps = width - 1 - ((length - 1) << full_passes)
    points = np.arange(width)
    return np.maximum(points / 2, points - last_pass_gaps) / 2**full_passes


def _upsample_kernel(
    start, n_samples, time_s, voltage, next_time, next_voltage, *, width
):
    if n_samples >= width:
        yield start, time_s, voltage
        return
    positions = _compute_midpoint_positions(n_samples, width) - start
    begin, end = positions.searchsorted((0, len(time_s))).tolist()
    sample_arrays = append_next_sample(time_s, voltage, next_time, next_voltage)
    yield begin, *(
        np.interp(positions[begin:end], np.arange(len(values)), values)
        for values in sample_arrays
    )


def _upsample_interleaved_kernel(
    start, n_samples, time_s, voltage, next_time, next_voltage, *, width
):
    begin, times, voltages = next(
        _upsample_kernel(
            start, n_samples, time_s, voltage, next_time, next_voltage, width=width
        )
    )
    for offset in range(0, len(times), _INTERLEAVE_POINTS):
        chunk_slice = slice(offset, offset + _INTERLEAVE_POINTS)
        yield times.item(offset), begin + offset, times[chunk_slice], voltages[
            chunk_slice
        ]


def _evenly_spaced_times(first: float, last: float, width: int) -> np.ndarray:
    return first + np.arange(width, dtype=float) * (last - first) / (width - 1)


def _resample_kernel(
    t_start, t_end, time_s, voltage, next_time, next_voltage, *, width
):
    times = _evenly_spaced_times(t_start, t_end, width)
    begin, end = times.searchsorted(
        (time_s[0], np.inf if next_time is None else next_time)
    ).tolist()
    chunk_times = times[begin:end]
    yield begin, chunk_times, np.interp(
        chunk_times, *append_next_sample(time_s, voltage, next_time, next_voltage)
    )


def _shape_kernel(time_s, voltage, *, width):
    yield (resample_shape(time_s, voltage, width),)
