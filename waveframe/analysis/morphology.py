"""Beat morphology: per-beat features, templates and template matching."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from waveframe.analysis.quality import MIN_SPREAD_MV
from waveframe.functions.arrow import map_groups, map_matrices, map_rows
from waveframe.functions.columns import explode_lead_numbers
from waveframe.model import (
    BEAT_KEYS,
    BEAT_WIDTH,
    LEAD_COLUMNS,
    RECORD_KEYS,
    SERIES_KEYS,
)
from waveframe.operators.annotations import drop_first_annotation, filter_beats
from waveframe.operators.beats import (
    beat_shapes,
    resample_shape,
    extract_filtered_heartbeats,
    segment_beats,
    split_beats,
    materialize_beat_shapes,
    whole_beats,
)
from waveframe.operators.joins import lookup_join, salted_join
from waveframe.operators.ordering import with_lookback_columns
from waveframe.operators.quantiles import pointwise_percentiles
from waveframe.operators.records import with_lead_names, prefilter_records
from waveframe.operators.series import append_next_sample
from waveframe.operators.vectors import beat_moments, shape_moments, with_template
from waveframe.operators.wavelet import filtered_runs
from waveframe.sources.scratch import materialize, materialize_in_small_batches
from waveframe.tuning import get_tuning_config

# Number of preceding beats in the rolling average used for ``rr_ratio``.
RECENT_BEATS = 10

# Sakoe-Chiba band radius: the maximum distance of a warping path from the diagonal, in points.
DTW_BAND = 16

ENVELOPE_PERCENTILES = (5, 50, 95)

# Template matching runs in a single task for series whose annotations span at most this many sample blocks.
_LOCAL_BLOCKS = 16


def beat_features(signals: DataFrame, annotations: DataFrame) -> DataFrame:
    """Compute the min, max and RMS voltage, maximum slope and RR ratio of each baseline-corrected beat."""
    beats = extract_filtered_heartbeats(signals, annotations, keep=["beat_type", "rr"])
    partial_stats = map_rows(
        beats,
        _compute_beat_features,
        "lowest double, highest double, squares double, steepest double",
    )
    features = partial_stats.groupBy(*BEAT_KEYS, "beat_type", "rr", "n_samples").agg(
        F.min("lowest").alias("min_voltage"),
        F.max("highest").alias("max_voltage"),
        expr("sqrt(sum(squares) / n_samples) AS voltage_rms"),
        F.max("steepest").alias("max_slope"),
    )

    def build_rr_ratio(window: WindowSpec) -> dict[str, Column]:
        return {
            "rr_ratio": col("rr")
            / avg("rr").over(window.rowsBetween(-RECENT_BEATS, -1))
        }

    return with_lookback_columns(
        features, SERIES_KEYS, "beat_idx", RECENT_BEATS, build_rr_ratio
    ).drop("rr")


def beat_templates(
    signals: DataFrame, annotations: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Compute the pointwise mean and population standard deviation of the normalized beats per series and beat type."""
    keys = [*SERIES_KEYS, "beat_type"]
    moments = beat_moments(
        extract_filtered_heartbeats(signals, annotations), keys, width
    )
    points = moments.selectExpr(
        *keys, "count", "squares", "posexplode(mean) AS (point_idx, mean_voltage)"
    )
    return points.selectExpr(
        *keys,
        "point_idx",
        "count AS n_beats",
        "mean_voltage",
        "sqrt(squares[point_idx] / count) AS sd_voltage",
    )


def beat_template_match(
    signals: DataFrame, annotations: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Compute each normalized beat's RMS distance and correlation to the mean beat of its series' most frequent type."""
    # A beat has at most ``rr`` samples, so the annotations alone identify records that may be too large for one task.
    block_size = get_tuning_config(signals).block_samples
    is_large = expr(
        f"sum(double(rr)) > {_LOCAL_BLOCKS * block_size} OR max(rr) > {block_size} AS is_large"
    )
    large_records = (
        annotations.filter("rr > 0")
        .groupBy(RECORD_KEYS)
        .agg(is_large)
        .filter("is_large")
        .select(RECORD_KEYS)
    )
    if large_records.isEmpty():
        return _match_templates_local(
            extract_filtered_heartbeats(signals, annotations), width
        )
    large_records = materialize(large_records, "large-records")
    small_anns, large_anns = (
        lookup_join(annotations, large_records, RECORD_KEYS, "ann_idx", how)
        for how in ("anti", "semi")
    )
    # Only these beats are read more than once. Materialize them at their original length, a tenth of the normalized one.
    large_beats = materialize(
        extract_filtered_heartbeats(
            prefilter_records(signals, large_records), large_anns
        ).drop("sample_idx"),
        "beats",
    )
    small_signals = prefilter_records(
        signals,
        annotations.select(RECORD_KEYS)
        .distinct()
        .join(large_records, RECORD_KEYS, "anti"),
    )
    local_matches = _match_templates_local(
        extract_filtered_heartbeats(small_signals, small_anns), width
    )
    return local_matches.unionByName(_match_templates_distributed(large_beats, width))


def warp_beats_to_template(
    signals: DataFrame, annotations: DataFrame, band: int = DTW_BAND
) -> DataFrame:
    """Compute the dynamic time warping (DTW) and Euclidean distances from each beat shape to its series' mean shape."""
    shapes = materialize_beat_shapes(signals, annotations)
    shapes_with_template = with_template(shapes, shape_moments(shapes, SERIES_KEYS))
    output_schema = "warped_distance double, plain_distance double"
    return map_matrices(
        shapes_with_template,
        partial(_compute_dtw_distances, band=band),
        output_schema,
        [*BEAT_KEYS, "beat_type"],
    )


def approx_beat_envelopes(
    signals: DataFrame,
    annotations: DataFrame,
    lead_map: DataFrame,
    beat_classes: DataFrame,
    percents: Sequence[int] = ENVELOPE_PERCENTILES,
    width: int = BEAT_WIDTH,
) -> DataFrame:
    """Compute approximate pointwise percentiles of the normalized beats per lead name and beat class."""
    keys = ["lead_name", "beat_class"]
    lead_names = with_lead_names(
        annotations.select(RECORD_KEYS).distinct().select("*", explode_lead_numbers()),
        lead_map,
    )
    beat_anns = filter_beats(drop_first_annotation(annotations)).join(
        beat_classes, "beat_type"
    )
    beats = segment_beats(
        signals,
        partial(filtered_runs, selection=lead_names),
        beat_anns,
        ["beat_class"],
        source=annotations,
    )
    max_rows = annotations.count() * len(LEAD_COLUMNS)
    counts = (
        beat_anns.groupBy("record_id", "beat_class")
        .count()
        .join(lead_names, RECORD_KEYS)
    )
    group_sizes = materialize(
        counts.groupBy(keys).agg(F.sum("count").alias("max_rows")), "group-sizes"
    )
    envelopes = pointwise_percentiles(
        beats,
        keys,
        BEAT_KEYS,
        partial(beat_shapes, width=width),
        percents,
        max_rows,
        group_sizes,
    )
    envelopes = materialize_in_small_batches(envelopes, "envelopes")
    return envelopes.withColumnsRenamed({"count": "n_beats", "value": "voltage"})


def _match_templates_local(beats: DataFrame, width: int) -> DataFrame:
    array_exprs = (
        "array(beat_idx) AS numbers",
        "array(beat_type) AS symbols",
        "array(size(time_s)) AS lengths",
    )
    beat_arrays = whole_beats(beats, width).selectExpr(
        *SERIES_KEYS, "beat_idx", "time_s", "voltage", *array_exprs
    )
    output_schema = "beat_idx bigint, beat_type string, template_type string, rms_distance double, correlation double"
    return map_groups(
        beat_arrays,
        SERIES_KEYS,
        ["beat_idx"],
        partial(_match_series, width=width),
        output_schema,
    )


def _match_templates_distributed(beats: DataFrame, width: int) -> DataFrame:
    most_frequent_type = expr(
        "min_by(beat_type, struct(-count, beat_type)) AS template_type"
    )
    template_types = (
        beats.filter("start = 0")
        .groupBy(*SERIES_KEYS, "beat_type")
        .count()
        .groupBy(SERIES_KEYS)
        .agg(most_frequent_type)
    )
    template_beats = salted_join(beats, template_types, SERIES_KEYS, "beat_idx").filter(
        "beat_type = template_type"
    )
    templates = shape_moments(
        beat_shapes(template_beats, width), [*SERIES_KEYS, "template_type"]
    )
    beats_with_template = with_template(
        whole_beats(beats, width), templates, keep=["template_type"]
    )
    return map_rows(
        beats_with_template,
        _compare_to_template,
        "rms_distance double, correlation double",
    ).select(*BEAT_KEYS, "beat_type", "template_type", "rms_distance", "correlation")


def _match_series(numbers, symbols, lengths, time_s, voltage, *, width):
    beats = split_beats(lengths, time_s, voltage)
    beat_types, counts = np.unique(symbols, return_counts=True)
    template_type = beat_types[counts.argmax()]
    template = (
        sum(
            resample_shape(*beats[i], width)
            for i in np.flatnonzero(symbols == template_type)
        )
        / counts.max()
    )
    for beat_idx, beat_type, beat in zip(numbers, symbols, beats):
        yield beat_idx, beat_type, template_type, *next(
            _compare_to_template(*beat, template)
        )


def _compute_beat_features(time_s, voltage, next_time, next_voltage):
    times, voltages = append_next_sample(time_s, voltage, next_time, next_voltage)
    slopes = (voltages[1:] - voltages[:-1]) / (times[1:] - times[:-1])
    yield voltage.min(), voltage.max(), voltage @ voltage, np.abs(slopes).max(
        initial=0.0
    )


def _compare_to_template(time_s, voltage, template):
    width = len(template)
    shape = resample_shape(time_s, voltage, width)
    beat_centred = shape - shape.mean()
    template_centred = template - template.mean()
    residual = shape - template
    beat_std, template_std, distance = (
        math.sqrt(values @ values / width)
        for values in (beat_centred, template_centred, residual)
    )
    has_variance = min(beat_std, template_std) >= MIN_SPREAD_MV
    yield distance, (
        beat_centred @ template_centred / (width * beat_std * template_std)
        if has_variance
        else None
    )


def _compute_dtw_distances(shape, template, *, band):
    """Return DTW and Euclidean distances, filling the banded cost matrix row by row, vectorized across the batch."""
    beats = shape.T.copy()
    templates = template.T.copy()
    width = len(beats)
    # row[j + 1] holds the minimum cost of a path ending at template point j.
    row = np.full((width + 1, len(shape)), np.inf)
    row[0] = 0.0
    diagonal_cost = np.zeros(len(shape))
    for i in range(width):
        start = max(i - band, 0)
        end = min(i + band + 1, width)
        costs = np.square(beats[i] - templates[start:end])
        diagonal_cost += costs[i - start]
        prev_row_min = np.minimum(row[start:end], row[start + 1 : end + 1])
        row[start] = np.inf
        for j in range(start, end):
            row[j + 1] = costs[j - start] + np.minimum(prev_row_min[j - start], row[j])
    return np.sqrt(row[width]), np.sqrt(diagonal_cost)
