"""Element-wise statistics over groups of equal-length ``shape`` arrays, pre-aggregated before the shuffle."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from waveframe.functions.arrow import (
    aggregate_matrices,
    collect_bounded_lists,
    map_matrices,
    map_rows,
    merge_matrices,
)
from waveframe.model import SERIES_KEYS
from waveframe.operators.beats import resample_shape, split_beats, whole_beats
from waveframe.operators.joins import salted_join

_MOMENTS_SCHEMA = "count bigint, mean array<double>, squares array<double>"

# Maximum number of beats a task resamples per batch.
_BEATS_PER_BATCH = 256


def shape_moments(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``count``, ``mean`` shape and element-wise sum of squared deviations (``squares``)."""
    return aggregate_matrices(
        shapes, keys, _compute_moments, _merge_moments, _MOMENTS_SCHEMA
    )


def beat_moments(segments: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Compute :func:`shape_moments` for segmented beats resampled to ``width`` points.

    For small batches the moments are far larger than the raw beats, so each task shuffles whichever is smaller.
    """
    beats = whole_beats(segments, width).selectExpr(
        *keys, "size(time_s) AS lengths", "time_s", "voltage"
    )
    partial_schema = f"{_MOMENTS_SCHEMA}, lengths array<int>, time_s array<double>, voltage array<double>"
    partial_aggs = map_rows(
        collect_bounded_lists(beats, keys, _BEATS_PER_BATCH),
        partial(_preaggregate_beats, width=width),
        partial_schema,
    )
    ordered = partial_aggs.repartition(*keys).sortWithinPartitions(*keys)
    moments = map_rows(ordered, partial(_ensure_moments, width=width), _MOMENTS_SCHEMA)
    return merge_matrices(moments, keys, _merge_moments, _MOMENTS_SCHEMA)


def shape_scatter(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`shape_moments`, but return the full, flattened ``scatter`` matrix of the deviations."""
    output_schema = "count bigint, mean array<double>, scatter array<double>"
    return aggregate_matrices(
        shapes, keys, _compute_scatter, _merge_scatter, output_schema
    )


def with_template(
    shapes: DataFrame, means: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each series' ``mean`` to its beats as ``template``, along with the ``keep`` columns of ``means``."""
    return salted_join(
        shapes,
        means.selectExpr(*SERIES_KEYS, *keep, "mean AS template"),
        SERIES_KEYS,
        "beat_idx",
    )


def with_distance(df: DataFrame) -> DataFrame:
    """Replace the array columns with the Euclidean ``distance`` between ``shape`` and ``template``."""
    return map_matrices(df, _euclidean_distance, "distance double")


def _euclidean_distance(shape, template):
    return (np.linalg.norm(shape - template, axis=1),)


def _compute_moments(shape):
    mean = shape.mean(axis=0)
    yield len(shape), mean, np.square(shape - mean).sum(axis=0)


def _compute_beat_moments(lengths, time_s, voltage, width):
    return next(
        _compute_moments(
            np.array(
                [
                    resample_shape(*beat, width)
                    for beat in split_beats(lengths, time_s, voltage)
                ]
            )
        )
    )


def _preaggregate_beats(lengths, time_s, voltage, *, width):
    if len(time_s) > width:
        yield *_compute_beat_moments(lengths, time_s, voltage, width), lengths[
            :0
        ], time_s[:0], voltage[:0]
    else:
        yield 0, voltage[:0], voltage[:0], lengths, time_s, voltage


def _ensure_moments(count, mean, squares, lengths, time_s, voltage, *, width):
    yield (
        (count, mean, squares)
        if count
        else _compute_beat_moments(lengths, time_s, voltage, width)
    )


def _merge_moments(count, mean, squares):
    pooled_mean = np.average(mean, axis=0, weights=count)
    yield count.sum(), pooled_mean, squares.sum(axis=0) + count @ np.square(
        mean - pooled_mean
    )


def _compute_scatter(shape):
    mean = shape.mean(axis=0)
    centred = shape - mean
    yield len(shape), mean, (centred.T @ centred).ravel()


def _merge_scatter(count, mean, scatter):
    pooled_mean = np.average(mean, axis=0, weights=count)
    offsets = mean - pooled_mean
    yield count.sum(), pooled_mean, scatter.sum(axis=0) + (
        (offsets.T * count) @ offsets
    ).ravel()
