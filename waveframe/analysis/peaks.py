"""Detect R peaks in the baseline-corrected signal and evaluate them against the annotations."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, explode, expr, sequence

from waveframe.functions.arrow import map_rows, run_bounds
from waveframe.model import SERIES_KEYS
from waveframe.operators.annotations import deduplicate_annotations, filter_beats
from waveframe.operators.ordering import with_lag
from waveframe.operators.positions import build_sample_runs, lookup_annotation_times
from waveframe.operators.series import build_clean_chunks, explode_samples
from waveframe.operators.wavelet import remove_baseline
from waveframe.sources.scratch import materialize_in_small_batches

MIN_PEAK_MV = 0.4

# Peaks are always more than REFRACTORY_S apart. A peak matches an annotated beat within half that interval.
REFRACTORY_S = 0.3125
MATCH_TOLERANCE_S = REFRACTORY_S / 2

_CANDIDATE_SCHEMA = (
    "series_idx array<bigint>, sample_idx array<bigint>, time_s array<double>, voltage array<double>, "
    "unbeaten array<boolean>, at_edge array<boolean>"
)


def find_peaks(
    series: DataFrame, min_size: float = MIN_PEAK_MV, radius_s: float = REFRACTORY_S
) -> DataFrame:
    """Return the samples whose absolute voltage is at least ``min_size`` and is the maximum within ``radius_s``.

    Ties go to the earlier sample. Local maxima are found within each chunk first, so they only need to be compared
    with the above-threshold samples near the boundaries of other chunks.
    """
    kernel = partial(_find_peak_candidates, min_size=min_size, radius=radius_s)
    candidates = explode_samples(
        map_rows(series, kernel, _CANDIDATE_SCHEMA, SERIES_KEYS), SERIES_KEYS
    )
    candidates = materialize_in_small_batches(candidates, "contenders")
    local_maxima = candidates.filter("unbeaten").withColumn(
        "cell", _time_bucket("time_s", radius_s)
    )
    boundary_samples = candidates.filter("at_edge").withColumn(
        "cell", _explode_nearby_buckets(radius_s)
    )
    is_suppressed = expr(
        f"""own.record_id = rival.record_id AND own.lead_no = rival.lead_no AND own.cell = rival.cell
        AND rival.time_s BETWEEN own.time_s - {radius_s}D AND own.time_s + {radius_s}D
        AND (abs(rival.voltage), -rival.time_s) > (abs(own.voltage), -own.time_s)"""
    )
    peaks = local_maxima.alias("own").join(
        boundary_samples.alias("rival"), is_suppressed, "left_anti"
    )
    return peaks.select(*SERIES_KEYS, "series_idx", "sample_idx", "time_s", "voltage")


def detect_r_peaks(signals: DataFrame) -> DataFrame:
    """Return the peaks of each baseline-corrected series, with ``rr`` as the distance to the next peak in samples."""
    peaks = find_peaks(remove_baseline(signals)).withColumn(
        "from_end", -col("series_idx")
    )
    with_next = with_lag(peaks, SERIES_KEYS, "from_end", "sample_idx", "next_idx")
    return with_next.selectExpr(
        *SERIES_KEYS, "sample_idx", "time_s", "voltage", "next_idx - sample_idx AS rr"
    )


def score_peak_detection(
    signals: DataFrame, annotations: DataFrame, tolerance_s: float = MATCH_TOLERANCE_S
) -> DataFrame:
    """Compute the sensitivity and positive predictivity of the detected peaks against the annotated beats, per series."""
    beat_anns = filter_beats(deduplicate_annotations(annotations)).select(
        "record_id", "ann_idx", "r_idx"
    )
    beats = lookup_annotation_times(
        build_sample_runs(build_clean_chunks(signals)), beat_anns
    ).withColumn("cell", _time_bucket("time_s", tolerance_s))
    peaks = find_peaks(remove_baseline(signals)).withColumn(
        "cell", _explode_nearby_buckets(tolerance_s)
    )
    pairs = beats.join(
        peaks.withColumnRenamed("time_s", "peak_time"), [*SERIES_KEYS, "cell"], "full"
    )
    is_match = f"abs(time_s - peak_time) <= {tolerance_s}D"
    counts = pairs.groupBy(SERIES_KEYS).agg(
        count_distinct("ann_idx").alias("n_beats"),
        count_distinct("sample_idx").alias("n_peaks"),
        expr(f"count(DISTINCT if({is_match}, ann_idx, NULL)) AS n_found"),
        expr(f"count(DISTINCT if({is_match}, sample_idx, NULL)) AS n_confirmed"),
    )
    return materialize_in_small_batches(counts, "scores").selectExpr(
        "*",
        "try_divide(n_found, n_beats) AS sensitivity",
        "try_divide(n_confirmed, n_peaks) AS positive_predictivity",
    )


def _time_bucket(time_expr: str, radius_s: float) -> Column:
    return expr(f"floor(({time_expr}) / {2 * radius_s}D)")


def _explode_nearby_buckets(radius_s: float) -> Column:
    """Explode into the one to three time buckets within ``radius_s`` of ``time_s``, allowing for rounding error."""
    padded_radius = 1.001 * radius_s
    return explode(
        sequence(
            _time_bucket(f"time_s - {padded_radius}D", radius_s),
            _time_bucket(f"time_s + {padded_radius}D", radius_s),
        )
    )


def _find_peak_candidates(
    start, sample_idx, time_s, voltage, next_time, *, min_size, radius
):
    candidate_idx = np.flatnonzero(np.abs(voltage) >= min_size)
    if not len(candidate_idx):
        return
    is_local_max = _local_maximum_mask(
        time_s[candidate_idx], np.abs(voltage[candidate_idx]), radius
    )
    near_previous = (start > 0) & (time_s[candidate_idx] - time_s[0] <= 2 * radius)
    near_next = (next_time is not None) & (
        time_s[-1] - time_s[candidate_idx] <= 2 * radius
    )
    at_edge = near_previous | near_next
    keep_mask = is_local_max | at_edge
    indices = candidate_idx[keep_mask]
    yield start + indices, sample_idx[indices], time_s[indices], voltage[
        indices
    ], is_local_max[keep_mask], at_edge[keep_mask]


def _local_maximum_mask(
    times: np.ndarray, amplitudes: np.ndarray, radius: float
) -> np.ndarray:
    sort_order = np.argsort(-amplitudes, kind="stable")
    rank = np.argsort(sort_order)
    # Only the largest sample in each half-radius bucket can be a local maximum, so only those need a full window check.
    bucket_max_idx = sort_order[
        np.minimum.reduceat(rank, run_bounds(np.floor(times / (radius / 2)))[:-1])
    ]
    starts = times.searchsorted(times[bucket_max_idx] - radius)
    ends = times.searchsorted(times[bucket_max_idx] + radius, "right")
    window_min_rank = np.minimum.reduceat(
        np.append(rank, len(rank)), np.column_stack((starts, ends)).ravel()
    )[::2]
    is_local_max = np.zeros(len(times), bool)
    is_local_max[bucket_max_idx] = rank[bucket_max_idx] == window_min_rank
    return is_local_max
