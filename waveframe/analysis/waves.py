"""Delineate the P wave, QRS complex and T wave of every heartbeat."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_add

from waveframe.functions.arrow import map_groups, map_rows
from waveframe.model import BEAT_KEYS, RECORD_KEYS
from waveframe.operators.annotations import drop_first_annotation, filter_beats
from waveframe.operators.beats import segment_beats
from waveframe.operators.ordering import with_lag
from waveframe.operators.records import prefilter_records
from waveframe.operators.series import append_next_sample
from waveframe.operators.wavelet import filtered_runs
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

# Search windows in seconds: the QRS peak around the annotation, the QRS onset and end around that peak, the P wave
# before the QRS onset, and the T wave after the QRS end.
QRS_PEAK_S = 0.05
QRS_SEARCH_RADIUS_S = 0.14
P_SEARCH_S = (-0.26, -0.01)
T_SEARCH_S = (0.03, 0.46)

# Minimum amplitudes in millivolts; smaller deflections are not reported as waves.
MIN_WAVE_MV = 0.04
MIN_QRS_MV = 0.15

# The QRS complex extends as long as the slope stays above this fraction of its maximum.
_QRS_SLOPE_RATIO = 0.15

# Beats are resampled at this interval and averaged over 20 ms, which removes 50 Hz powerline noise and most of 60 Hz.
_STEP_S = 0.004
_QRS_SMOOTHING = 5
_WAVE_SMOOTHING = 9

# Maximum distance between a wave and its R peak, in seconds.
_SEARCH_RADIUS_S = 0.7

_WAVE_POINT_COLUMNS = [
    f"{wave}_{point}_s"
    for wave in ("p", "qrs", "t")
    for point in ("onset", "peak", "end")
]
_WAVE_POINT_SCHEMA = ", ".join(f"{name} double" for name in _WAVE_POINT_COLUMNS)
_NO_WAVE = (None, None, None)

# A beat's window covers the last 40% of the preceding RR interval and the first 75% of its own. If the preceding
# interval is missing or invalid, the beat's own interval is used as a fallback.
_SAMPLES_BEFORE_EXPR = (
    "bigint(0.4D * if(r_idx > previous, double(r_idx) - previous, rr)) + 1"
)
_SAMPLES_AFTER_EXPR = "bigint(0.75D * rr)"
_WINDOW_START_EXPR = f"try_subtract(r_idx, {_SAMPLES_BEFORE_EXPR})"


def delineate_waves(signals: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the P, QRS and T onset, peak and end times and the PR, QRS and QT durations for each heartbeat and lead.

    QRS boundaries are detected from the slope; P and T boundaries are the points where the wave leaves the baseline.
    An undetected wave, such as the P wave of most ventricular beats, has null times and a null duration.
    """
    beats = filter_beats(drop_first_annotation(annotations)).filter("r_idx IS NOT NULL")
    beats = materialize(
        with_lag(beats, RECORD_KEYS, "beat_idx", "r_idx", "previous").filter("rr > 0"),
        "beats",
    )
    window_length = expr(f"try_add({_SAMPLES_BEFORE_EXPR}, rr)")
    is_short = try_add(expr(_WINDOW_START_EXPR), window_length).isNotNull() & (
        window_length <= get_tuning_config(signals).block_samples
    )
    delineated = _delineate_short(signals, beats.filter(is_short), window_length)
    long_beats = beats.filter(~is_short)
    if not long_beats.isEmpty():
        delineated = delineated.unionByName(
            _delineate_long(prefilter_records(signals, long_beats), long_beats)
        )
    return delineated.selectExpr(
        "*",
        "1000 * (qrs_onset_s - p_onset_s) AS pr_ms",
        "1000 * (qrs_end_s - qrs_onset_s) AS qrs_ms",
        "1000 * (t_end_s - qrs_onset_s) AS qt_ms",
    )


def _delineate_short(
    signals: DataFrame, beats: DataFrame, window_length: Column
) -> DataFrame:
    """Segment each beat once, including its part of the preceding interval, and delineate it without another shuffle."""
    bounds = {
        "mark_idx": col("r_idx"),
        "last_owned": expr(f"try_add(r_idx, {_SAMPLES_AFTER_EXPR})"),
    }
    beat_windows = beats.withColumns(bounds).withColumns(
        {"r_idx": expr(_WINDOW_START_EXPR), "rr": window_length}
    )
    segments = segment_beats(
        signals, filtered_runs, beat_windows, ["beat_type", *bounds]
    )
    return map_rows(
        segments, _delineate_whole_beat, _WAVE_POINT_SCHEMA, [*BEAT_KEYS, "beat_type"]
    )


def _delineate_long(signals: DataFrame, beats: DataFrame) -> DataFrame:
    """Delineate beats too long for one row by finding the annotation time first, then collecting only nearby samples."""
    segment = partial(
        segment_beats, materialize(filtered_runs(signals), "runs"), lambda runs: runs
    )
    peaks = (
        segment(beats)
        .filter("n_samples > 1 AND start = 0")
        .selectExpr(*BEAT_KEYS, "beat_type", "t_start AS mark_time")
    )
    peaks = materialize(peaks, "peaks")
    beat_windows = beats.withColumns(
        {
            "r_idx": expr(_WINDOW_START_EXPR),
            "rr": expr(f"try_add({_SAMPLES_BEFORE_EXPR}, {_SAMPLES_AFTER_EXPR})"),
        }
    )
    chunks = segment(beat_windows, keep=()).join(peaks.hint("shuffle_hash"), BEAT_KEYS)
    resampled = map_rows(
        chunks,
        _resample_near_annotation,
        "steps array<bigint>, voltage array<double>",
        [*BEAT_KEYS, "mark_time", "start"],
    )
    return peaks.drop("mark_time").join(
        map_groups(resampled, BEAT_KEYS, ["start"], _delineate, _WAVE_POINT_SCHEMA),
        BEAT_KEYS,
        "left",
    )


def _seconds_to_steps(seconds: float) -> int:
    return round(seconds / _STEP_S)


def _smooth(values: np.ndarray, window_size: int) -> np.ndarray:
    padded = values[
        np.arange(-(window_size // 2), len(values) + window_size // 2).clip(
            0, len(values) - 1
        )
    ]
    return np.convolve(padded, np.full(window_size, 1 / window_size), "valid")


def _subtract_linear_baseline(values: np.ndarray) -> np.ndarray:
    return (
        values
        - values[0]
        - np.arange(len(values)) * ((values[-1] - values[0]) / max(len(values) - 1, 1))
    )


def _find_qrs(signal: np.ndarray, annotation_pos: int) -> tuple:
    begin = max(annotation_pos - _seconds_to_steps(QRS_PEAK_S), 0)
    deflection = np.abs(
        signal[begin : annotation_pos + _seconds_to_steps(QRS_PEAK_S) + 1]
        - signal.mean()
    )
    if len(signal) < _WAVE_SMOOTHING or deflection.max() < MIN_QRS_MV:
        return _NO_WAVE
    peak = begin + deflection.argmax()
    first = max(peak - _seconds_to_steps(QRS_SEARCH_RADIUS_S), 0)
    last = min(peak + _seconds_to_steps(QRS_SEARCH_RADIUS_S), len(signal) - 1)
    slope = _smooth(
        np.abs(signal[first + 1 : last + 1] - signal[first:last]), _QRS_SMOOTHING
    )
    steep_indices = first + np.flatnonzero(slope >= _QRS_SLOPE_RATIO * slope.max())
    # The slope also drops to zero at turning points inside the complex, so only a longer flat interval ends it.
    steep_runs = np.split(
        steep_indices,
        np.flatnonzero(steep_indices[1:] - steep_indices[:-1] > _QRS_SMOOTHING) + 1,
    )
    qrs_run = min(steep_runs, key=lambda run: np.abs(run - peak).min())
    return min(qrs_run[0], peak), peak, max(qrs_run[-1] + 1, peak)


def _find_wave(signal: np.ndarray, anchor: int, search_s: tuple[float, float]) -> tuple:
    begin, end = (max(anchor + _seconds_to_steps(seconds), 0) for seconds in search_s)
    if len(signal[begin:end]) < _WAVE_SMOOTHING:
        return _NO_WAVE
    wave = _subtract_linear_baseline(signal[begin:end])
    peak = np.abs(wave).argmax()
    if abs(wave[peak]) < MIN_WAVE_MV:
        return _NO_WAVE
    upright = wave * np.sign(wave[peak])
    # On each side, the wave boundary is the point farthest below the chord from the window edge to the peak.
    onset = _subtract_linear_baseline(upright[: peak + 1]).argmin()
    end = peak + _subtract_linear_baseline(upright[peak:]).argmin()
    return begin + onset, begin + peak, begin + end


def _resample_near_annotation(mark_time, time_s, voltage, next_time, next_voltage):
    steps = np.arange(
        -_seconds_to_steps(_SEARCH_RADIUS_S), _seconds_to_steps(_SEARCH_RADIUS_S) + 1
    )
    times = mark_time + _STEP_S * steps
    in_chunk = (times >= time_s[0]) & (
        times <= time_s[-1] if next_time is None else times < next_time
    )
    if in_chunk.any():
        yield steps[in_chunk], np.interp(
            times[in_chunk],
            *append_next_sample(time_s, voltage, next_time, next_voltage),
        )


def _delineate(mark_time, steps, voltage):
    times = mark_time + _STEP_S * steps
    annotation_pos = np.abs(steps).argmin()
    signal = _smooth(voltage, _QRS_SMOOTHING)
    onset, _, end = qrs = _find_qrs(signal, annotation_pos)
    if onset is None:
        yield _NO_WAVE * 3
        return
    # Interpolate across the QRS complex first, so the wider smoothing window cannot leak it into the P and T waves.
    signal[onset : end + 1] -= _subtract_linear_baseline(signal[onset : end + 1])
    smoothed = _smooth(signal, _WAVE_SMOOTHING)
    points = (
        *_find_wave(smoothed, onset, P_SEARCH_S),
        *qrs,
        *_find_wave(smoothed, end, T_SEARCH_S),
    )
    yield tuple(None if point is None else times[point] for point in points)


def _delineate_whole_beat(mark_idx, last_owned, sample_idx, time_s, voltage):
    beat_times = time_s[sample_idx > mark_idx]
    in_window = sample_idx <= last_owned
    if len(beat_times) > 1:
        resampled = in_window.any() and next(
            _resample_near_annotation(
                beat_times[0], time_s[in_window], voltage[in_window], None, None
            ),
            None,
        )
        yield next(_delineate(beat_times[0], *resampled)) if resampled else _NO_WAVE * 3
