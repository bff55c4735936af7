"""Detect heartbeats using both leads and extract features that generalize across patients."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from waveframe.functions.arrow import map_rows
from waveframe.model import RECORD_KEYS
from waveframe.operators.positions import align_leads
from waveframe.operators.wavelet import filtered_runs

# A QRS complex is the maximum of the amplitude envelope within REFRACTORY_S. It must reach both MIN_QRS_AMPLITUDE_MV
# and MIN_AMPLITUDE_RATIO times the maximum within NEIGHBOURHOOD_S.
REFRACTORY_S = 0.26
MIN_QRS_AMPLITUDE_MV = 0.04
MIN_AMPLITUDE_RATIO = 0.35
NEIGHBOURHOOD_S = 0.6

# Overlap with adjacent pages, in samples, and the range the estimated sample rate is clamped to in case of bad timestamps.
_MARGIN_SAMPLES = 2048
_RATE_RANGE_HZ = (20, 2000)

# Waveform sampling offsets, in seconds from the peak: dense over the QRS complex, sparse over the P and T waves.
_MORPHOLOGY_OFFSETS_S = (
    np.concatenate([np.arange(-24, -8, 4), np.arange(-8, 10), np.arange(10, 42, 4)])
    / 100
)
_AMPLITUDE_FLOOR = 0.02


def detect_beats(signals: DataFrame) -> DataFrame:
    """Return one row per detected beat with its ``r_idx``, local ``rate_hz`` and feature vector ``inputs``.

    The features cover timing and morphology and are derived from the signal alone. Missing samples in one lead are
    filled from the other.
    """
    pages = align_leads(filtered_runs(signals), _MARGIN_SAMPLES)
    return map_rows(
        pages,
        _detect_page_beats,
        "r_idx bigint, rate_hz double, inputs array<double>",
        RECORD_KEYS,
    )


def _detect_page_beats(page_start, page_end, start, time_s, lead1, lead2):
    time_steps = np.diff(time_s[::8]) / 8
    if not (time_steps > 0).any():
        return
    rate = float(np.clip(1 / np.median(time_steps[time_steps > 0]), *_RATE_RANGE_HZ))
    leads = [
        np.nan_to_num(np.where(np.isnan(lead), fallback, lead))
        for lead, fallback in ((lead1, lead2), (lead2, lead1))
    ]
    # Average over one 50 Hz and one 60 Hz period to remove mains hum at either frequency.
    leads = [
        _moving_average(_moving_average(lead, rate / 50), rate / 60) for lead in leads
    ]
    peaks = _find_qrs_complexes(leads, np.isfinite(time_s), rate)
    if len(peaks):
        features = np.hstack(
            [
                _timing_features(peaks, rate),
                *(_morphology_features(lead, peaks, rate) for lead in leads),
            ]
        )
        for r_idx, row in zip(
            (start + peaks).tolist(), np.nan_to_num(features, posinf=0, neginf=0)
        ):
            if page_start <= r_idx <= page_end:
                yield r_idx, rate, row


def _find_qrs_complexes(
    leads: list[np.ndarray], valid_mask: np.ndarray, rate: float
) -> np.ndarray:
    energy = sum((lead - _moving_average(lead, 0.12 * rate)) ** 2 for lead in leads)
    envelope = np.sqrt(_moving_average(energy, 0.08 * rate)) * valid_mask
    refractory, neighbourhood = (
        round(seconds * rate) for seconds in (REFRACTORY_S, NEIGHBOURHOOD_S)
    )
    peaks = np.flatnonzero(
        sliding_window_view(np.pad(envelope, 1), 3).argmax(axis=1) == 1
    )
    peaks = peaks[
        sliding_window_view(np.pad(envelope, refractory), 2 * refractory + 1)[
            peaks
        ].argmax(axis=1)
        == refractory
    ]
    local_max = sliding_window_view(
        np.pad(envelope, neighbourhood), 2 * neighbourhood + 1
    )[peaks].max(axis=1)
    return peaks[
        envelope[peaks]
        >= np.maximum(MIN_AMPLITUDE_RATIO * local_max, MIN_QRS_AMPLITUDE_MV)
    ]


def _timing_features(peaks: np.ndarray, rate: float) -> np.ndarray:
    """Return the clipped log ratios of each beat's preceding and following RR intervals to the median interval."""
    intervals = np.diff(peaks)
    median_interval = np.median(intervals) if len(intervals) else rate
    log_ratios = np.log(
        np.clip(np.pad(intervals / median_interval, 1, constant_values=1), 0.5, 2)
    )
    return np.column_stack(
        [log_ratios[:-1], np.minimum(log_ratios[:-1], 0), log_ratios[1:]]
    )


def _morphology_features(
    lead: np.ndarray, peaks: np.ndarray, rate: float
) -> np.ndarray:
    """Return each beat's RMS-normalized waveform and slopes, and its amplitude and deviation relative to the median beat."""
    waveforms = np.interp(
        peaks[:, None] + _MORPHOLOGY_OFFSETS_S * rate, np.arange(len(lead)), lead
    )
    median_beat = np.median(waveforms, axis=0, keepdims=True)
    normalized = waveforms / _rms_amplitude(waveforms)
    rms_ratios = np.hstack(
        [_rms_amplitude(waveforms), _rms_amplitude(waveforms - median_beat)]
    ) / _rms_amplitude(median_beat)
    return np.hstack(
        [
            normalized,
            np.abs(normalized),
            np.abs(np.diff(normalized)),
            np.log(rms_ratios),
        ]
    )


def _rms_amplitude(waveforms: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(waveforms).mean(axis=1, keepdims=True)) + _AMPLITUDE_FLOOR


def _moving_average(values: np.ndarray, window_size: float) -> np.ndarray:
    """Compute a centred moving average over ``window_size`` samples, which may be fractional."""
    radius = int(window_size / 2 + 0.5)
    weights = np.clip(
        window_size / 2 + 0.5 - np.abs(np.arange(-radius, radius + 1)), 0, 1
    )
    return np.convolve(np.pad(values, radius, "edge"), weights / weights.sum(), "valid")
