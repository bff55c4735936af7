"""Blockwise sym5 wavelet transform of whole series.

Blocks start at multiples of ``2 ** levels`` and overlap by the filter support, so every block produces exactly the
same values as a transform of the whole series. Samples are treated as consecutive regardless of time gaps.

A *packed coefficient table* has one row per series, ``band`` and block, holding the ``coefficient`` array, the index
``start`` of its first element, the band's ``level`` and the series' ``n_samples``.
"""

import math
from collections.abc import Collection
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit, log, sqrt, when

from waveframe.functions.arrow import Kernel, map_rows
from waveframe.functions.filterbank import TAPS, analyse, band_levels, synthesise
from waveframe.model import SERIES_KEYS
from waveframe.operators.positions import RUN_SCHEMA, split_runs
from waveframe.operators.quantiles import exact_median
from waveframe.operators.series import (
    LAYOUT_COLUMNS,
    SAMPLE_ARRAYS_SCHEMA,
    array_slice_sql,
    map_blocks,
    map_voltage_blocks,
    build_raw_chunks,
)
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

LEVELS = 8

# The two lowest-frequency bands contain the baseline drift; the four finest contain most of the broadband noise.
DRIFT_BANDS = ("A8", "D8")
NOISE_BANDS = ("D1", "D2", "D3", "D4")

# Median absolute deviation of the standard normal distribution.
_NORMAL_MAD = 0.6745

_FILTERED_SCHEMA = f"t_first double, size bigint, next_time double, next_voltage double, {SAMPLE_ARRAYS_SCHEMA}"


def remove_baseline(
    signals: DataFrame,
    selection: DataFrame | None = None,
    bands: Collection[str] = DRIFT_BANDS,
    levels: int = LEVELS,
) -> DataFrame:
    """Return the packed series of ``signals`` with ``bands`` zeroed, which by default removes baseline drift.

    Decomposition and reconstruction run in one pass, so no coefficients are shuffled. See
    :func:`~waveframe.operators.series.pack_series` for ``selection``.
    """
    return filter_chunks(build_raw_chunks(signals, selection), bands, levels)


def filtered_runs(signals: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Fuse :func:`remove_baseline` and :func:`~waveframe.operators.positions.build_sample_runs` into one Python pass."""
    kernel = partial(
        _filter_into_runs, page_samples=get_tuning_config(signals).page_samples
    )
    return _map_wavelet_blocks(
        build_raw_chunks(signals, selection), kernel, RUN_SCHEMA, LEVELS
    ).drop(*LAYOUT_COLUMNS)


def filter_chunks(
    chunks: DataFrame,
    bands: Collection[str] = DRIFT_BANDS,
    levels: int = LEVELS,
    only: Column | None = None,
) -> DataFrame:
    """Zero ``bands`` in already packed series; ``only`` is a predicate on ``start`` that selects the blocks to compute."""
    _validate_bands(bands, levels)
    return _map_wavelet_blocks(
        chunks,
        partial(_filter_block, zeroed=tuple(bands)),
        _FILTERED_SCHEMA,
        levels,
        only,
    )


def separate_drift(signals: DataFrame) -> DataFrame:
    """Return blocks of each series with arrays for ``time_s``, the corrected ``voltage`` and the removed ``drift``."""
    output_schema = "time_s array<double>, voltage array<double>, drift array<double>"
    return _map_wavelet_blocks(
        build_raw_chunks(signals), _separate_block_drift, output_schema, LEVELS
    )


def denoise(signals: DataFrame) -> DataFrame:
    """Remove drift and soft-threshold the noise bands, returning packed series with a per-series ``threshold`` column.

    Uses the universal threshold of Donoho and Johnstone (1994), estimating the noise level from the exact median
    magnitude of the finest detail band.
    """
    size = block_samples(signals, levels=1)
    kernel = partial(_finest_detail_magnitudes, size=size)
    magnitudes = map_voltage_blocks(
        build_raw_chunks(signals),
        size,
        halo_samples(levels=1),
        kernel,
        "magnitude array<double>",
    )
    magnitudes = materialize(
        magnitudes.select(*SERIES_KEYS, "n_samples", "start", "magnitude"),
        "finest-band",
    )
    medians = exact_median(
        magnitudes, [*SERIES_KEYS, "n_samples"], "start", "magnitude"
    )
    threshold = col("median") / _NORMAL_MAD * sqrt(2 * log("n_samples"))
    chunks = build_raw_chunks(
        signals, medians.select(*SERIES_KEYS, threshold.alias("threshold"))
    )
    return _map_wavelet_blocks(chunks, _denoise_block, _FILTERED_SCHEMA, LEVELS)


def decompose(signals: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Decompose all series into a packed coefficient table."""
    output_schema = "band string, level int, start bigint, coefficient array<double>"
    return _map_wavelet_blocks(
        build_raw_chunks(signals).drop("t_start", "t_end"),
        _decompose_block,
        output_schema,
        levels,
    )


def suppress_bands(
    coefficients: DataFrame, bands: Collection[str] = DRIFT_BANDS, levels: int = LEVELS
) -> DataFrame:
    """Zero whole bands of a packed coefficient table, preserving their lengths."""
    _validate_bands(bands, levels)
    zeros = array_repeat(lit(0.0), F.size("coefficient"))
    suppressed = when(col("band").isin(*bands), zeros).otherwise(col("coefficient"))
    return coefficients.withColumn("coefficient", suppressed)


def reconstruct(coefficients: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Reconstruct series from a packed coefficient table, as blocks with ``start`` and a ``voltage`` array.

    Each block needs its own slice of every band plus the next eight coefficients. The table may have been written
    with any block size.
    """
    size = block_samples(coefficients, levels)
    coeffs_per_block = f"shiftright({size}L, level)"
    end = "start + size(coefficient)"
    overlap = TAPS - 2
    last_block = (
        f"least(({end} - 1) div {coeffs_per_block}, (n_samples - 1) div {size})"
    )
    first_block = (
        f"least(greatest(start - {overlap}, 0) div {coeffs_per_block}, {last_block})"
    )
    slice_start = f"greatest(start, block * {coeffs_per_block})"
    length = (
        f"least({end}, (block + 1) * {coeffs_per_block} + {overlap}) - {slice_start}"
    )
    slice_struct = f"struct(band, start, {length} AS length, {array_slice_sql('coefficient', f'{slice_start} - start', length)})"
    blocks = (
        coefficients.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        .selectExpr(
            *SERIES_KEYS,
            "n_samples",
            f"{slice_struct} AS piece",
            f"block * {size} AS start",
        )
        .groupBy(*SERIES_KEYS, "n_samples", "start")
        .agg(expr("sort_array(collect_list(piece)) AS pieces"))
        .selectExpr(
            "*",
            "pieces.band AS bands",
            "pieces.length AS lengths",
            "flatten(pieces.coefficient) AS values",
        )
    )
    return map_rows(
        blocks, partial(_reconstruct_block, size=size), "voltage array<double>"
    )


def halo_samples(levels: int = LEVELS) -> int:
    """Return an upper bound, in samples, on how far a value propagates through the transform and its inverse."""
    return (TAPS - 1) * 2**levels


def block_samples(df: DataFrame, levels: int = LEVELS) -> int:
    """Return the larger of the configured block size and the halo, rounded up to a multiple of ``2 ** levels``."""
    return (
        math.ceil(
            max(get_tuning_config(df).block_samples, halo_samples(levels)) / 2**levels
        )
        * 2**levels
    )


def _map_wavelet_blocks(
    chunks: DataFrame,
    kernel: Kernel,
    output_schema: str,
    levels: int,
    only: Column | None = None,
) -> DataFrame:
    size = block_samples(chunks, levels)
    return map_blocks(
        chunks,
        size,
        halo_samples(levels),
        partial(kernel, size=size, levels=levels),
        output_schema,
        only,
    )


def _validate_bands(bands: Collection[str], levels: int) -> None:
    if unknown := set(bands) - set(band_levels(levels)):
        raise ValueError(
            f"A transform of {levels} levels has no band {', '.join(sorted(unknown))}"
        )


def _core_slice(start: int, size: int, levels: int) -> slice:
    """Return the slice of a block's arrays that excludes the halo."""
    offset = min(start, halo_samples(levels))
    return slice(offset, offset + size)


def _filter_block(
    sample_idx, time_s, voltage, start, *, size, levels, zeroed=DRIFT_BANDS, shrink=0.0
):
    bands = analyse(voltage, levels)
    for name in zeroed:
        bands[name] = np.zeros_like(bands[name])
    if shrink:
        for name in NOISE_BANDS:
            bands[name] = bands[name] - np.clip(bands[name], -shrink, shrink)
    filtered = synthesise(bands, len(voltage))
    core = _core_slice(start, size, levels)
    next_sample = (
        (time_s[core.stop], filtered[core.stop])
        if core.stop < len(filtered)
        else (None, None)
    )
    yield time_s[core.start], len(time_s[core]), *next_sample, sample_idx[core], time_s[
        core
    ], filtered[core]


def _filter_into_runs(
    sample_idx, time_s, voltage, start, *, size, levels, page_samples
):
    *_, sample_indices, times, filtered = next(
        _filter_block(sample_idx, time_s, voltage, start, size=size, levels=levels)
    )
    return split_runs(sample_indices, times, filtered, page_samples=page_samples)


def _denoise_block(sample_idx, time_s, voltage, start, threshold, *, size, levels):
    return _filter_block(
        sample_idx, time_s, voltage, start, size=size, levels=levels, shrink=threshold
    )


def _separate_block_drift(sample_idx, time_s, voltage, start, *, size, levels):
    for *_, times, filtered in _filter_block(
        sample_idx, time_s, voltage, start, size=size, levels=levels
    ):
        yield times, filtered, voltage[_core_slice(start, size, levels)] - filtered


def _decompose_block(sample_idx, time_s, voltage, start, n_samples, *, size, levels):
    bands = analyse(voltage, levels)
    core = _core_slice(start, size, levels)
    for name, level in band_levels(levels).items():
        # The last block also keeps the extra coefficients from symmetric padding at the end of the series.
        end = core.stop >> level if start + size < n_samples else None
        yield name, level, start >> level, bands[name][core.start >> level : end]


def _finest_detail_magnitudes(voltage, start, n_samples, *, size):
    *_, detail_coeffs = next(
        _decompose_block(None, None, voltage, start, n_samples, size=size, levels=1)
    )
    yield (np.abs(detail_coeffs),)


def _reconstruct_block(start, n_samples, bands, lengths, values, *, size):
    slices = np.split(values, np.cumsum(lengths)[:-1])
    coeffs_by_band = {
        name: np.concatenate([slices[i] for i in np.flatnonzero(bands == name)])
        for name in set(bands)
    }
    yield (synthesise(coeffs_by_band, min(size, n_samples - start)),)
