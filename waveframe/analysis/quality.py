"""Signal quality metrics per time window and per frequency band."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    cos,
    count,
    covar_pop,
    expr,
    floor,
    hypot,
    sin,
    stddev_pop,
    when,
)

from waveframe.functions.columns import (
    finite_or_null,
    first_matching_condition,
    is_finite,
    explode_lead_voltages,
    rms,
)
from waveframe.model import SERIES_KEYS
from waveframe.operators.positions import align_leads, bitmap_bit, bitmap_word_index
from waveframe.operators.quantiles import approx_percentiles
from waveframe.operators.series import clean_samples, explode_samples
from waveframe.operators.wavelet import (
    decompose,
    filtered_runs,
    remove_baseline,
    separate_drift,
)

WINDOW_S = 10
MAINS_HZ = (50, 60)
VOLTAGE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Saturation voltage of the recorders, in millivolts.
CLIPPING_MV = 5.115

# A signal with a standard deviation below this is treated as constant, so its correlation is undefined.
MIN_SPREAD_MV = 1e-6

# Band energy shares are null for a series whose total energy is below this threshold.
_MIN_ENERGY = 1e-12


def signal_quality_windows(signals: DataFrame) -> DataFrame:
    """Classify each one-second window per lead as ``missing`` (over 10% of samples), ``clipped``, ``flat`` or ``good``."""
    keys = [*SERIES_KEYS, "window_idx"]
    samples = signals.filter(is_finite("time_s")).select(
        "record_id", "sample_idx", _window_index(1), explode_lead_voltages()
    )
    count_conditions = {
        "n_samples": "true",
        "n_missing": "voltage IS NULL",
        "n_clipped": f"abs(voltage) >= {CLIPPING_MV}D",
    }
    bitmaps = (
        samples.withColumns(
            {"voltage": finite_or_null("voltage"), "bit": bitmap_bit("sample_idx")}
        )
        .groupBy(*keys, bitmap_word_index("sample_idx"))
        .agg(
            *(
                expr(f"bit_or(if({condition}, bit, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.min("voltage").alias("lowest"),
            F.max("voltage").alias("highest"),
        )
    )
    windows = bitmaps.groupBy(keys).agg(
        *(F.sum(bit_count(name)).alias(name) for name in count_conditions),
        (F.max("highest") - F.min("lowest")).alias("voltage_range"),
    )
    quality_rules = {
        "missing": "10 * n_missing > n_samples",
        "clipped": "n_clipped > 0",
        "flat": "voltage_range = 0",
    }
    return windows.withColumn(
        "verdict", first_matching_condition(quality_rules, "good")
    )


def baseline_drift_profile(signals: DataFrame, window_s: float = WINDOW_S) -> DataFrame:
    """Compute the mean and range of the baseline drift and the RMS of the filtered signal, per series and window."""
    return (
        explode_samples(separate_drift(signals), SERIES_KEYS)
        .groupBy(*SERIES_KEYS, _window_index(window_s))
        .agg(
            count("*").alias("n_samples"),
            avg("drift").alias("drift_mean"),
            (F.max("drift") - F.min("drift")).alias("drift_range"),
            rms("voltage").alias("filtered_rms"),
        )
    )


def mains_hum_levels(
    signals: DataFrame,
    frequencies: Sequence[int] = MAINS_HZ,
    window_s: float = WINDOW_S,
) -> DataFrame:
    """Compute the amplitude ``hum_<f>`` at each frequency per unfiltered series and window, using the actual timestamps."""

    def hum_amplitude(freq_hz: int) -> Column:
        # Subtract whole cycles first to keep the angle small, so the trigonometric functions stay fast on long records.
        angle = expr(f"(time_s * {freq_hz} - rint(time_s * {freq_hz}))") * math.tau
        in_phase, quadrature = (
            covar_pop("voltage", trig_fn(angle)) for trig_fn in (cos, sin)
        )
        return (2 * hypot(in_phase, quadrature)).alias(f"hum_{freq_hz}")

    windows = clean_samples(signals).groupBy(*SERIES_KEYS, _window_index(window_s))
    return windows.agg(count("*").alias("n_samples"), *map(hum_amplitude, frequencies))


def lead_agreement(signals: DataFrame, window_s: float = WINDOW_S) -> DataFrame:
    """Compute the correlation and regression slope of baseline-corrected lead 2 on lead 1, per record and window."""
    pairs = explode_samples(align_leads(filtered_runs(signals)), ["record_id"]).filter(
        "NOT isnan(lead1 + lead2)"
    )
    moments = pairs.groupBy("record_id", _window_index(window_s)).agg(
        count("*").alias("n_pairs"),
        covar_pop("lead1", "lead2").alias("covariance"),
        stddev_pop("lead1").alias("spread1"),
        stddev_pop("lead2").alias("spread2"),
    )
    has_variance = f"least(spread1, spread2) >= {MIN_SPREAD_MV}"
    return moments.selectExpr(
        "record_id",
        "window_idx",
        "n_pairs",
        f"if({has_variance}, covariance / (spread1 * spread2), NULL) AS correlation",
        f"if({has_variance}, covariance / (spread1 * spread1), NULL) AS slope",
    )


def wavelet_band_energy(signals: DataFrame) -> DataFrame:
    """Compute each wavelet band's energy (sum of squared coefficients) and its share of the series total."""
    energies = (
        explode_samples(decompose(signals), [*SERIES_KEYS, "band"])
        .groupBy(*SERIES_KEYS, "band")
        .agg(
            count("*").alias("n_coefs"),
            expr("sum(coefficient * coefficient) AS energy"),
        )
    )
    total_energy = F.sum("energy").over(Window.partitionBy(SERIES_KEYS))
    return energies.withColumn(
        "energy_share", when(total_energy >= _MIN_ENERGY, col("energy") / total_energy)
    )


def approx_voltage_quantiles(
    signals: DataFrame, percents: Sequence[int] = VOLTAGE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the baseline-corrected voltage per series."""
    samples = explode_samples(remove_baseline(signals), SERIES_KEYS)
    return approx_percentiles(
        samples, SERIES_KEYS, "voltage", percents, count="n_samples"
    )


def _window_index(window_s: float) -> Column:
    return floor(col("time_s") / window_s).alias("window_idx")
