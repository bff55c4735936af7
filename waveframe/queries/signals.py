"""Queries on whole series: cleaning, wavelet filtering, signal quality and overviews."""

from pyspark.sql import DataFrame, SparkSession

from waveframe.analysis import overview, quality, simplify
from waveframe.model import SERIES_KEYS
from waveframe.operators import series, wavelet
from waveframe.operators.series import SAMPLE_ARRAY_COLUMNS, explode_samples
from waveframe.plans import archive
from waveframe.sources.scratch import create_scratch_folder
from waveframe.sources.tables import read_table


def unpivot_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two voltage columns into cleaned, time-ordered series."""
    return series.unpivot_leads(read_table(spark, data_dir, "signals"))


def remove_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-frequency baseline drift from each lead."""
    return explode_samples(
        wavelet.remove_baseline(read_table(spark, data_dir, "signals")), SERIES_KEYS
    )


def wavelet_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each lead into nine wavelet bands, returning one row per coefficient."""
    coefficients = wavelet.decompose(read_table(spark, data_dir, "signals"))
    return explode_samples(coefficients, [*SERIES_KEYS, "band"], position="coef_idx")


def wavelet_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coefficients, then reconstruct the leads from them with the drift bands and D1 noise band zeroed."""
    folder = create_scratch_folder(spark, "coefficients")
    archive.write_coefficients(read_table(spark, data_dir, "signals"), folder)
    filtered_coefficients = wavelet.suppress_bands(
        archive.read_coefficients(spark, folder), (*wavelet.DRIFT_BANDS, "D1")
    )
    return explode_samples(
        wavelet.reconstruct(filtered_coefficients), SERIES_KEYS, position="series_idx"
    )


def wavelet_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove drift and broadband noise together, with a threshold estimated per series."""
    samples = explode_samples(
        wavelet.denoise(read_table(spark, data_dir, "signals")),
        [*SERIES_KEYS, "threshold"],
    )
    return samples.select(*SERIES_KEYS, *SAMPLE_ARRAY_COLUMNS, "threshold")


def wavelet_band_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead's energy distribution across the wavelet bands."""
    return quality.wavelet_band_energy(read_table(spark, data_dir, "signals"))


def wavelet_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each lead as thresholded coefficients, and measure the compression and reconstruction error."""
    signals = read_table(spark, data_dir, "signals")
    folder = create_scratch_folder(spark, "archive")
    archive.write_archive(signals, folder)
    return archive.measure_archive(signals, folder)


def baseline_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the baseline drift removed by the filter per ten-second window."""
    return quality.baseline_drift_profile(read_table(spark, data_dir, "signals"))


def mains_hum_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure 50 and 60 Hz mains hum, which the drift filter does not remove, per ten-second window."""
    return quality.mains_hum_levels(read_table(spark, data_dir, "signals"))


def signal_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each lead's signal quality per one-second window."""
    return quality.signal_quality_windows(read_table(spark, data_dir, "signals"))


def lead_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the two leads per ten-second window, to detect a failing or swapped electrode."""
    return quality.lead_agreement(read_table(spark, data_dir, "signals"))


def approx_voltage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each lead's baseline-corrected voltages, to compare gains across records."""
    return quality.approx_voltage_quantiles(read_table(spark, data_dir, "signals"))


def waveform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each lead to four zoom levels, preserving peaks."""
    return overview.waveform_overview(read_table(spark, data_dir, "signals"))


def simplify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each lead to a small subset of samples that reconstructs it to within 0.05 millivolts."""
    return simplify.simplify_series(read_table(spark, data_dir, "signals"))
