"""Queries on records and their annotations: selection, validation, lead names, timing and rhythm."""

from pyspark.sql import DataFrame, SparkSession

from waveframe.analysis import rhythm, validation
from waveframe.operators import annotations, records, resample
from waveframe.sources.scratch import create_scratch_folder
from waveframe.sources.tables import read_table, read_tables


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record's samples for duplicates, gaps, invalid values and clock errors, and quarantine failures."""
    return validation.validate_signals(
        read_table(spark, data_dir, "signals"),
        create_scratch_folder(spark, "quarantine"),
    )


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List annotations that are not beats, have invalid numeric values or reference a missing sample."""
    return validation.validate_annotations(
        *read_tables(spark, data_dir, "annotations", "signals")
    )


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records a run would process and which inputs the others are missing."""
    return validation.reconcile_catalog(
        *read_tables(spark, data_dir, "record_catalog", "signals", "annotations")
    )


def label_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead names and output file names for both leads of each stored record."""
    return records.describe_leads(*read_tables(spark, data_dir, "signals", "lead_map"))


def record_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span, beat count, output point count and grid step per series, to estimate a run's size."""
    return resample.compute_series_extents(
        *read_tables(spark, data_dir, "signals", "annotations")
    )


def check_beat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records would get no beat table because of a non-beat annotation."""
    return annotations.validate_beat_symbols(read_table(spark, data_dir, "annotations"))


def retime_valid_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift and uniformly retime all valid beats, including those in records that fail symbol validation."""
    retimed = annotations.retime_beats(
        annotations.drop_first_annotation(read_table(spark, data_dir, "annotations"))
    )
    return annotations.shift_annotations(annotations.filter_beats(retimed)).select(
        "record_id",
        "beat_idx",
        "r_idx",
        "rr",
        "beat_duration",
        "beat_type",
        "start_time",
        "rr_interval",
    )


def choose_beat_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize beat lengths per sample rate, to help choose the normalized width."""
    return rhythm.choose_beat_width(
        *read_tables(spark, data_dir, "annotations", "record_catalog")
    )


def beat_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the annotations by symbol, by class and overall."""
    return rhythm.beat_type_census(
        *read_tables(spark, data_dir, "annotations", "beat_classes")
    )


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each record's heart rate variability, which is lost in uniform retiming."""
    return rhythm.heart_rate_variability(
        *read_tables(spark, data_dir, "annotations", "record_catalog")
    )


def rr_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low- and high-frequency power of the RR intervals per five-minute window."""
    return rhythm.rr_spectrum(
        *read_tables(spark, data_dir, "annotations", "record_catalog")
    )


def ventricular_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive ventricular beats."""
    return rhythm.ventricular_runs(read_table(spark, data_dir, "annotations"))


def approx_rr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate RR interval quantiles per beat class."""
    return rhythm.approx_rr_quantiles(
        *read_tables(spark, data_dir, "annotations", "record_catalog", "beat_classes")
    )
