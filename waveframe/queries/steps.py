"""Individual steps of the normalization jobs, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from waveframe.model import LEAD_COLUMNS, SERIES_KEYS
from waveframe.operators import annotations, beats, records, resample, wavelet
from waveframe.operators.series import explode_samples
from waveframe.sources.tables import read_table, read_tables


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated annotations of the catalogued records."""
    annotations_df, catalog = read_tables(
        spark, data_dir, "annotations", "record_catalog"
    )
    return records.filter_records(
        annotations.deduplicate_annotations(annotations_df), catalog
    )


def drop_first_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first annotation of each record and number the rest."""
    return annotations.drop_first_annotation(read_table(spark, data_dir, "annotations"))


def shift_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each record's first annotation and increment the positions and lengths of the rest by one."""
    return annotations.shift_annotations(drop_first_annotation(spark, data_dir))


def filter_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotations with a beat symbol, excluding each record's first annotation."""
    return annotations.filter_beats(drop_first_annotation(spark, data_dir))


def retime_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a nominal start time and the normalized interval to each annotation after the first, beat or not."""
    retimed = annotations.retime_beats(drop_first_annotation(spark, data_dir))
    return retimed.select(
        "record_id", "beat_idx", "ann_idx", "start_time", "rr_interval"
    )


def assemble_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the beat tables for all records that pass symbol validation, without writing them."""
    return annotations.assemble_beats(drop_first_annotation(spark, data_dir))


def suppress_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wavelet coefficients with the two drift bands zeroed."""
    coefficients = wavelet.suppress_bands(
        wavelet.decompose(read_table(spark, data_dir, "signals"))
    )
    return explode_samples(coefficients, [*SERIES_KEYS, "band"], position="coef_idx")


def uniform_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output time grid of each series, for aligning other data with the resampled signal."""
    return resample.build_uniform_grid(
        resample.compute_series_extents(
            *read_tables(spark, data_dir, "signals", "annotations")
        )
    )


def stretch_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the times and unfiltered voltages of each beat to 2114 points by inserting midpoints."""
    signals, annotations_df = read_tables(spark, data_dir, "signals", "annotations")
    segments = beats.repartition_by_time(
        beats.extract_raw_beats(signals, annotations_df),
        annotations_df.count() * len(LEAD_COLUMNS),
    )
    return beats.explode_points(beats.upsample_beats(segments, by_time=True))
