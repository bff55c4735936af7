"""Store signals as full or compressed wavelet coefficients, and measure the reconstruction error."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from waveframe.functions.arrow import map_rows
from waveframe.functions.columns import rms
from waveframe.model import SERIES_KEYS
from waveframe.operators.series import map_blocks, build_raw_chunks
from waveframe.operators.wavelet import block_samples, decompose, reconstruct
from waveframe.sources.versions import Store, Table

# Coefficients with a magnitude below this threshold, in millivolts, are dropped from a compressed archive.
MIN_COEFFICIENT = 0.05

_BAND_CHUNK_SCHEMA = "record_id bigint, lead_no int, n_samples bigint, band string, level int, start bigint"
COEFFICIENTS = Table("coefficients", f"{_BAND_CHUNK_SCHEMA}, coefficient array<double>")
SPARSE_COEFFICIENTS = Table(
    "kept_coefficients",
    f"{_BAND_CHUNK_SCHEMA}, length int, places array<int>, kept array<double>",
)


def write_coefficients(signals: DataFrame, path: str) -> None:
    """Write the packed wavelet coefficients and the sample count of each series."""
    with Store(signals.sparkSession, path).commit("coefficients", full=True) as txn:
        txn.write(COEFFICIENTS, decompose(signals))


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(COEFFICIENTS)


def write_archive(
    signals: DataFrame, path: str, min_coefficient: float = MIN_COEFFICIENT
) -> None:
    """Write a sparse archive: the indices and values of coefficients with magnitude at least ``min_coefficient``."""
    kernel = partial(_sparsify_coefficients, minimum=min_coefficient)
    sparse_coefficients = map_rows(
        decompose(signals), kernel, "length int, places array<int>, kept array<double>"
    )
    with Store(signals.sparkSession, path).commit("archive", full=True) as txn:
        txn.write(SPARSE_COEFFICIENTS, sparse_coefficients)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a sparse archive as a packed coefficient table, filling dropped coefficients with zeros."""
    return map_rows(
        Store(spark, path).read(SPARSE_COEFFICIENTS),
        _densify_coefficients,
        "coefficient array<double>",
    ).drop("length")


def measure_archive(signals: DataFrame, path: str) -> DataFrame:
    """Return the number of retained coefficients and the reconstruction error for each archived series."""
    block_keys = [*SERIES_KEYS, "start"]
    originals = map_blocks(
        build_raw_chunks(signals),
        block_samples(signals),
        0,
        _select_voltage,
        "original array<double>",
    )
    reconstructed = reconstruct(read_archive(signals.sparkSession, path))
    errors = (
        reconstructed.join(
            originals.select(*block_keys, "original").hint("merge"), block_keys
        )
        .selectExpr(*SERIES_KEYS, "original", "posexplode(voltage) AS (place, rebuilt)")
        .selectExpr(*SERIES_KEYS, "abs(rebuilt - original[place]) AS error")
        .groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("n_samples"),
            rms("error").alias("rmse"),
            F.max("error").alias("max_error"),
        )
    )
    archive = Store(signals.sparkSession, path).read(SPARSE_COEFFICIENTS)
    sizes = archive.groupBy(SERIES_KEYS).agg(
        F.sum("length").alias("n_coefs"), F.sum(size("places")).alias("n_kept")
    )
    return errors.join(sizes, SERIES_KEYS).select(
        *SERIES_KEYS, "n_samples", "n_coefs", "n_kept", "rmse", "max_error"
    )


def _sparsify_coefficients(coefficient, *, minimum):
    indices = np.flatnonzero(np.abs(coefficient) >= minimum)
    yield len(coefficient), indices, coefficient[indices]


def _densify_coefficients(length, places, kept):
    coefficients = np.zeros(length)
    coefficients[places] = kept
    yield (coefficients,)


def _select_voltage(sample_idx, time_s, voltage):
    yield (voltage,)
