"""Estimate a record's second lead from its first to impute electrode dropouts."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waveframe.functions.arrow import map_rows
from waveframe.model import RECORD_KEYS
from waveframe.operators.positions import align_leads
from waveframe.operators.series import explode_samples
from waveframe.operators.wavelet import filtered_runs

# Each lead 2 sample is estimated from every second lead 1 sample within this many positions on either side.
MAX_LAG = 4

RIDGE_PENALTY = 0.001
MIN_MEASURED_SAMPLES = 100

# The intercept, the lagged features and the target.
_NUM_TERMS = MAX_LAG + 3


def reconstruct_missing_lead(
    signals: DataFrame,
    penalty: float = RIDGE_PENALTY,
    min_measured: int = MIN_MEASURED_SAMPLES,
) -> DataFrame:
    """Fit a ridge regression per record on the detrended leads and return ``measured`` (nullable) and ``estimate``.

    Each page contributes a 7x7 Gram matrix, so a record of any length is fitted in one pass.
    Positions with a missing lead 1 feature are dropped, as are records with fewer than ``min_measured`` measured values.
    """
    pages = align_leads(filtered_runs(signals), MAX_LAG)
    page_keys = ["record_id", "page_start"]
    # A window sum attaches the record totals to every page, so long records do not skew the join below.
    sum_exprs = (
        f"sum(products[{i}]) OVER (PARTITION BY record_id)"
        for i in range(_NUM_TERMS**2)
    )
    gram_matrices = map_rows(
        pages, _page_gram_matrix, "products array<double>", page_keys
    )
    totals = gram_matrices.selectExpr(
        *page_keys, f"array({', '.join(sum_exprs)}) AS products"
    ).filter(f"products[0] >= {min_measured}")
    coefficients = map_rows(
        totals, partial(_solve_ridge, penalty=penalty), "weights array<double>"
    )
    output_schema = (
        "sample_idx array<bigint>, measured array<double>, estimate array<double>"
    )
    estimates = map_rows(
        pages.join(coefficients.hint("shuffle_hash"), page_keys),
        _predict_page,
        output_schema,
        RECORD_KEYS,
    )
    return explode_samples(estimates, RECORD_KEYS).withColumn(
        "measured", expr("nanvl(measured, NULL)")
    )


def _build_design_matrix(page_start, page_end, start, lead1, lead2):
    """Return the page's valid positions, their design matrix (intercept column first) and their lead 2 values."""
    features = sliding_window_view(
        np.pad(lead1, MAX_LAG, constant_values=np.nan), 2 * MAX_LAG + 1
    )[:, ::2]
    positions = start + np.arange(len(lead1))
    is_valid = (
        (positions >= page_start)
        & (positions <= page_end)
        & ~np.isnan(features).any(axis=1)
    )
    return (
        positions[is_valid],
        np.column_stack([np.ones(is_valid.sum()), features[is_valid]]),
        lead2[is_valid],
    )


def _page_gram_matrix(page_start, page_end, start, lead1, lead2):
    _, design_matrix, measured = _build_design_matrix(
        page_start, page_end, start, lead1, lead2
    )
    training_rows = np.column_stack([design_matrix, measured])[~np.isnan(measured)]
    yield ((training_rows.T @ training_rows).ravel(),)


def _solve_ridge(products, *, penalty):
    moments = products.reshape(_NUM_TERMS, _NUM_TERMS) / products[0]
    # The intercept is not penalized.
    penalty_matrix = np.diag([0.0, *[penalty] * (_NUM_TERMS - 2)])
    yield (np.linalg.solve(moments[:-1, :-1] + penalty_matrix, moments[:-1, -1]),)


def _predict_page(page_start, page_end, start, lead1, lead2, weights):
    positions, design_matrix, measured = _build_design_matrix(
        page_start, page_end, start, lead1, lead2
    )
    yield positions, measured, design_matrix @ weights
