"""Interpolate series at arbitrary times using an as-of join between query points and packed series chunks."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, when

from waveframe.functions.arrow import collect_bounded_lists, map_rows
from waveframe.functions.columns import (
    first_matching_condition,
    is_finite,
    explode_lead_numbers,
    explode_lead_voltages,
)
from waveframe.model import LEAD_COLUMNS, SERIES_KEYS
from waveframe.operators.records import prefilter_records
from waveframe.operators.resample import MAX_GAP_S, build_inclusive_grid
from waveframe.operators.series import explode_samples, pack_series, time_bucket
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config


def interpolate_linear(
    series: DataFrame, points: DataFrame, max_gap_s: float = np.inf
) -> DataFrame:
    """Add ``status`` and ``voltage`` to ``points``, each of which specifies a record, a lead and a ``time_s``.

    The voltage is linearly interpolated between the adjacent samples, and is null unless the status is ``ok``. Other
    statuses are ``bad_time``, ``no_series``, ``outside`` and ``in_gap`` (adjacent samples over ``max_gap_s`` apart).
    """
    chunk_keys = [*SERIES_KEYS, "start"]
    sample_arrays = (
        expr(
            f"if(next_time IS NULL, {array_column}, concat({array_column}, array({next_column}))) AS {alias}"
        )
        for array_column, next_column, alias in [
            ("time_s", "next_time", "times"),
            ("voltage", "next_voltage", "voltages"),
        ]
    )
    # The chunk index and the join both reuse this shuffle, so the upstream series is computed only once.
    samples = series.select(*chunk_keys, *sample_arrays).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in chunk_keys)
    )
    samples = samples.repartition(*chunk_keys)
    # Group points into bounded batches so the join copies a chunk once per batch rather than once per point.
    batches = collect_bounded_lists(
        _assign_chunks(samples, points).sortWithinPartitions(chunk_keys),
        chunk_keys,
        get_tuning_config(series).window_rows,
    )
    joined = batches.join(samples.hint("merge"), chunk_keys, "left")
    interpolated = map_rows(
        joined,
        partial(_interpolate_chunk, max_gap=max_gap_s),
        "voltage array<double>",
        batches.columns,
    )
    return explode_samples(interpolated, SERIES_KEYS).selectExpr(
        *points.columns,
        "if(status = 'ok' AND isnan(voltage), 'in_gap', status) AS status",
        "nanvl(voltage, NULL) AS voltage",
    )


def resample_excerpts(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Resample both leads on each request's evenly spaced time grid, dropping points outside the series."""
    points = build_inclusive_grid(requests).select(
        "request_id", explode_lead_numbers(), "grid_idx", "record_id", "time_s"
    )
    return interpolate_linear(series, points).filter("status = 'ok'").drop("status")


def fill_missing_voltages(
    signals: DataFrame, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Fill short gaps, returning all timestamped samples of both leads with ``status`` measured, filled or unfilled."""
    timestamped = signals.filter(is_finite("time_s")).select(
        "record_id", "sample_idx", "time_s", *LEAD_COLUMNS.values()
    )
    columns = [*SERIES_KEYS, "sample_idx", "time_s"]
    measured = (
        timestamped.distinct()
        .select("*", explode_lead_voltages())
        .filter(is_finite("voltage"))
    )
    missing = (
        timestamped.select("*", explode_lead_voltages())
        .filter(~is_finite("voltage"))
        .select(columns)
        .distinct()
    )
    missing = materialize(missing, "dropouts")
    interpolated = interpolate_linear(
        pack_series(prefilter_records(signals, missing)), missing, max_gap_s
    )
    return measured.selectExpr(*columns, "voltage", "'measured' AS status").unionByName(
        interpolated.selectExpr(
            *columns, "voltage", "if(status = 'ok', 'filled', 'unfilled') AS status"
        )
    )


def _assign_chunks(samples: DataFrame, points: DataFrame) -> DataFrame:
    """Add each point's ``status`` and the ``start`` of the chunk that contains it, or -1 if there is none."""
    keys = [*SERIES_KEYS, "bucket"]
    bucketed = points.withColumn(
        "bucket", when(is_finite("time_s"), time_bucket(points))
    )
    # Reference both arrays to prevent column pruning: Spark only reuses a shuffle when the columns match.
    chunks = samples.selectExpr(
        *SERIES_KEYS,
        "start",
        "get(times, 0) AS t_first",
        "get(times, size(voltages) - 1) AS t_end",
    )
    chunks = chunks.withColumn("bucket", time_bucket(samples, "t_first"))

    # Index the chunks by the bucket they start in. Every bucket with points gets an extra leading entry for the
    # chunk that extends into it from an earlier bucket, no matter how far back that chunk starts.
    entries = chunks.unionByName(
        bucketed.select(keys).distinct(), allowMissingColumns=True
    )
    series_window = Window.partitionBy(SERIES_KEYS).orderBy(
        "bucket", col("t_first").asc_nulls_first()
    )
    chunk_index = entries.select(
        *(col(key).alias(f"_{key}") for key in keys),
        coalesce("t_first", lit(-np.inf)).alias("_from"),
        coalesce(lead("t_first").over(series_window), lit(np.inf)).alias("_until"),
        F.max("start").over(series_window).alias("start"),
        F.max("t_end")
        .over(
            series_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("_end"),
    )
    join_condition = " AND ".join(
        [*(f"{key} = _{key}" for key in keys), "_from <= time_s", "time_s < _until"]
    )
    error_conditions = {
        "bad_time": ~is_finite("time_s"),
        "no_series": expr("_end IS NULL"),
        "outside": expr("start IS NULL OR time_s > _end"),
    }
    joined = bucketed.join(chunk_index, expr(join_condition), "left").withColumn(
        "status", first_matching_condition(error_conditions, "ok")
    )
    return joined.selectExpr(
        *points.columns, "status", "if(status = 'ok', start, -1) AS start"
    )


def _interpolate_chunk(time_s, times, voltages, *, max_gap):
    if not len(times):
        yield (np.full(len(time_s), np.nan),)
        return
    gaps = (
        times[times.searchsorted(time_s, "left")]
        - times[times.searchsorted(time_s, "right") - 1]
    )
    yield (np.where(gaps <= max_gap, np.interp(time_s, times, voltages), np.nan),)
