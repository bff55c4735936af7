"""Medians and percentiles for groups of any size."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    size,
    xxhash64,
)

from waveframe.functions.arrow import map_groups, map_sorted_groups
from waveframe.operators.joins import lookup_join, salted_join
from waveframe.operators.ordering import sum_before
from waveframe.tuning import get_fan_out_task_count

# Bins per power of two. A double has 2**52 values per power of two, which bounds the size of every window below.
_COARSE_BINS = 16
_FINE_BINS = 1 << 28

# Exceeds the magnitude of any double's binary exponent.
_EXPONENT_LIMIT = 1100.0

# Values per point in a quantile summary. Limits the rank error to 1/800 of the group size.
_SUMMARY_SIZE = 400
# Vectors per initial summary, summaries per merge, and points per summary row.
_VECTORS_PER_SALT = 2048
_MERGE_FAN_IN = 256
_TILE_POINTS = 64
# Number of initial summaries merged map-side before the shuffle.
_LOCAL_FAN_IN = 4


def exact_median(
    packed: DataFrame, keys: Sequence[str], index: str, array_column: str
) -> DataFrame:
    """Compute the ``median`` of each group's arrays of non-negative values, averaging the middle two for even counts.

    A coarse histogram locates the bins containing the median, so only a few percent of the values need to be sorted.
    ``index`` is the row index within a group. ``packed`` is scanned several times and should be materialized.
    """
    keys = list(keys)
    coarse_bin = _log_bin("value", _COARSE_BINS)
    histogram = (
        packed.select(*keys, explode(array_column).alias("value"))
        .groupBy(*keys, coarse_bin.alias("bin"))
        .count()
    )
    group_window = Window.partitionBy(keys)
    histogram = histogram.withColumns(
        {
            "below": F.sum("count").over(group_window.orderBy("bin")) - col("count"),
            "total": F.sum("count").over(group_window),
        }
    )
    contains_median = (2 * col("below") <= col("total")) & (
        2 * (col("below") + col("count")) >= col("total")
    )
    median_bins = (
        histogram.filter(contains_median)
        .groupBy(*keys, "total")
        .agg(
            F.min("bin").alias("first_bin"),
            F.max("bin").alias("last_bin"),
            F.min("below").alias("below"),
        )
    )
    candidates = (
        salted_join(packed, median_bins, keys, index)
        .withColumn("value", explode(array_column))
        .filter(coarse_bin.between(col("first_bin"), col("last_bin")))
        .groupBy(*keys, "total", "below", "value")
        .count()
    )
    ranked = sum_before(
        candidates,
        keys,
        "value",
        col("count"),
        "earlier",
        _log_bin("value", _FINE_BINS),
    )
    ranked = ranked.withColumn("below", col("below") + col("earlier"))
    return (
        ranked.filter(contains_median).groupBy(keys).agg(avg("value").alias("median"))
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    count: str,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of ``column``, one row per group and ``pct``, with rank error at most 1/``accuracy``.

    ``count`` is the name of the output column for the group's exact row count.
    """
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count), estimates.alias(column)
    )
    return aggregated.select(
        *keys, inline(arrays_zip(lit(list(percents)).alias("pct"), column)), count
    ).select(*keys, "pct", count, column)


def pointwise_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    to_shapes: Callable[[DataFrame], DataFrame],
    percents: Sequence[int],
    max_rows: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Estimate percentiles of each group's vectors per ``point_idx``, returning ``pct``, group ``count`` and ``value``.

    ``to_shapes`` expands the compact rows of ``df`` into equal-length ``shape`` arrays after they have been salted by
    ``identity`` and shuffled. Each salt bucket is summarized by values at evenly spaced ranks, and the summaries are
    merged in a tree whose depth depends on ``max_rows``, an upper bound on the group size. Each level adds 1/800 to
    the rank error, which stays under one percent for any realistic row count.

    A summary is smaller than its input only if its bucket is well filled. If group sizes vary, pass ``sizes`` to
    give each group its own ``max_rows``.
    """
    if sizes is None:
        with_max_rows = df.withColumn("max_rows", lit(max_rows))
    else:
        with_max_rows = lookup_join(df, sizes, keys, identity[-1], "left")
    bucket = pmod(
        xxhash64(*identity),
        expr(
            f"greatest(ceil(coalesce(max_rows, {max_rows}) / {_VECTORS_PER_SALT}), 1)"
        ),
    )
    salted = with_max_rows.withColumn("part", bucket).selectExpr(
        "* EXCEPT (max_rows)", f"part div {_LOCAL_FAN_IN} AS salt"
    )
    shapes = to_shapes(
        salted.repartition(
            get_fan_out_task_count(df), *keys, "salt"
        ).sortWithinPartitions(*keys, "part")
    )
    summary_schema = "weights array<bigint>, values array<double>"
    shapes = shapes.withColumn("width", size("shape"))
    summaries = map_sorted_groups(
        shapes, [*keys, "salt", "part"], _summarize_shapes, summary_schema
    )
    summaries = map_sorted_groups(
        summaries, [*keys, "salt"], _merge_into_tiles, f"tile int, {summary_schema}"
    )
    n_salts = math.ceil(max_rows / (_VECTORS_PER_SALT * _LOCAL_FAN_IN))
    while n_salts > _MERGE_FAN_IN:
        n_salts = math.ceil(n_salts / _MERGE_FAN_IN)
        summaries = summaries.withColumn("salt", col("salt") % n_salts)
        summaries = map_groups(
            summaries, [*keys, "salt", "tile"], [], _merge_summaries, summary_schema
        )
    output_schema = "pct int, count bigint, values array<double>"
    percentiles = map_groups(
        summaries,
        [*keys, "tile"],
        [],
        partial(_extract_percentiles, percents=percents),
        output_schema,
    )
    points = percentiles.selectExpr(
        *keys, "tile", "pct", "count", "posexplode(values) AS (place, value)"
    )
    return points.selectExpr(
        *keys, "tile + place AS point_idx", "pct", "count", "value"
    )


def _get_values_at_ranks(
    weights: np.ndarray, values: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the values at the given one-based ranks for each column of ``values``, weighting rows by ``weights``."""
    selected = []
    for column in values.reshape(len(weights), -1).T:
        order = column.argsort()
        selected.append(column[order[weights[order].cumsum().searchsorted(ranks)]])
    return np.column_stack(selected)


def _split_ranks_evenly(total: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``total`` ranks into evenly sized bins and return each bin's size and one-based middle rank."""
    n_bins = min(total, _SUMMARY_SIZE)
    edges = np.arange(n_bins + 1) * total // n_bins
    return np.diff(edges), (edges[:-1] + edges[1:] + 1) // 2


def _summarize_shapes(shape, width):
    vectors = shape.reshape(-1, width)
    weights, ranks = _split_ranks_evenly(len(vectors))
    tiles = np.split(vectors, range(_TILE_POINTS, width, _TILE_POINTS), axis=1)
    yield weights, np.hstack(
        [np.sort(tile, axis=0)[ranks - 1] for tile in tiles]
    ).ravel()


def _merge_into_tiles(weights, values):
    rows = values.reshape(len(weights), -1)
    for tile_start in range(0, rows.shape[1], _TILE_POINTS):
        summary = weights, rows[:, tile_start : tile_start + _TILE_POINTS].ravel()
        yield tile_start, *(
            summary
            if len(weights) <= _SUMMARY_SIZE
            else next(_merge_summaries(*summary))
        )


def _merge_summaries(weights, values):
    merged_weights, ranks = _split_ranks_evenly(weights.sum())
    yield merged_weights, _get_values_at_ranks(weights, values, ranks).ravel()


def _extract_percentiles(weights, values, *, percents):
    count = int(weights.sum())
    ranks = -(-np.array(percents) * count // 100)
    for percent, percentile_values in zip(
        percents, _get_values_at_ranks(weights, values, ranks)
    ):
        yield percent, count, percentile_values


def _log_bin(column: str, bins_per_doubling: int) -> Column:
    exponent = least(
        coalesce(log2(column), lit(-_EXPONENT_LIMIT)), lit(_EXPONENT_LIMIT)
    )
    return floor(exponent * bins_per_doubling)
