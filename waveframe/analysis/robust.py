"""Compute a robust beat template for each series by iteratively removing outlier beats until convergence."""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from waveframe.functions.arrow import map_groups
from waveframe.model import BEAT_KEYS, SERIES_KEYS
from waveframe.operators.joins import lookup_join, salted_join
from waveframe.operators.quantiles import exact_median
from waveframe.operators.vectors import shape_moments, with_distance, with_template
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Store, Table
from waveframe.tuning import get_tuning_config

# A shape is an outlier if its distance exceeds this multiple of the median distance, plus an epsilon for rounding error.
OUTLIER_FACTOR = 3
_DISTANCE_EPSILON = 1e-6

TEMPLATES = Table(
    "templates", "record_id bigint, lead_no int, count bigint, mean array<double>"
)


def robust_beat_templates(shapes: DataFrame, output: str) -> DataFrame:
    """Write each series' final template to ``output`` and return every shape's ``distance`` to its template.

    ``dropped_round`` is the iteration that removed the shape, or null if it was retained. A series that fits in one
    task runs all its iterations locally; only long-term records need a Spark job per iteration.
    """
    large_series = (
        shapes.groupBy(SERIES_KEYS)
        .count()
        .filter(col("count") > get_tuning_config(shapes).local_shapes)
        .select(SERIES_KEYS)
    )
    if large_series.isEmpty():
        dropped = _drop_outliers_local(shapes)
    else:
        join_large_series = partial(
            lookup_join, shapes, large_series, SERIES_KEYS, "beat_idx"
        )
        dropped = _drop_outliers_local(join_large_series("left_anti")).unionByName(
            _drop_outliers_distributed(join_large_series("left_semi"))
        )
    flagged = lookup_join(
        shapes, materialize(dropped, "dropped"), BEAT_KEYS, "beat_idx", "left"
    )
    with Store(shapes.sparkSession, output).commit(
        "templates", full=True
    ) as transaction:
        templates = transaction.write(
            TEMPLATES,
            shape_moments(flagged.filter("dropped_round IS NULL"), SERIES_KEYS),
        )
    return with_distance(with_template(flagged, templates)).select(
        *BEAT_KEYS, "beat_type", "dropped_round", "distance"
    )


def _drop_outliers_local(shapes: DataFrame) -> DataFrame:
    with_beat_arrays = shapes.withColumn("beats", array("beat_idx"))
    return map_groups(
        with_beat_arrays,
        SERIES_KEYS,
        ["beat_idx"],
        _drop_outliers,
        "beat_idx bigint, dropped_round int",
    )


def _drop_outliers(beats, shape):
    shapes = shape.reshape(len(beats), -1)
    for iteration in count(1):
        distances = np.linalg.norm(shapes - shapes.mean(axis=0), axis=1)
        is_outlier = distances > _DISTANCE_EPSILON + OUTLIER_FACTOR * np.median(
            distances
        )
        if not is_outlier.any():
            return
        yield from ((beat_idx, iteration) for beat_idx in beats[is_outlier])
        beats, shapes = beats[~is_outlier], shapes[~is_outlier]


def _drop_outliers_distributed(remaining: DataFrame) -> DataFrame:
    dropped = None
    for iteration in count(1):
        distances = with_distance(
            with_template(remaining, shape_moments(remaining, SERIES_KEYS))
        )
        distances = materialize(distances, "distances")
        medians = exact_median(
            distances.withColumn("distances", array("distance")),
            SERIES_KEYS,
            "beat_idx",
            "distances",
        )
        is_outlier = col("distance") > _DISTANCE_EPSILON + OUTLIER_FACTOR * col(
            "median"
        )
        outliers = salted_join(distances, medians, SERIES_KEYS, "beat_idx").filter(
            is_outlier
        )
        outliers = materialize(
            outliers.select(*BEAT_KEYS, lit(iteration).alias("dropped_round")),
            "outliers",
        )
        dropped = outliers if dropped is None else dropped.unionByName(outliers)
        if outliers.isEmpty():
            return dropped
        unconverged = remaining.join(
            outliers.select(SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
        )
        remaining = materialize(
            unconverged.join(outliers, BEAT_KEYS, "left_anti"), "remaining"
        )
