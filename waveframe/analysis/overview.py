"""Downsample long series into a min-max pyramid for browsing at multiple zoom levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    max_by,
    min_by,
    posexplode,
    shiftright,
)

from waveframe.model import SERIES_KEYS
from waveframe.operators.series import clean_samples

FINEST_BUCKET_S = 0.125

# The bucket size at each level is FINEST_BUCKET_S * 2 ** level: 0.125, 1, 8 and 64 seconds.
ZOOM_LEVELS = (0, 3, 6, 9)


def waveform_overview(
    signals: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute min, max, first and last voltage per series, zoom level and bucket by rolling up the finest buckets."""
    finest_buckets = (
        clean_samples(signals)
        .groupBy(*SERIES_KEYS, floor(col("time_s") / FINEST_BUCKET_S).alias("fine"))
        .agg(
            count("*").alias("n_samples"),
            F.min("voltage").alias("lowest"),
            F.max("voltage").alias("highest"),
            min_by("voltage", "time_s").alias("first"),
            max_by("voltage", "time_s").alias("last"),
        )
    )
    zoom_buckets = posexplode(
        array(*(shiftright("fine", level) for level in zoom_levels))
    ).alias("zoom", "bucket_idx")
    return (
        finest_buckets.select("*", zoom_buckets)
        .groupBy(*SERIES_KEYS, "zoom", "bucket_idx")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.min("lowest").alias("min_voltage"),
            F.max("highest").alias("max_voltage"),
            min_by("first", "fine").alias("first_voltage"),
            max_by("last", "fine").alias("last_voltage"),
        )
    )
