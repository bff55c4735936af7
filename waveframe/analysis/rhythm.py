"""Rhythm metrics derived from annotations alone: RR intervals, heart rate variability and ventricular runs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    sin,
    stddev_samp,
    try_subtract,
    when,
)

from waveframe.functions.columns import rms
from waveframe.model import BEAT_WIDTH, RECORD_KEYS
from waveframe.operators.annotations import (
    deduplicate_annotations,
    drop_first_annotation,
    filter_beats,
)
from waveframe.operators.joins import salted_join
from waveframe.operators.ordering import with_lookback_columns, sum_before
from waveframe.operators.quantiles import approx_percentiles
from waveframe.operators.records import get_valid_sample_rates

# Annotation symbols for beats of ventricular origin.
VENTRICULAR_SYMBOLS = ("V", "r", "E")

# Normal-to-normal (NN) intervals outside this range, in milliseconds, are treated as artefacts.
PLAUSIBLE_RR_RANGE_MS = (300, 2000)

# The spectrum uses five-minute windows. Bands are harmonic ranges: 0.04 to 0.15 Hz (LF) and 0.15 to 0.4 Hz (HF).
SPECTRUM_WINDOW_S = 300
SPECTRUM_BANDS = {"lf_power": (12, 44), "hf_power": (45, 120)}
_MIN_SPECTRUM_INTERVALS = 4

RR_PERCENTILES = (5, 25, 50, 75, 95)


def normal_intervals(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plausible intervals between consecutive N beats, in ``ms``, at the ``time_s`` of the second beat.

    ``change_ms`` is the difference from the previous interval, or null if that is not a plausible NN interval.
    """

    def build_interval_columns(window: WindowSpec) -> dict[str, Column]:
        current, lag1, lag2 = (
            lag(expr("if(beat_type = 'N', r_idx, NULL)"), n).over(window)
            for n in range(3)
        )
        return {
            "length": try_subtract(current, lag1),
            "previous": try_subtract(lag1, lag2),
        }

    def to_ms(samples_expr: str) -> Column:
        return expr(f"({samples_expr}) * 1000D / sample_rate_hz")

    beats = _join_sample_rate(
        filter_beats(deduplicate_annotations(annotations)),
        get_valid_sample_rates(catalog),
        annotations,
    )
    intervals = with_lookback_columns(
        beats, RECORD_KEYS, "ann_idx", 2, build_interval_columns
    )
    return intervals.filter(to_ms("length").between(*PLAUSIBLE_RR_RANGE_MS)).select(
        "record_id",
        expr("r_idx / sample_rate_hz AS time_s"),
        to_ms("length").alias("ms"),
        # Subtract integer sample counts before converting, so a change of exactly 50 ms has no rounding error.
        when(
            to_ms("previous").between(*PLAUSIBLE_RR_RANGE_MS),
            to_ms("length - previous"),
        ).alias("change_ms"),
    )


def heart_rate_variability(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the standard time-domain HRV metrics per record: mean NN interval, SDNN, RMSSD and pNN50."""
    return (
        normal_intervals(annotations, catalog)
        .groupBy(RECORD_KEYS)
        .agg(
            count("*").alias("n_intervals"),
            avg("ms").alias("mean_ms"),
            stddev_samp("ms").alias("sdnn_ms"),
            rms("change_ms").alias("rmssd_ms"),
            expr("avg(double(abs(change_ms) > 50)) AS pnn50"),
        )
    )


def rr_spectrum(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the low- and high-frequency power of the NN intervals per five-minute window, using a non-uniform DFT."""
    keys = ["record_id", "window_idx"]
    harmonics = [
        harmonic
        for first, last in SPECTRUM_BANDS.values()
        for harmonic in range(first, last + 1)
    ]
    terms = normal_intervals(annotations, catalog).selectExpr(
        "*",
        f"floor(time_s / {SPECTRUM_WINDOW_S}) AS window_idx",
        f"explode(array{tuple(harmonics)}) AS harmonic",
    )
    angle = expr(f"harmonic * (time_s - window_idx * {SPECTRUM_WINDOW_S})") * (
        math.tau / SPECTRUM_WINDOW_S
    )
    power = 2 * (covar_pop("ms", cos(angle)) ** 2 + covar_pop("ms", sin(angle)) ** 2)
    spectrum = terms.groupBy(*keys, "harmonic").agg(
        count("*").alias("n_intervals"), power.alias("power")
    )
    band_powers = (
        F.sum(when(col("harmonic").between(*band), col("power"))).alias(name)
        for name, band in SPECTRUM_BANDS.items()
    )
    return (
        spectrum.filter(col("n_intervals") >= _MIN_SPECTRUM_INTERVALS)
        .groupBy(*keys, "n_intervals")
        .agg(*band_powers)
    )


def ventricular_runs(annotations: DataFrame) -> DataFrame:
    """Find the maximal runs of two or more consecutive ventricular beats. Non-beat annotations do not break a run."""
    is_ventricular = col("beat_type").isin(*VENTRICULAR_SYMBOLS)
    beats = filter_beats(deduplicate_annotations(annotations))
    # Gaps and islands: beats in the same run share the same count of preceding non-ventricular beats.
    ventricular_beats = sum_before(
        beats, RECORD_KEYS, "ann_idx", (~is_ventricular).cast("int"), "run"
    ).filter(is_ventricular)
    runs = ventricular_beats.groupBy("record_id", "run").agg(
        F.min("ann_idx").alias("first_ann_idx"),
        F.max("ann_idx").alias("last_ann_idx"),
        count("*").alias("n_beats"),
        try_subtract(max_by("r_idx", "ann_idx"), min_by("r_idx", "ann_idx")).alias(
            "span_samples"
        ),
    )
    return runs.filter("n_beats > 1").drop("run")


def choose_beat_width(
    annotations: DataFrame, catalog: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Compute exact percentiles of the RR interval in samples and count the beats exceeding ``width``, per sample rate."""
    beats = _join_sample_rate(
        filter_beats(drop_first_annotation(annotations)).filter("rr > 0"),
        catalog,
        annotations,
    )
    # Wrap the sample rate in a struct to make it a null-safe join key.
    beats = beats.selectExpr("struct(sample_rate_hz) AS rate", "record_id", "rr")
    totals = beats.groupBy("rate").agg(
        count_distinct("record_id").alias("n_records"), count("*").alias("n_beats")
    )
    histogram = sum_before(
        beats.groupBy("rate", "rr").count(), ["rate"], "rr", col("count"), "shorter"
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(if(100 * (shorter + count) >= {percent} * n_beats, rr, NULL))"
        )

    return (
        histogram.join(totals, "rate")
        .groupBy("rate.sample_rate_hz", "n_records", "n_beats")
        .agg(
            percentile(50).alias("median_rr"),
            percentile(99).alias("p99_rr"),
            F.max("rr").alias("max_rr"),
            expr(f"sum(if(rr > {width}, count, 0)) AS n_over_width"),
        )
    )


def approx_rr_quantiles(
    annotations: DataFrame,
    catalog: DataFrame,
    beat_classes: DataFrame,
    percents: Sequence[int] = RR_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of the RR interval in milliseconds, per beat class across all records."""
    beats = _join_sample_rate(
        deduplicate_annotations(annotations).filter("rr > 0"),
        get_valid_sample_rates(catalog),
        annotations,
    )
    intervals = beats.join(beat_classes, "beat_type").selectExpr(
        "beat_class", "1000D * rr / sample_rate_hz AS rr_ms"
    )
    return approx_percentiles(
        intervals, ["beat_class"], "rr_ms", percents, count="n_beats"
    )


def beat_type_census(annotations: DataFrame, beat_classes: DataFrame) -> DataFrame:
    """Count annotations by symbol, by class and overall. ``n_withheld`` counts those in records failing symbol validation."""
    counts = (
        drop_first_annotation(annotations).groupBy("record_id", "beat_type").count()
    )
    counts = counts.join(beat_classes, "beat_type", "left")
    validation_flags = counts.groupBy(RECORD_KEYS).agg(
        expr("bool_or(beat_class IS NULL) AS fails")
    )
    counts = counts.join(validation_flags, RECORD_KEYS).fillna(
        {"beat_class": "non_beat"}
    )
    agg_exprs = [
        expr("coalesce(sum(count), 0) AS n_annotations"),
        count_distinct("record_id").alias("n_records"),
        expr("coalesce(sum(if(fails, count, 0)), 0) AS n_withheld"),
    ]
    grain = expr("if(grouping(beat_type) = 0, 'symbol', 'class') AS grain")
    symbol_keys = ["beat_class", "beat_type"]
    subtotals = counts.groupingSets([symbol_keys, ["beat_class"]], *symbol_keys).agg(
        grain, *agg_exprs
    )
    summary = subtotals.unionByName(
        counts.agg(lit("all").alias("grain"), *agg_exprs), allowMissingColumns=True
    )
    return summary.select(
        "grain", "beat_class", "beat_type", "n_annotations", "n_records", "n_withheld"
    )


def _join_sample_rate(
    beats: DataFrame, catalog: DataFrame, annotations: DataFrame
) -> DataFrame:
    return salted_join(
        beats,
        catalog.select("record_id", "sample_rate_hz"),
        RECORD_KEYS,
        "ann_idx",
        source=annotations,
    )
