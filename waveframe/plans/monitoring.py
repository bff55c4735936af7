"""Hourly report for monitored recordings: beat metrics per clock hour, computed from good-quality signal only.

A second of a record is *usable* if either lead is graded good in it. A beat is *counted* if its sample falls in a
usable second. Two consecutive beats form an *RR interval* if both are counted and all signal between them is usable,
so a dropout is never mistaken for a pause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    floor,
    struct,
    timestamp_add,
    try_add,
    when,
    xxhash64,
)

from waveframe.analysis.quality import signal_quality_windows
from waveframe.functions.columns import floor_div, is_finite
from waveframe.model import RECORD_KEYS
from waveframe.operators.joins import lookup_join, bloom_prefilter
from waveframe.operators.ordering import with_row_number, with_lag
from waveframe.operators.records import prefilter_records
from waveframe.plans.output import publishing
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Store, Table
from waveframe.threads import run_in_parallel

# Shorter intervals are treated as duplicate annotations of the same beat.
MIN_RR_INTERVAL_S = 0.25
ECTOPIC_CLASSES = ("ventricular", "supraventricular")

HOURLY_REPORT = Table(
    "hourly_report",
    "record_id bigint, hour_start timestamp_ntz, n_seconds bigint, n_usable bigint, n_beats bigint, "
    "n_ventricular bigint, n_supraventricular bigint, heart_rate_bpm double, longest_interval_s double",
)

_HOUR_KEYS = ["record_id", "hour_start"]
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
# The largest offset from the epoch, in hours, that a timestamp can represent.
_MAX_EPOCH_HOUR = 2**63 // 3_600_000_000


def write_hourly_report(
    signals: DataFrame,
    annotations: DataFrame,
    catalog: DataFrame,
    beat_classes: DataFrame,
    output: str,
) -> DataFrame:
    """Publish the :func:`hourly_report` to the ``output`` folder, replacing any previous report, and read it back."""
    with publishing(
        Store(signals.sparkSession, output), "hourly-report", full=True
    ) as txn:
        return txn.write(
            HOURLY_REPORT, hourly_report(signals, annotations, catalog, beat_classes)
        )


def hourly_report(
    signals: DataFrame,
    annotations: DataFrame,
    catalog: DataFrame,
    beat_classes: DataFrame,
) -> DataFrame:
    """Aggregate seconds, beats, ectopic beats, heart rate and longest RR interval per catalogued record and hour.

    Only hours with samples are reported. Beats are the annotations whose symbol has a class, including the first
    annotation. An interval is assigned to the hour of its later beat. Seconds outside the timestamp range are grouped
    into a row with a null ``hour_start``.
    """
    signals = prefilter_records(signals, catalog)
    seconds, beats = run_in_parallel(
        lambda: materialize(_flag_usable_seconds(signals), "seconds"),
        lambda: materialize(
            _join_beat_times(
                signals, prefilter_records(annotations, catalog), beat_classes
            ),
            "timed-beats",
        ),
    )
    seconds = lookup_join(
        seconds,
        catalog.select("record_id", "started_at"),
        RECORD_KEYS,
        "second",
        "inner",
    )
    seconds = materialize(
        seconds.select("record_id", "second", "usable", _hour_start()), "seconds"
    )

    # Gaps and islands: second minus row number is constant within a run of consecutive usable seconds.
    usable_seconds = with_row_number(
        seconds.filter("usable"), RECORD_KEYS, "second", "number"
    )
    usable_seconds = usable_seconds.selectExpr(
        *_HOUR_KEYS, "second", "try_subtract(second, number) AS stretch"
    )
    beats_with_island = beats.join(
        usable_seconds, ["record_id", "second"], "left"
    ).withColumn("moment", struct("time_s", "stretch"))
    beat_pairs = with_lag(
        materialize(beats_with_island, "placed-beats"),
        RECORD_KEYS,
        "ann_idx",
        "moment",
        "previous",
    )
    elapsed = col("time_s") - col("previous.time_s")
    rr_interval = when(
        (col("stretch") == col("previous.stretch")) & (elapsed >= MIN_RR_INTERVAL_S),
        elapsed,
    )

    ectopic_counts = {
        f"n_{name}": count_if(col("beat_class") == name) for name in ECTOPIC_CLASSES
    }
    counts = {"n_beats": F.count("*"), **ectopic_counts}
    hourly_rhythm = (
        beat_pairs.filter("stretch IS NOT NULL")
        .groupBy(_HOUR_KEYS)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (60 / avg(rr_interval)).alias("heart_rate_bpm"),
            F.max(rr_interval).alias("longest_interval_s"),
        )
    )
    hourly_coverage = seconds.groupBy(_HOUR_KEYS).agg(
        F.count("*").alias("n_seconds"), count_if("usable").alias("n_usable")
    )
    hourly_metrics = hourly_coverage.unionByName(
        hourly_rhythm, allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name) for name in hourly_metrics.drop(*_HOUR_KEYS).columns
    )
    return hourly_metrics.groupBy(_HOUR_KEYS).agg(*agg_exprs).fillna(0, list(counts))


def _flag_usable_seconds(signals: DataFrame) -> DataFrame:
    seconds = signal_quality_windows(signals).groupBy(
        "record_id", col("window_idx").alias("second")
    )
    return seconds.agg(expr("bool_or(verdict = 'good') AS usable"))


def _join_beat_times(
    signals: DataFrame, annotations: DataFrame, beat_classes: DataFrame
) -> DataFrame:
    """Return each beat with its class and its sample's ``time_s`` and ``second``, which are null if unavailable."""
    annotated_samples = annotations.selectExpr(
        "record_id", "ann_idx", "r_idx AS sample_idx", "beat_type"
    )
    beats = lookup_join(
        annotated_samples,
        beat_classes.select("beat_type", "beat_class"),
        ["beat_type"],
        "ann_idx",
        "inner",
    )
    beats = materialize(beats.drop("beat_type").distinct(), "beats")
    key_hash = xxhash64("record_id", "sample_idx").alias("position")
    join_keys = ["record_id", "sample_idx"]
    # Only one sample in several hundred matches a beat, so a Bloom filter prunes the rest during the scan.
    sample_times = signals.filter(is_finite("time_s")).select(
        *join_keys, "time_s", key_hash
    )
    sample_times = (
        bloom_prefilter(sample_times, beats.select(key_hash), "position")
        .drop("position")
        .distinct()
    )
    timed_beats = (
        beats.dropna(subset="sample_idx")
        .join(sample_times, join_keys, "left")
        .withColumn("second", floor("time_s"))
    )
    return timed_beats.unionByName(
        beats.filter("sample_idx IS NULL"), allowMissingColumns=True
    )


def _hour_start() -> Column:
    """Truncate to the hour using epoch arithmetic, because Spark's truncation depends on the session time zone."""
    start_epoch_s = floor_div(
        f"timestampdiff(MICROSECOND, {_EPOCH}, started_at)", 1_000_000
    )
    epoch_hour = floor(try_add(start_epoch_s, "second") / 3600)
    return when(
        F.abs(epoch_hour) <= _MAX_EPOCH_HOUR,
        timestamp_add("HOUR", epoch_hour, expr(_EPOCH)),
    ).alias("hour_start")
