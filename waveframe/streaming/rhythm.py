"""Incremental reports on the annotation stream: the beat symbol audit and the heart rate.

Both are streaming aggregations whose changed rows are upserted.
There is only about one annotation per 200 samples, so ``dropDuplicates`` can afford to keep all of them in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from waveframe.functions.columns import is_beat
from waveframe.model import RECORD_KEYS
from waveframe.operators.joins import stream_lookup_join
from waveframe.operators.records import get_valid_sample_rates
from waveframe.sources.versions import Store, Table
from waveframe.streaming.sink import commit_batches, commit_totals

# Heart rate uses one-minute windows that slide every 15 seconds, in record-relative time.
RATE_WINDOW_S = 60
RATE_SLIDE_S = 15

# RR intervals outside this range, in seconds, are treated as artefacts.
PLAUSIBLE_RR_RANGE_S = (0.25, 10.0)

AUDIT = Table(
    "audit",
    "record_id bigint, dropped_ann_idx bigint, n_beats bigint, n_valid bigint, ok boolean",
    RECORD_KEYS,
)
WINDOW_TOTALS = Table(
    "running_window_totals",
    "record_id bigint, window_start_s bigint, n_beats bigint, total_s double, longest_rr_s double",
    ["record_id", "window_start_s"],
)


def start_beat_audit(
    annotations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the beat symbol audit. Each record's lowest ``ann_idx`` is excluded until a lower one arrives."""
    deduped_df = annotations.withColumn("valid", is_beat()).dropDuplicates(
        ["record_id", "ann_idx"]
    )
    audit_df = deduped_df.groupBy(RECORD_KEYS).agg(
        F.min("ann_idx").alias("dropped_ann_idx"),
        expr("count(*) - 1 AS n_beats"),
        expr("count_if(valid) - bigint(min_by(valid, ann_idx)) AS n_valid"),
    )
    audit_df = audit_df.selectExpr("*", "n_beats > 0 AND n_beats = n_valid AS ok")
    return commit_batches(
        audit_df,
        folder,
        lambda batch, draft: draft.write(AUDIT, batch),
        every,
        "update",
        compact=[AUDIT],
    )


def read_beat_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(AUDIT)


def start_heart_rate(
    annotations: DataFrame, catalog: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the heart rate and longest RR interval for each sliding window."""
    deduped_df = annotations.filter(
        is_beat() & col("r_idx").isNotNull()
    ).dropDuplicates(["record_id", "ann_idx"])
    beats_df = stream_lookup_join(
        deduped_df, get_valid_sample_rates(catalog), RECORD_KEYS, "ann_idx"
    )
    return commit_totals(
        _aggregate_window_totals(beats_df), folder, WINDOW_TOTALS, every
    )


def read_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    return (
        Store(spark, folder)
        .read(WINDOW_TOTALS)
        .selectExpr(
            "record_id",
            "window_start_s",
            "n_beats",
            "60 / (total_s / n_beats) AS heart_rate_bpm",
            "longest_rr_s",
        )
    )


def _aggregate_window_totals(beats_df: DataFrame) -> DataFrame:
    last_start_sql = f"floor(r_idx / sample_rate_hz / {RATE_SLIDE_S}) * {RATE_SLIDE_S}"
    window_starts_sql = f"sequence({last_start_sql} - {RATE_WINDOW_S - RATE_SLIDE_S}, {last_start_sql}, {RATE_SLIDE_S})"
    valid_beats_df = beats_df.withColumn("rr_s", expr("rr / sample_rate_hz")).filter(
        col("rr_s").between(*PLAUSIBLE_RR_RANGE_S)
    )
    windowed_df = valid_beats_df.selectExpr(
        "record_id", f"explode({window_starts_sql}) AS window_start_s", "rr_s"
    )
    return windowed_df.groupBy(*WINDOW_TOTALS.key).agg(
        count("*").alias("n_beats"),
        F.sum("rr_s").alias("total_s"),
        F.max("rr_s").alias("longest_rr_s"),
    )
