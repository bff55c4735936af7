"""Incrementally maintain baseline-corrected and resampled copies of each series as its samples arrive.

Cleaned chunks are kept in a table rather than in the state store, since samples can arrive arbitrarily late.
Each micro-batch is merged into the time buckets it affects, and the batch operators are then rerun over
only the range that depends on those buckets.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from waveframe.functions.columns import is_finite
from waveframe.model import LEAD_COLUMNS, RECORD_KEYS, SERIES_KEYS
from waveframe.operators.joins import broadcast_if_small
from waveframe.operators.resample import MAX_GAP_S, explode_ticks, resample_to_rate
from waveframe.operators.series import (
    CHUNK_SUMMARY_COLUMNS,
    CHUNK_SUMMARY_SCHEMA,
    SAMPLE_ARRAY_COLUMNS,
    SAMPLE_ARRAYS_SCHEMA,
    build_clean_chunks,
    explode_samples,
    compute_chunk_layout,
    attach_chunk_layout,
    time_bucket,
)
from waveframe.operators.wavelet import block_samples, filter_chunks, halo_samples
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Transaction, Store, Table
from waveframe.streaming.sink import commit_batches
from waveframe.tuning import get_tuning_config

_BUCKET_KEYS = ["record_id", "bucket"]
_BUCKET_SCHEMA = "record_id bigint, bucket bigint, lead_no int"

CHUNKS = Table(
    "chunks",
    f"{_BUCKET_SCHEMA}, {CHUNK_SUMMARY_SCHEMA}, {SAMPLE_ARRAYS_SCHEMA}",
    _BUCKET_KEYS,
    along="bucket",
)
# Summaries of each series' trailing chunks, and the number of samples that precede them.
TAILS = Table(
    "tails", f"{_BUCKET_SCHEMA}, {CHUNK_SUMMARY_SCHEMA}, skipped bigint", RECORD_KEYS
)
FILTERED = Table(
    "filtered",
    f"record_id bigint, lead_no int, start bigint, {SAMPLE_ARRAYS_SCHEMA}",
    [*SERIES_KEYS, "start"],
)
TICKS = Table(
    "ticks",
    f"{_BUCKET_SCHEMA}, tick array<bigint>, voltage array<double>",
    _BUCKET_KEYS,
)


def start_remove_baseline(
    signals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish baseline-corrected samples, and update them when later samples change the result.

    For samples that arrive in order or up to about one block late, the cost is independent of record length.
    """
    settings = {
        "bucket_seconds": get_tuning_config(signals).bucket_seconds,
        "block_samples": block_samples(signals),
    }
    Store(signals.sparkSession, folder).pin(
        **settings, tail_samples=_tail_sample_count(signals)
    )
    return commit_batches(
        signals, folder, _update_filtered, every, compact=[CHUNKS, TAILS, FILTERED]
    )


def read_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return explode_samples(Store(spark, folder).read(FILTERED), SERIES_KEYS)


def start_resample(
    signals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish ticks resampled to the common rate, and upsert them when late samples fill a gap."""
    Store(signals.sparkSession, folder).pin(
        bucket_seconds=get_tuning_config(signals).bucket_seconds
    )
    return commit_batches(
        signals, folder, _update_ticks, every, compact=[CHUNKS, TICKS]
    )


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return explode_ticks(Store(spark, folder).read(TICKS))


def _merge_chunks(batch: DataFrame, draft: Transaction) -> DataFrame:
    """Merge the batch into the affected buckets and return summaries of the rewritten chunks."""
    affected_buckets_df = (
        batch.filter(is_finite("time_s"))
        .select("record_id", time_bucket(batch).alias("bucket"))
        .distinct()
    )
    voltage_exprs = (
        f"if(lead_no = {lead_no}, voltage, NULL) AS {name}"
        for lead_no, name in LEAD_COLUMNS.items()
    )
    existing_df = explode_samples(
        draft.read(CHUNKS, among=affected_buckets_df), SERIES_KEYS
    )
    existing_df = existing_df.selectExpr(
        "record_id", "sample_idx", "time_s", *voltage_exprs
    )
    return draft.write(
        CHUNKS, build_clean_chunks(batch.select(existing_df.columns).union(existing_df))
    ).drop(*SAMPLE_ARRAY_COLUMNS)


def _update_filtered(batch: DataFrame, draft: Transaction) -> None:
    layout_df = materialize(
        _compute_incremental_layout(_merge_chunks(batch, draft), draft), "layout"
    )
    series_window = Window.partitionBy(SERIES_KEYS)
    tails_df = layout_df.filter(
        f"start + size > n_samples - {_tail_sample_count(batch)}"
    )
    draft.write(
        TAILS,
        tails_df.select(
            *SERIES_KEYS,
            "bucket",
            "outline.*",
            F.min("start").over(series_window).alias("skipped"),
        ),
    )

    first_change = F.min(when(expr("bucket >= first_changed"), col("start"))).over(
        series_window
    )
    required_chunks_df = (
        layout_df.withColumn("first_change", first_change)
        .selectExpr(
            "* EXCEPT (outline, first_changed, first_change)",
            f"{_first_stale_block_sql(batch)} AS stale",
        )
        .filter(f"start + size > stale - {halo_samples()}")
    )
    samples_df = draft.read(
        CHUNKS, among=required_chunks_df.select(_BUCKET_KEYS)
    ).select(*SERIES_KEYS, "t_first", *SAMPLE_ARRAY_COLUMNS)
    with_layout_df = samples_df.join(
        broadcast_if_small(required_chunks_df.drop("bucket"), "shuffle_hash"),
        [*SERIES_KEYS, "t_first"],
    )
    draft.write(FILTERED, filter_chunks(with_layout_df, only=expr("start >= stale")))


def _compute_incremental_layout(
    updated_chunks_df: DataFrame, draft: Transaction
) -> DataFrame:
    """Compute the layout, summary (``outline``) and ``first_changed`` bucket of updated records, as far back as needed.

    Offsets are derived from the stored tails. All of a record's chunk summaries are read only if a change affects
    data before its tails.
    """
    changed_records_df = updated_chunks_df.groupBy(RECORD_KEYS).agg(
        F.min("bucket").alias("first_changed")
    )
    tails_df = draft.read(TAILS, among=changed_records_df.select(RECORD_KEYS))
    first_change = expr(
        "skipped + sum(if(bucket < first_changed, size, 0)) AS first_change"
    )
    change_offsets_df = (
        tails_df.join(changed_records_df, RECORD_KEYS)
        .groupBy(*SERIES_KEYS, "skipped")
        .agg(first_change)
    )
    late_records_df = change_offsets_df.filter(
        f"skipped > greatest({_first_stale_block_sql(updated_chunks_df)} - {halo_samples()}, 0)"
    ).select(RECORD_KEYS)

    recent_df = tails_df.join(updated_chunks_df, _BUCKET_KEYS, "left_anti").unionByName(
        updated_chunks_df, allowMissingColumns=True
    )
    full_history_df = draft.read(CHUNKS, among=late_records_df).select(
        updated_chunks_df.columns
    )
    summaries_df = recent_df.join(
        late_records_df, RECORD_KEYS, "left_anti"
    ).unionByName(full_history_df, allowMissingColumns=True)
    layout_df = compute_chunk_layout(
        summaries_df.join(changed_records_df, RECORD_KEYS).withColumn(
            "outline", struct(*CHUNK_SUMMARY_COLUMNS)
        ),
        SERIES_KEYS,
    )
    layout_df = layout_df.withColumn(
        "skipped",
        F.max(coalesce("skipped", lit(0))).over(Window.partitionBy(SERIES_KEYS)),
    )
    shifted_columns = {
        name: col(name) + col("skipped") for name in ("start", "n_samples")
    }
    return layout_df.withColumns(shifted_columns).drop("skipped", "t_start")


def _first_stale_block_sql(df: DataFrame) -> str:
    """Return SQL for the ``start`` of the first block invalidated by a change at offset ``first_change``.

    An in-order sample only affects the series' last blocks. A late sample shifts all subsequent samples relative to
    the wavelet grid, which invalidates every block from that point on.
    """
    block_size = block_samples(df)
    return f"(first_change - {halo_samples()}) div {block_size} * {block_size}"


def _tail_sample_count(df: DataFrame) -> int:
    """Return the tail length needed to recompute all blocks affected by a change within one block of the end."""
    return 2 * (block_samples(df) + halo_samples())


def _update_ticks(batch: DataFrame, draft: Transaction) -> None:
    updated_chunks_df = _merge_chunks(batch, draft)
    max_gap_buckets = math.ceil(MAX_GAP_S / get_tuning_config(batch).bucket_seconds)

    def expand_buckets(before: int, after: int) -> DataFrame:
        return updated_chunks_df.selectExpr(
            "record_id",
            f"explode(sequence(bucket - {before}, bucket + {after})) AS bucket",
        )

    # A chunk's ticks extend to the next chunk's first sample, so a change invalidates preceding buckets and needs the
    # following ones as input. More distant buckets are beyond the maximum interpolation gap.
    series_df = attach_chunk_layout(
        draft.read(CHUNKS, among=expand_buckets(max_gap_buckets, max_gap_buckets)),
        SERIES_KEYS,
    )
    draft.write(
        TICKS,
        resample_to_rate(
            series_df.join(
                broadcast_if_small(expand_buckets(max_gap_buckets, 0)),
                _BUCKET_KEYS,
                "left_semi",
            )
        ),
    )
