"""Join the annotation stream with the sample stream, and publish each beat once all its samples have arrived."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from waveframe.functions.arrow import map_rows
from waveframe.functions.columns import finite_or_null, explode_lead_voltages, rms
from waveframe.model import LEAD_COLUMNS, RECORD_KEYS
from waveframe.operators.joins import salted_join
from waveframe.operators.positions import (
    PAGE_KEYS,
    RANGE_COLUMNS,
    RUN_COLUMNS,
    RUN_KEY_SCHEMA,
    cut_overlap,
    find_runs,
    join_overlapping_ranges,
    page_index,
    explode_pages,
    with_sample_range,
)
from waveframe.operators.series import explode_samples
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Transaction, Store, Table
from waveframe.streaming.arrivals import first_arrivals
from waveframe.streaming.sink import cached, commit_batches, tagged_union
from waveframe.tuning import get_tuning_config

_ANNOTATION_COLUMNS = ["record_id", "ann_idx", "beat_type", *RANGE_COLUMNS]
_ANNOTATION_SCHEMA = "record_id bigint, ann_idx bigint, beat_type string, first_sample bigint, last_sample bigint"
_RUN_SCHEMA = (
    f"{RUN_KEY_SCHEMA}, voltage_lead1 array<double>, voltage_lead2 array<double>"
)
_ANNOTATION_LENGTH_SQL = "last_sample - first_sample + 1"

RUNS = Table("runs", f"record_id bigint, {_RUN_SCHEMA}", along="page")
# Annotations are stored once per page they overlap. The rare ones too long to explode go in a separate table.
ANNOTATIONS = Table("marks", f"{_ANNOTATION_SCHEMA}, page bigint", along="page")
LONG_ANNOTATIONS = Table("long_marks", _ANNOTATION_SCHEMA)
BEATS = Table(
    "beats",
    "record_id bigint, lead_no int, ann_idx bigint, beat_type string, "
    "n_finite bigint, min_voltage double, max_voltage double, voltage_rms double",
)


def start_segment_beats(
    signals: DataFrame, annotations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish each annotation's unfiltered voltage statistics once, in the micro-batch that completes it.

    Either stream may lag the other indefinitely. A stream-stream join would have to keep every sample in state, so
    samples are buffered in a table of packed runs instead. Each batch reads only the pages it affects.
    """
    Store(signals.sparkSession, folder).pin(
        page_samples=get_tuning_config(signals).page_samples
    )
    samples_df = first_arrivals(
        signals.select("record_id", "sample_idx", *LEAD_COLUMNS.values())
    )
    deduped_annotations_df = (
        with_sample_range(annotations)
        .select(_ANNOTATION_COLUMNS)
        .dropDuplicates(["record_id", "ann_idx"])
    )
    events_df = tagged_union(sample=samples_df, mark=deduped_annotations_df)
    return commit_batches(
        events_df,
        folder,
        _update_beats,
        every,
        compact=[RUNS, ANNOTATIONS, LONG_ANNOTATIONS, BEATS],
    )


def read_complete_beats(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(BEATS)


def _update_beats(batch: DataFrame, draft: Transaction) -> None:
    """Write beats for complete annotations that are new or have a new sample. Relies on deduplicated input."""
    config = get_tuning_config(batch)
    split_runs = partial(_split_batch_into_runs, page_samples=config.page_samples)
    annotations_df = batch.filter("source = 'mark'")
    is_long = expr(f"{_ANNOTATION_LENGTH_SQL} > {config.block_samples}")
    with cached(batch):
        new_runs_df = draft.write(
            RUNS,
            map_rows(
                batch.filter("source = 'sample'"), split_runs, _RUN_SCHEMA, RECORD_KEYS
            ),
        )
        new_annotations_df = draft.write(
            ANNOTATIONS, explode_pages(annotations_df.filter(~is_long))
        ).select(_ANNOTATION_COLUMNS)
        new_long_annotations_df = draft.write(
            LONG_ANNOTATIONS, annotations_df.filter(is_long)
        )

    changed_pages_df = new_runs_df.select(PAGE_KEYS).distinct()
    pending_df = draft.read(ANNOTATIONS, among=changed_pages_df)
    long_annotations_df = draft.read(
        LONG_ANNOTATIONS,
        among=changed_pages_df.select(RECORD_KEYS)
        .union(new_long_annotations_df.select(RECORD_KEYS))
        .distinct(),
    )
    if not long_annotations_df.isEmpty():
        candidates_df = (
            _find_overlapping_annotations(new_runs_df, long_annotations_df)
            .union(new_long_annotations_df)
            .distinct()
        )
        completable_df = materialize(
            _filter_completable_annotations(candidates_df, draft), "long-marks"
        )
        pending_df = pending_df.union(explode_pages(completable_df))
        new_annotations_df = new_annotations_df.union(
            completable_df.intersect(new_long_annotations_df)
        )
    affected_df = (
        join_overlapping_ranges(
            new_runs_df.select(*PAGE_KEYS, *RUN_COLUMNS), pending_df
        )
        .select(_ANNOTATION_COLUMNS)
        .union(new_annotations_df)
        .distinct()
    )
    affected_df = materialize(explode_pages(affected_df), "marks")

    runs_df = draft.read(RUNS, among=affected_df.select(PAGE_KEYS))
    coverage_df = (
        join_overlapping_ranges(runs_df, affected_df)
        .groupBy(_ANNOTATION_COLUMNS)
        .agg(expr("sum(high - low + 1) AS covered"))
    )
    overlaps_df = join_overlapping_ranges(
        runs_df,
        explode_pages(coverage_df.filter(f"covered = {_ANNOTATION_LENGTH_SQL}")),
    )
    beat_keys = ["record_id", "ann_idx", "beat_type"]
    samples_df = explode_samples(
        overlaps_df.selectExpr(*beat_keys, *map(cut_overlap, LEAD_COLUMNS.values())),
        beat_keys,
    )
    leads_df = samples_df.select(*beat_keys, explode_lead_voltages()).withColumn(
        "voltage", finite_or_null("voltage")
    )
    beats_df = leads_df.groupBy(*beat_keys, "lead_no").agg(
        count("voltage").alias("n_finite"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        rms("voltage").alias("voltage_rms"),
    )
    draft.write(BEATS, beats_df)


def _find_overlapping_annotations(
    runs_df: DataFrame, annotations_df: DataFrame
) -> DataFrame:
    """Return the annotations that overlap their record's overall sample range in ``runs_df``."""
    bounds_df = runs_df.groupBy(RECORD_KEYS).agg(
        F.min("run_first").alias("low"), F.max("run_last").alias("high")
    )
    joined_df = salted_join(annotations_df, bounds_df, RECORD_KEYS, "ann_idx")
    return joined_df.filter("first_sample <= high AND last_sample >= low").select(
        _ANNOTATION_COLUMNS
    )


def _filter_completable_annotations(
    annotations_df: DataFrame, draft: Transaction
) -> DataFrame:
    """Drop annotations longer than their record's sample count: they are incomplete and could span excessive pages.

    Counting samples scans the record's history, so an annotation is skipped until its last page has data.
    """
    last_pages_df = annotations_df.withColumn(
        "page", page_index(annotations_df, "last_sample")
    )
    candidates_df = materialize(
        last_pages_df.join(
            draft.read(RUNS, among=last_pages_df.select(PAGE_KEYS)),
            PAGE_KEYS,
            "left_semi",
        ),
        "ended-marks",
    )
    runs_df = draft.read(RUNS, among=candidates_df.select(RECORD_KEYS))
    sample_counts_df = runs_df.groupBy(RECORD_KEYS).agg(
        expr("sum(run_last - run_first + 1) AS arrived")
    )
    return (
        salted_join(candidates_df, sample_counts_df, RECORD_KEYS, "ann_idx")
        .filter(f"{_ANNOTATION_LENGTH_SQL} <= arrived")
        .select(_ANNOTATION_COLUMNS)
    )


def _split_batch_into_runs(sample_idx, voltage_lead1, voltage_lead2, *, page_samples):
    for run_key, indices in find_runs(sample_idx, page_samples):
        yield *run_key, voltage_lead1[indices], voltage_lead2[indices]
