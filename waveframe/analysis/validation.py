"""Data quality checks for samples, annotations and the catalog, intended to run before a job."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    zeroifnull,
)

from waveframe.functions.arrow import map_rows
from waveframe.functions.columns import (
    first_matching_condition,
    is_beat,
    is_finite,
    matching_condition_names,
)
from waveframe.model import BEAT_WIDTH, LEAD_COLUMNS, RECORD_KEYS
from waveframe.operators.annotations import deduplicate_annotations
from waveframe.operators.ordering import with_lag
from waveframe.operators.positions import (
    PAGE_KEYS,
    page_index,
    bitmap_bit,
    bitmap_word_index,
    build_presence_bitmap,
)
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Store, Table
from waveframe.tuning import get_tuning_config

QUARANTINE = Table(
    "quarantine",
    "record_id bigint, sample_idx bigint, time_s double, voltage_lead1 double, voltage_lead2 double, "
    "reasons array<string>",
)
_SAMPLE_FAULTS = ("bad_time", "bad_lead1", "bad_lead2", "time_not_rising")


def find_invalid_samples(signals: DataFrame) -> DataFrame:
    """Return deduplicated rows with a null or non-finite value or a non-increasing time, with all their ``reasons``."""
    value_columns = ["time_s", *LEAD_COLUMNS.values()]
    stalls = materialize(find_clock_stalls(signals), "stalls").withColumn(
        "stalls", lit(True)
    )
    fault_conditions = dict(
        zip(
            _SAMPLE_FAULTS,
            [*(~is_finite(name) for name in value_columns), col("stalls")],
        )
    )
    invalid_samples = signals.join(stalls, ["record_id", "sample_idx"], "left").filter(
        greatest(*fault_conditions.values())
    )
    deduplicated = invalid_samples.select(
        "record_id", "sample_idx", *value_columns, "stalls"
    ).dropDuplicates(["record_id", "sample_idx"])
    return deduplicated.withColumn(
        "reasons", matching_condition_names(fault_conditions)
    ).drop("stalls")


def find_clock_stalls(signals: DataFrame) -> DataFrame:
    """Return the samples whose timestamp is not greater than the previous finite timestamp.

    Each page of samples is checked independently; a window over one row per page then checks the page boundaries.
    """
    timestamps = signals.filter(is_finite("time_s")).withColumn(
        "page", page_index(signals, "sample_idx")
    )
    timestamps = timestamps.select(*PAGE_KEYS, "sample_idx", "time_s")
    # Only heavy duplication can make a page oversized, and only then is deduplication worth an extra shuffle.
    if (
        not timestamps.groupBy(PAGE_KEYS)
        .count()
        .filter(col("count") > 4 * get_tuning_config(signals).page_samples)
        .isEmpty()
    ):
        timestamps = timestamps.distinct()
    page_arrays = timestamps.groupBy(PAGE_KEYS).agg(
        *(collect_list(name).alias(name) for name in ("sample_idx", "time_s"))
    )
    pages = map_rows(
        page_arrays,
        _find_page_stalls,
        "first_idx bigint, t_first double, t_last double, inner array<bigint>",
    )
    is_boundary_stall = col("t_first") <= lag("t_last").over(
        Window.partitionBy(RECORD_KEYS).orderBy("page")
    )
    boundary_stalls = (
        pages.withColumn("stalls", is_boundary_stall)
        .filter("stalls")
        .select("record_id", "first_idx")
    )
    return pages.select("record_id", explode("inner").alias("sample_idx")).union(
        boundary_stalls
    )


def validate_signals(signals: DataFrame, quarantine: str) -> DataFrame:
    """Count duplicate, missing and invalid samples per record, and write invalid rows to the ``quarantine`` directory.

    A record is ``ok`` if it has no missing or invalid samples; duplicates alone do not fail validation.
    """
    with Store(signals.sparkSession, quarantine).commit(
        "validate", full=True
    ) as transaction:
        invalid_samples = transaction.write(QUARANTINE, find_invalid_samples(signals))
    count_columns = [f"n_{fault}" for fault in _SAMPLE_FAULTS]
    fault_counts = invalid_samples.groupBy(RECORD_KEYS).agg(
        *(
            count_if(array_contains("reasons", fault)).alias(name)
            for fault, name in zip(_SAMPLE_FAULTS, count_columns)
        )
    )
    n_samples = F.sum(bit_count("bits"))
    sample_counts = (
        build_presence_bitmap(signals)
        .groupBy(RECORD_KEYS)
        .agg(
            n_samples.alias("n_samples"),
            (F.sum("n_rows") - n_samples).alias("n_repeats"),
            (F.max("high") - F.min("low") - n_samples + 1).alias("n_lost"),
        )
    )
    report = sample_counts.join(fault_counts, RECORD_KEYS, "left").fillna(
        0, count_columns
    )
    return report.withColumn("ok", greatest("n_lost", *count_columns) == 0)


def validate_annotations(
    annotations: DataFrame, signals: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Return one row per annotation and detected ``problem``; valid annotations produce no rows."""
    enriched = with_lag(
        deduplicate_annotations(annotations),
        RECORD_KEYS,
        "ann_idx",
        "r_idx",
        "previous",
    )
    enriched = enriched.select("*", bitmap_word_index("r_idx")).join(
        build_presence_bitmap(signals), ["record_id", "word"], "left"
    )
    problem_conditions = {
        "not_a_beat": ~is_beat(),
        "bad_position": expr("r_idx IS NULL OR r_idx < 0"),
        "bad_length": expr("rr IS NULL OR rr < 1"),
        "too_long": col("rr") > width,
        "no_sample": zeroifnull("bits").bitwiseAND(bitmap_bit("r_idx")) == 0,
        "out_of_order": expr("r_idx <= previous"),
    }
    return enriched.select(
        "record_id",
        "ann_idx",
        explode(matching_condition_names(problem_conditions)).alias("problem"),
    )


def reconcile_catalog(
    catalog: DataFrame, signals: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Return sample and annotation counts for every known record, with a ``status`` showing if a run would process it."""
    sample_counts = build_presence_bitmap(signals).selectExpr(
        "record_id", "bit_count(bits) AS samples"
    )
    annotation_counts = (
        annotations.select("record_id", "ann_idx")
        .distinct()
        .selectExpr("record_id", "1 AS marks")
    )
    catalog_entries = catalog.selectExpr("record_id", "1 AS listed")
    combined = (
        sample_counts.unionByName(annotation_counts, allowMissingColumns=True)
        .unionByName(catalog_entries, allowMissingColumns=True)
        .fillna(0)
    )
    status_conditions = {
        "uncatalogued": F.sum("listed") == 0,
        "no_signal": F.sum("samples") == 0,
        "no_annotations": F.sum("marks") == 0,
        "no_beats": F.sum("marks") == 1,
    }
    return combined.groupBy(RECORD_KEYS).agg(
        F.sum("samples").alias("n_samples"),
        F.sum("marks").alias("n_annotations"),
        first_matching_condition(status_conditions, "ready").alias("status"),
    )


def _find_page_stalls(sample_idx, time_s):
    positions, row_indices = np.unique(sample_idx, return_index=True)
    times = time_s[row_indices]
    yield positions[0], times[0], times[-1], positions[1:][times[1:] <= times[:-1]]
