"""Normalization job: remove baseline drift, resample to a fixed number of points per beat, name the leads and write.

Each entry point runs a full refresh of its output folder and returns the output for reading. Only catalogued records
are processed. The folder's report records the outcome for each series; ``status`` is the first that applies:

================  ==========================================================================
``missing_file``  one of the record's two text files is missing
``bad_header``    one of the files is empty or lacks a required column
``no_beats``      the record has fewer than two annotations
``too_short``     the series has fewer than two samples
``signal_only``   an annotation after the first is not a beat, so no beat table is written
``complete``      both files were written
================  ==========================================================================
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from waveframe.functions.columns import first_matching_condition, explode_lead_numbers
from waveframe.model import BEAT_WIDTH, RECORD_KEYS, SERIES_KEYS
from waveframe.operators.annotations import (
    assemble_beats,
    validate_beat_symbols,
    drop_first_annotation,
    retime_beats,
)
from waveframe.operators.beats import explode_points, segment_beats, upsample_beats
from waveframe.operators.records import (
    with_lead_names,
    prefilter_records,
    filter_records,
)
from waveframe.operators.wavelet import filtered_runs, remove_baseline
from waveframe.plans.output import REPORT, NormalizedOutput, publishing, stage_files
from waveframe.sources.scratch import materialize
from waveframe.sources.text import (
    ANNOTATION_FORMAT,
    SIGNAL_FORMAT,
    ParsedFiles,
    read_folder,
)
from waveframe.sources.versions import Transaction, Store, Table
from waveframe.threads import run_in_parallel

TEXT_PROBLEMS = Table(
    "text_problems",
    "record_id bigint, file string, problem string, columns array<string>, line_idx bigint, line string",
    RECORD_KEYS,
    claims=REPORT,
)
STRETCHED_BEATS = Table(
    "stretched_beats",
    "record_id bigint, lead_no int, beat_idx bigint, beat_type string, start_time bigint, rr_interval bigint, "
    "start bigint, time_s array<double>, voltage array<double>",
)


def normalize_records(
    signals: DataFrame,
    annotations: DataFrame,
    catalog: DataFrame,
    lead_map: DataFrame,
    output: str,
    width: int = BEAT_WIDTH,
    compress: bool = False,
) -> NormalizedOutput:
    """Normalize records from stored tables. With ``compress``, the signal files are written as ``.csv.zst``."""
    with publishing(Store(signals.sparkSession, output), "normalize", full=True) as txn:
        write_records(
            txn,
            signals,
            annotations,
            catalog.select(RECORD_KEYS),
            lead_map,
            width,
            compress,
        )
    return NormalizedOutput(signals.sparkSession, output)


def normalize_text_records(
    signal_folder: str,
    annotation_folder: str,
    catalog: DataFrame,
    lead_map: DataFrame,
    output: str,
    width: int = BEAT_WIDTH,
) -> NormalizedOutput:
    """Normalize records from text files. The signal and annotation folders may be the same.

    ``output`` may be any URI the session can resolve. An unresolvable URI fails before anything is read or written.
    """
    spark = catalog.sparkSession
    store = Store(spark, output)
    signal_files, annotation_files = run_in_parallel(
        lambda: read_folder(spark, signal_folder, SIGNAL_FORMAT),
        lambda: read_folder(spark, annotation_folder, ANNOTATION_FORMAT),
    )
    with publishing(store, "normalize-text", full=True) as txn:
        write_text_records(
            txn, signal_files, annotation_files, catalog, lead_map, width
        )
    return NormalizedOutput(spark, output)


def export_beat_tables(
    annotations: DataFrame,
    catalog: DataFrame,
    lead_map: DataFrame,
    output: str,
    width: int = BEAT_WIDTH,
) -> NormalizedOutput:
    """Write only the beat tables, for both leads whether or not they have samples.

    The report's statuses are ``no_beats``, ``failed_symbol_check`` and ``beats_only``.
    """
    leads, beats = run_in_parallel(
        partial(
            _build_lead_plan,
            annotations,
            catalog.select(RECORD_KEYS),
            lead_map,
            _validate_width(width),
        ),
        partial(_build_beat_tables, annotations, catalog, width),
    )
    status = first_matching_condition(
        {"no_beats": "n_beats = 0", "failed_symbol_check": "NOT ok"}, "beats_only"
    )
    with publishing(
        Store(annotations.sparkSession, output), "beat-tables", full=True
    ) as txn:
        run_in_parallel(
            lambda: stage_files(txn, leads.filter("ok"), None, lambda: beats, width),
            lambda: txn.write(REPORT, leads.withColumn("status", status)),
        )
    return NormalizedOutput(annotations.sparkSession, output)


def normalize_beats(
    signals: DataFrame,
    annotations: DataFrame,
    catalog: DataFrame,
    output: str,
    width: int = BEAT_WIDTH,
) -> DataFrame:
    """Segment baseline-corrected signals into beats, regardless of symbol, and upsample each to ``width`` points.

    The beats are stored as Parquet with one row of arrays per beat. The returned DataFrame has one row per point.
    """
    beats = retime_beats(drop_first_annotation(annotations), _validate_width(width))
    passthrough_cols = ["beat_type", "start_time", "rr_interval"]
    to_runs = partial(filtered_runs, selection=catalog.select(RECORD_KEYS))
    segments = segment_beats(
        prefilter_records(signals, catalog),
        to_runs,
        beats,
        passthrough_cols,
        source=annotations,
    )
    with publishing(
        Store(signals.sparkSession, output), "normalize-beats", full=True
    ) as txn:
        stored_beats = txn.write(STRETCHED_BEATS, upsample_beats(segments, width))
    return explode_points(stored_beats)


def write_records(
    txn: Transaction,
    signals: DataFrame,
    annotations: DataFrame,
    records: DataFrame,
    lead_map: DataFrame,
    width: int,
    compress: bool = False,
) -> None:
    """Normalize and write ``records`` in ``txn``. A non-null ``problem`` skips the record and becomes its status."""
    if "problem" not in records.columns:
        records = records.withColumn("problem", lit(None).cast("string"))
    leads = _build_lead_plan(annotations, records, lead_map, _validate_width(width))
    eligible_leads = leads.filter("problem IS NULL AND n_beats > 0")
    build_beats = partial(
        _build_beat_tables, annotations, eligible_leads.filter("ok"), width
    )
    build_series = partial(
        remove_baseline,
        prefilter_records(signals, eligible_leads),
        eligible_leads.select(*SERIES_KEYS, "n_beats"),
    )
    manifest = stage_files(
        txn, eligible_leads, build_series, build_beats, width, compress
    )

    written_series = manifest.filter("startswith(file, 'signals/')").selectExpr(
        *SERIES_KEYS, "true AS written"
    )
    status_conditions = {
        "no_beats": "n_beats = 0",
        "too_short": "written IS NULL",
        "signal_only": "NOT ok",
    }
    status = coalesce(
        "problem", first_matching_condition(status_conditions, "complete")
    )
    txn.write(
        REPORT,
        leads.join(written_series, SERIES_KEYS, "left").withColumn("status", status),
    )


def write_text_records(
    txn: Transaction,
    signals: ParsedFiles,
    annotations: ParsedFiles,
    catalog: DataFrame,
    lead_map: DataFrame,
    width: int,
) -> None:
    """Normalize catalogued records that have either input file, write them in ``txn``, and report parse errors."""
    problem = first_matching_condition(
        {
            "missing_file": "count(*) < 2",
            "bad_header": "max(size(missing_columns)) > 0",
        },
        None,
    )
    signals, annotations = run_in_parallel(
        signals.materialized, annotations.materialized
    )
    headers = filter_records(signals.headers.unionByName(annotations.headers), catalog)
    records = materialize(
        headers.groupBy(RECORD_KEYS).agg(problem.alias("problem")), "records"
    )
    run_in_parallel(
        lambda: write_records(
            txn, signals.rows, annotations.rows, records, lead_map, width
        ),
        lambda: txn.write(
            TEXT_PROBLEMS,
            filter_records(signals.problems.unionByName(annotations.problems), records),
        ),
    )


def _validate_width(width: int) -> int:
    if width < 1:
        raise ValueError("The width must be at least one point per beat")
    return width


def _build_beat_tables(
    annotations: DataFrame, records: DataFrame, width: int
) -> DataFrame:
    """Build beat tables for the ``records`` that pass symbol validation. The result may include other records."""
    beats = materialize(
        drop_first_annotation(prefilter_records(annotations, records)), "beats"
    )
    return assemble_beats(beats, width)


def _build_lead_plan(
    annotations: DataFrame, records: DataFrame, lead_map: DataFrame, width: int
) -> DataFrame:
    """Return both leads of each record with the lead name, ``n_beats`` and the symbol validation flag ``ok``."""
    symbol_checks = validate_beat_symbols(annotations).select(
        "record_id", "n_beats", "ok"
    )
    checked_records = records.join(symbol_checks, RECORD_KEYS, "left").fillna(
        {"n_beats": 0, "ok": False}
    )
    return materialize(
        with_lead_names(
            checked_records.select(
                "*", explode_lead_numbers(), lit(width).alias("width")
            ),
            lead_map,
        ),
        "leads",
    )
