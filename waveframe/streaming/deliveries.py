"""Run the normalization job continuously on delivered files."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number
from pyspark.sql.streaming import StreamingQuery

from waveframe.model import BEAT_WIDTH, RECORD_KEYS
from waveframe.plans.normalize import write_text_records
from waveframe.plans.output import settle
from waveframe.sources.deliveries import DELIVERY_ORDER
from waveframe.sources.tables import SCHEMAS
from waveframe.sources.text import ANNOTATION_FORMAT, SIGNAL_FORMAT, parse_contents
from waveframe.sources.versions import Transaction, Table
from waveframe.streaming.sink import commit_batches, tagged_union

_FILE_KEYS = ["record_id", "source"]

# The latest signal and annotation file per record, retained for when the other file is delivered or redelivered.
LATEST_FILES = Table(
    "latest_files", f"source string, {SCHEMAS['signal_files']}", _FILE_KEYS
)


def start_normalize_deliveries(
    signal_files: DataFrame,
    annotation_files: DataFrame,
    catalog: DataFrame,
    lead_map: DataFrame,
    folder: str,
    width: int = BEAT_WIDTH,
    every: str | None = None,
) -> StreamingQuery:
    """Normalize each catalogued record once both its files arrive, and reprocess it when either is updated.

    The new output replaces the old even if it is empty. Read the folder with
    :class:`~waveframe.plans.output.NormalizedOutput`.
    """
    process_batch = partial(
        _update_output, catalog=catalog, lead_map=lead_map, width=width
    )
    files_df = tagged_union(signal=signal_files, annotation=annotation_files)
    return commit_batches(files_df, folder, process_batch, every, finish=settle)


def _update_output(
    batch: DataFrame,
    draft: Transaction,
    catalog: DataFrame,
    lead_map: DataFrame,
    width: int,
) -> None:
    latest_first_window = Window.partitionBy(_FILE_KEYS).orderBy(
        expr(DELIVERY_ORDER).desc()
    )
    existing_df = draft.read(LATEST_FILES, among=batch.select(_FILE_KEYS)).selectExpr(
        *_FILE_KEYS, f"{DELIVERY_ORDER} AS held"
    )
    updates_df = (
        batch.withColumn("place", row_number().over(latest_first_window))
        .filter("place = 1")
        .join(existing_df, _FILE_KEYS, "left")
        .filter(f"held IS NULL OR {DELIVERY_ORDER} > held")
    )
    changed_records_df = draft.write(LATEST_FILES, updates_df).select(RECORD_KEYS)
    files_df = draft.read(LATEST_FILES, among=changed_records_df)
    complete_records_df = catalog.join(
        files_df.groupBy(RECORD_KEYS).count().filter("count = 2"),
        RECORD_KEYS,
        "left_semi",
    )
    if complete_records_df.isEmpty():
        return
    signals_df = parse_contents(files_df.filter("source = 'signal'"), SIGNAL_FORMAT)
    annotations_df = parse_contents(
        files_df.filter("source = 'annotation'"), ANNOTATION_FORMAT
    )
    write_text_records(
        draft, signals_df, annotations_df, complete_records_df, lead_map, width
    )
