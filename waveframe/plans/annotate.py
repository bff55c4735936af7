"""Job that detects and classifies beats in unannotated recordings and writes annotation files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, explode, expr, lit, sequence

from waveframe.analysis.detection import detect_beats
from waveframe.analysis.peaks import MATCH_TOLERANCE_S
from waveframe.functions.columns import floor_div
from waveframe.learning.folds import cross_fit
from waveframe.model import RECORD_KEYS
from waveframe.operators.annotations import filter_beats
from waveframe.operators.ordering import with_row_number, with_lag
from waveframe.sources.csv_files import repartition_by_part, write_parts
from waveframe.sources.file_steps import move_files
from waveframe.sources.filesystem import Folder, TemporaryFolder, ensure_empty_folder
from waveframe.sources.parts import file_stem, join_parts, locate_files, part_name
from waveframe.sources.scratch import materialize
from waveframe.sources.text import ANNOTATION_FORMAT, MISSING, read_folder
from waveframe.tuning import get_fan_out_task_count, get_tuning_config

# Symbol for an unclassifiable beat, used as a fallback when there is no training data.
UNCLASSIFIED = "Q"

# Bucket size, in samples, for the range join between detected and annotated beats.
_MATCH_BUCKET_SAMPLES = 512


def annotate_raw_records(
    recordings: DataFrame,
    training_signals: DataFrame,
    training_annotations: DataFrame,
    output: str,
) -> DataFrame:
    """Write ``<record_id>_BeatType.txt`` to the new or empty folder ``output`` for each recording with a detected beat.

    The classifier is trained on beats that the same detector finds in the training records. Predictions are
    out-of-fold, so the two sets of records may overlap. Returns the annotations as read back from the files.
    """
    folder = ensure_empty_folder(recordings.sparkSession, output)
    detected_beats = materialize(detect_beats(recordings), "found-beats")
    training_beats = (
        detected_beats
        if training_signals is recordings
        else materialize(detect_beats(training_signals), "found-beats")
    )
    examples = _label_detected_beats(training_beats, training_annotations).unionByName(
        detected_beats, allowMissingColumns=True
    )
    predictions, _ = cross_fit(examples, "known_type", "beat_type", penalty=0.01)
    annotations = predictions.filter("known_type IS NULL").select(
        "record_id", "r_idx", "rate_hz", "beat_type"
    )
    _write_annotation_files(
        materialize(annotations.fillna({"beat_type": UNCLASSIFIED}), "marks"), folder
    )
    return read_folder(recordings.sparkSession, output, ANNOTATION_FORMAT).rows


def _label_detected_beats(
    detected_beats: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Label each detected beat with the nearest annotated beat's symbol within tolerance, dropping unmatched beats."""
    annotated_beats = filter_beats(annotations).select(
        "record_id",
        "beat_type",
        col("r_idx").alias("known_idx"),
        floor_div("r_idx", _MATCH_BUCKET_SAMPLES).alias("cell"),
    )
    tolerance = f"bigint({MATCH_TOLERANCE_S} * rate_hz)"
    buckets = sequence(
        *(
            floor_div(f"r_idx {sign} {tolerance}", _MATCH_BUCKET_SAMPLES)
            for sign in "-+"
        )
    )
    candidates = detected_beats.withColumn("cell", explode(buckets)).join(
        annotated_beats, [*RECORD_KEYS, "cell"]
    )
    nearest_label = expr(
        "min(struct(abs(known_idx - r_idx), beat_type)).beat_type AS known_type"
    )
    labels = (
        candidates.filter(f"abs(known_idx - r_idx) <= {tolerance}")
        .groupBy("record_id", "r_idx")
        .agg(nearest_label)
    )
    return detected_beats.join(labels.hint("merge"), ["record_id", "r_idx"])


def _write_annotation_files(annotations: DataFrame, folder: Folder) -> None:
    numbered = with_row_number(annotations, RECORD_KEYS, "r_idx", "ann_idx").withColumn(
        "from_end", -col("ann_idx")
    )
    lines = with_lag(
        numbered, RECORD_KEYS, "from_end", "r_idx", "next_idx"
    ).withColumns(
        {
            "rr": expr("next_idx - r_idx"),
            "beat_duration": expr("round((next_idx - r_idx) / rate_hz, 3)"),
        }
    )
    fields = (
        col(field.column).alias(field.header) for field in ANNOTATION_FORMAT.fields
    )
    part_rows = get_tuning_config(annotations).part_rows
    part = part_name(*RECORD_KEYS, part=floor_div("ann_idx", part_rows))
    lines = lines.select(part, col("ann_idx").alias("line_no"), *fields)
    files = annotations.groupBy(file_stem(*RECORD_KEYS)).agg(
        ceil(count("*") / part_rows).alias("n_parts")
    )
    files = files.withColumn("file", concat("stem", lit(ANNOTATION_FORMAT.suffix)))
    n_parts = files.agg(F.sum("n_parts")).first()[0] or 0
    is_multipart = col("n_parts") > 1
    with TemporaryFolder(annotations.sparkSession, folder.uri, "_parts") as temp_folder:
        parts_folder = Folder(annotations.sparkSession, f"{temp_folder.uri}/marks")
        write_parts(
            repartition_by_part(lines, n_parts, "line_no"),
            parts_folder,
            sep=" ",
            nullValue=MISSING,
        )
        join_parts(files.filter(is_multipart), parts_folder)
        move_files(
            locate_files(
                files.repartition(get_fan_out_task_count(annotations), "stem"),
                parts_folder,
                is_multipart,
            ),
            parts_folder,
            folder,
        )
