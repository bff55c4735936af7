"""Prepare, validate and evenly retime beat annotations.

A record's first annotation only marks its start, so it is dropped. The rest are its *beats*, numbered from 0 in
``beat_idx`` before any filtering by symbol.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    try_add,
    when,
)

from waveframe.functions.columns import is_beat, explode_lead_numbers
from waveframe.model import BEAT_SYMBOLS, BEAT_WIDTH, RECORD_KEYS
from waveframe.operators.joins import salted_join
from waveframe.operators.ordering import with_row_number


def deduplicate_annotations(annotations: DataFrame) -> DataFrame:
    """Drop duplicate annotation rows."""
    return annotations.select(
        "record_id", "ann_idx", "r_idx", "rr", "beat_duration", "beat_type"
    ).distinct()


def drop_first_annotation(annotations: DataFrame) -> DataFrame:
    """Deduplicate annotations, drop the first of each record and add ``beat_idx``."""
    numbered = with_row_number(
        deduplicate_annotations(annotations), RECORD_KEYS, "ann_idx", "beat_idx"
    )
    return numbered.filter(col("beat_idx") > 0).withColumn(
        "beat_idx", col("beat_idx") - 1
    )


def count_beats(annotations: DataFrame) -> DataFrame:
    """Return ``n_beats`` for every annotated record, regardless of symbol."""
    return annotations.groupBy(RECORD_KEYS).agg(
        (count_distinct("ann_idx") - 1).alias("n_beats")
    )


def shift_annotations(beats: DataFrame, offset: int = 1) -> DataFrame:
    """Add ``offset`` to both the position ``r_idx`` and the length ``rr``; the beat tables are 1-based."""
    return beats.withColumns(
        {name: try_add(name, lit(offset)) for name in ("r_idx", "rr")}
    )


def filter_beats(
    annotations: DataFrame, symbols: Sequence[str] = BEAT_SYMBOLS
) -> DataFrame:
    """Keep only annotations with a heartbeat symbol."""
    return annotations.filter(is_beat(symbols))


def normalize_rr(beats: DataFrame, width: int = BEAT_WIDTH) -> DataFrame:
    """Add ``rr_interval``, which is the same for every normalized beat."""
    return beats.withColumn("rr_interval", lit(width).cast("long"))


def retime_beats(beats: DataFrame, width: int = BEAT_WIDTH) -> DataFrame:
    """Space the beats evenly: every ``rr_interval`` is ``width``, starting from the shifted position of beat 0.

    ``start_time`` is therefore nominal. It adds strides of the output grid to a position in the input.
    """
    return _retime_from_origins(
        beats, _compute_record_origins(beats, BEAT_SYMBOLS), width
    )


def validate_beat_symbols(
    annotations: DataFrame, symbols: Sequence[str] = BEAT_SYMBOLS
) -> DataFrame:
    """Validate symbols per record. A record is ``ok`` if it has beats and all of them have a valid beat symbol."""
    flagged = annotations.select(
        "record_id", "ann_idx", is_beat(symbols).alias("valid")
    ).distinct()
    first_annotations = annotations.groupBy(RECORD_KEYS).agg(
        F.min("ann_idx").alias("ann_idx"), lit(True).alias("opens")
    )
    is_after_first = col("opens").isNull()
    return (
        flagged.join(first_annotations, ["record_id", "ann_idx"], "left")
        .groupBy(RECORD_KEYS)
        .agg(
            count_if(is_after_first).alias("n_beats"),
            count_if(is_after_first & col("valid")).alias("n_valid"),
            coalesce(bool_and(when(is_after_first, col("valid"))), lit(False)).alias(
                "ok"
            ),
            F.min(when(is_after_first & ~col("valid"), col("ann_idx"))).alias(
                "first_bad_ann_idx"
            ),
        )
    )


def assemble_beats(
    beats: DataFrame,
    width: int = BEAT_WIDTH,
    symbols: Sequence[str] = BEAT_SYMBOLS,
    keep_valid: bool = False,
) -> DataFrame:
    """Build the evenly spaced beat table for each record and lead.

    Records that fail symbol validation are dropped, unless ``keep_valid`` is set, which retains their valid beats.
    """
    origins = _compute_record_origins(beats, symbols)
    retimed = filter_beats(
        _retime_from_origins(
            beats, origins if keep_valid else origins.filter("passes"), width
        ),
        symbols,
    )
    return retimed.select(
        "record_id",
        explode_lead_numbers(),
        "beat_idx",
        "start_time",
        "rr_interval",
        "beat_type",
    )


def _compute_record_origins(beats: DataFrame, symbols: Sequence[str]) -> DataFrame:
    by_record = shift_annotations(beats).groupBy(RECORD_KEYS)
    return by_record.agg(
        min_by("r_idx", "beat_idx").alias("origin"),
        bool_and(is_beat(symbols)).alias("passes"),
    )


def _retime_from_origins(beats: DataFrame, origins: DataFrame, width: int) -> DataFrame:
    with_origin = salted_join(beats, origins.drop("passes"), RECORD_KEYS, "beat_idx")
    start_time = try_add("origin", col("beat_idx") * width)
    return normalize_rr(
        with_origin.withColumn("start_time", start_time).drop("origin"), width
    )
