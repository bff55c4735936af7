"""Read and write records as packed binary files in ECG format 212, a common exchange format for two-lead recordings.

A folder holds one ``<record_id>.dat`` per record, and the CSV table ``index`` with each record's ``first_sample_idx``
and ``n_samples``. A file has a three-byte *frame* for every sample index from the record's lowest to its highest. A
frame holds a 12-bit code for each lead: the low byte of lead 1, the high nibbles of lead 2 and lead 1, and the low byte
of lead 2. Sample times are not stored.

Spark has no sink for binary files and cannot split them, so tasks read and write the bytes directly.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, expr, lit, lpad, when

from waveframe.functions.arrow import map_groups, map_rows
from waveframe.functions.columns import first_matching_condition, floor_div, is_finite
from waveframe.model import LEAD_COLUMNS, RECORD_KEYS
from waveframe.operators.series import explode_samples
from waveframe.sources.file_steps import list_files, move_files, run_steps
from waveframe.sources.filesystem import (
    TASK_SCHEMES_KEY,
    Folder,
    TaskFolder,
    TemporaryFolder,
    ensure_empty_folder,
)
from waveframe.sources.parts import (
    file_stem,
    join_parts,
    locate_files,
    part_name,
    part_path,
)
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_fan_out_task_count, get_tuning_config

CODES_PER_MV = 200
MAX_CODE = 2047
# Sentinel code for a missing sample or a non-finite voltage.
MISSING_CODE = -2048

_FRAME_BYTES = 3
_MISSING_FRAME = 0x008800
_INDEX = "index"
_INDEX_SCHEMA = "record_id bigint, first_sample_idx bigint, n_samples bigint"


class PackedRecords(NamedTuple):
    """The ``samples`` from a folder's valid files and the ``problems`` found with its invalid files."""

    samples: DataFrame
    problems: DataFrame


def write_packed_records(signals: DataFrame, output_path: str) -> None:
    """Write every record in ``signals`` to the new or empty folder ``output_path``, dropping duplicate rows.

    Voltages are rounded to the nearest code and clamped to the code range. Long records and long gaps are written in
    parts by multiple tasks. The index is written last, so its presence marks the folder as complete.
    """
    spark = signals.sparkSession
    part_rows = get_tuning_config(signals).part_rows
    _require_task_access(Folder(spark, output_path))
    folder = ensure_empty_folder(spark, output_path)
    pages = materialize(_build_frame_pages(signals, part_rows), "frames")
    records = pages.groupBy(RECORD_KEYS).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    part_bounds = {
        "first_part": floor_div("low", part_rows),
        "last_part": floor_div("high", part_rows),
    }
    records = materialize(
        records.withColumns(part_bounds).select("*", file_stem(*RECORD_KEYS)), "records"
    )

    with TemporaryFolder(spark, folder.uri, "_parts") as parts_folder:
        part_inputs = _build_part_ranges(records, part_rows).unionByName(
            pages.drop("low", "high"), allowMissingColumns=True
        )
        write_part = partial(
            _write_part, root=TaskFolder(parts_folder.uri), part_rows=part_rows
        )
        run_steps(
            map_groups(
                part_inputs,
                [*RECORD_KEYS, "part"],
                [asc_nulls_last("low")],
                write_part,
                "written boolean",
            )
        )
        is_multipart = col("first_part") < col("last_part")
        join_parts(records.filter(is_multipart), parts_folder)
        files = locate_files(
            records.repartition(get_fan_out_task_count(signals), "stem"),
            parts_folder,
            is_multipart,
        )
        move_files(
            files.withColumn("file", concat("stem", lit(".dat"))), parts_folder, folder
        )
    index = records.selectExpr(
        "record_id", "low AS first_sample_idx", "high - low + 1 AS n_samples"
    )
    index.write.csv(f"{folder.uri}/{_INDEX}", header=True)


def read_packed_records(spark: SparkSession, path: str) -> PackedRecords:
    """Read a folder as one sample per frame, with the raw ``frame`` in hexadecimal and nulls for missing voltages.

    An invalid file produces a ``problem`` instead of samples: ``not_in_index``, ``missing_file``, or ``wrong_length``
    if its size does not match ``n_samples``.
    """
    folder = _require_task_access(Folder(spark, path))
    block_samples = get_tuning_config(spark.range(0)).block_samples
    index = spark.read.csv(
        f"{folder.uri}/{_INDEX}", _INDEX_SCHEMA, header=True
    ).distinct()
    files = list_files(folder, ".dat").selectExpr("name AS file", "size AS n_bytes")
    problem_conditions = {
        "not_in_index": "record_id IS NULL OR first_sample_idx IS NULL",
        "missing_file": "n_bytes IS NULL",
        "wrong_length": f"NOT n_bytes <=> try_multiply(n_samples, {_FRAME_BYTES})",
    }
    files = index.selectExpr("*", "concat(record_id, '.dat') AS file").join(
        files, "file", "full"
    )
    files = materialize(
        files.withColumn("problem", first_matching_condition(problem_conditions, None)),
        "packed-files",
    )

    offsets = f"explode(sequence(0, n_samples - 1, {block_samples})) AS offset"
    blocks = files.filter("problem IS NULL AND n_samples > 0").selectExpr("*", offsets)
    read_block = partial(_read_block, root=TaskFolder(folder.uri), block=block_samples)
    repartitioned = blocks.repartition(
        get_fan_out_task_count(blocks), "record_id", "offset"
    )
    frames = explode_samples(
        map_rows(
            repartitioned, read_block, "start bigint, frame array<int>", RECORD_KEYS
        ),
        RECORD_KEYS,
        "sample_idx",
    )
    codes = "(frame >> 16) | (frame & 3840)", "(frame & 255) | ((frame >> 4) & 3840)"
    voltages = (
        _decode_voltage(code).alias(name)
        for code, name in zip(codes, LEAD_COLUMNS.values())
    )
    samples = frames.select(
        "record_id",
        "sample_idx",
        lpad(F.hex("frame"), 6, "0").alias("frame"),
        *voltages,
    )
    return PackedRecords(
        samples, files.filter("problem IS NOT NULL").drop("first_sample_idx")
    )


def _require_task_access(folder: Folder) -> Folder:
    if not folder.is_open_to_tasks:
        raise ValueError(
            f"Executors must reach {folder.uri} by themselves; if they do, add it to {TASK_SCHEMES_KEY}"
        )
    return folder


def _encode_voltage(voltage_col: str) -> Column:
    """Encode a voltage as a 12-bit two's complement code."""
    clamped = expr(
        f"greatest(least(floor({CODES_PER_MV} * {voltage_col} + 0.5D), {MAX_CODE}), -{MAX_CODE})"
    )
    return (
        when(is_finite(voltage_col), clamped).otherwise(MISSING_CODE).bitwiseAND(0xFFF)
    )


def _decode_voltage(code_expr: str) -> Column:
    return expr(
        f"nullif((({code_expr}) ^ 2048) - 2048, {MISSING_CODE}) / {CODES_PER_MV}D"
    )


def _build_frame_pages(signals: DataFrame, part_rows: int) -> DataFrame:
    """Collect the distinct ``frames`` of each page of samples, each packed with its offset within its ``part``."""
    code1, code2 = (
        _encode_voltage(name).alias(f"code{lead_no}")
        for lead_no, name in LEAD_COLUMNS.items()
    )
    frame = "((code1 & 255) << 16) | ((code2 >> 8) << 12) | ((code1 >> 8) << 8) | (code2 & 255)"
    part, page = (
        floor_div("sample_idx", size)
        for size in (part_rows, get_tuning_config(signals).page_samples)
    )
    encoded = signals.dropna(subset=["record_id", "sample_idx"]).select(
        "record_id", "sample_idx", code1, code2
    )
    pages = encoded.groupBy("record_id", part.alias("part"), page.alias("page")).agg(
        expr(f"collect_set((pmod(sample_idx, {part_rows}) << 24) | {frame}) AS frames"),
        F.min("sample_idx").alias("low"),
        F.max("sample_idx").alias("high"),
    )
    return pages.drop("page")


def _build_part_ranges(records: DataFrame, part_rows: int) -> DataFrame:
    """Return the sample index range, ``low`` to ``high``, of each part of each record, including parts within gaps."""
    return records.selectExpr(
        "*", "explode(sequence(first_part, last_part)) AS part"
    ).select(
        "record_id",
        "part",
        part_name(*RECORD_KEYS, part=col("part") - col("first_part")),
        expr(f"if(part = first_part, low, part * {part_rows}) AS low"),
        expr(f"if(part = last_part, high, (part + 1) * {part_rows} - 1) AS high"),
        expr("cast(array() AS array<bigint>) AS frames"),
    )


def _write_part(part_name, low, high, frames, *, root, part_rows):
    buffer = np.full(high - low + 1, _MISSING_FRAME, ">u4")
    buffer[(frames >> 24) - low % part_rows] = frames & 0xFFFFFF
    with root.create(part_path(part_name)) as stream:
        stream.write(buffer.view(np.uint8).reshape(-1, 4)[:, -_FRAME_BYTES:].tobytes())
    return ()


def _read_block(file, first_sample_idx, n_samples, offset, *, root, block):
    content = b"".join(
        root.read(
            file, _FRAME_BYTES * offset, _FRAME_BYTES * min(offset + block, n_samples)
        )
    )
    frames = np.frombuffer(content, np.uint8).reshape(-1, _FRAME_BYTES) @ np.array(
        [1 << 16, 1 << 8, 1], np.int32
    )
    yield first_sample_idx + offset, frames
