"""Tests that compressed signal files hold the same lines as uncompressed ones and are much smaller."""

import duckdb
import pyarrow as pa
import pytest
from tests.made_up import (
    BASE_TIMESTAMP,
    format_annotation_file,
    combine_records,
    make_record,
    format_signal_file,
    write_tables,
)
from tests.test_jobs import read_csv_files
from waveframe.functions.arrow import map_rows

# An uncompressed line takes about 26 bytes.
MAX_BYTES_PER_LINE = 12
N_BEATS = 6


def read_decompressed_files(folder):
    """Like :func:`read_csv_files`, but also include decompressed ``.csv.zst`` files under their ``.csv`` paths."""
    decompressed = {
        path.relative_to(folder): pa.input_stream(path).read()
        for path in folder.rglob("*.csv.zst")
    }
    return read_csv_files(folder) | {
        str(path.with_suffix("")): content.decode()
        for path, content in decompressed.items()
    }


def run_and_measure_output(query, spark, folder):
    """Run a query on three stored records, one of them redelivered. Return its rows and each output file's size."""
    records = {
        record_id: make_record(record_id, "N" * N_BEATS) for record_id in (1, 2, 3)
    }
    samples, annotations = combine_records(records.values())
    write_tables(
        folder,
        signals=samples,
        annotations=annotations,
        record_catalog=[
            (record_id, None, 250, BASE_TIMESTAMP) for record_id in records
        ],
        signal_files=[(1, 3, BASE_TIMESTAMP, format_signal_file(records[3][0]))],
        annotation_files=[
            (2, 3, BASE_TIMESTAMP, format_annotation_file(records[3][1]))
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", (folder / "shared").as_uri())
    rows = query(session, str(folder)).collect()
    return rows, {path: path.stat().st_size for path in folder.rglob("*.csv*")}


def test_map_rows_flushes_large_frames_without_buffering(spark, monkeypatch):
    input_df = spark.range(1)
    monkeypatch.setattr(type(input_df), "mapInArrow", lambda df, func, schema: func)
    map_batches = map_rows(input_df, lambda id: [(bytes(1 << 20),)], "frame binary")
    assert [
        len(batch) for batch in map_batches([pa.record_batch({"id": range(3)})])
    ] == [1, 1, 1]
