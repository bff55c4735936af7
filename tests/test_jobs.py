"""Tests for job output on disk and for behaviour on reruns and interruptions."""

import pandas as pd
import pytest
from tests.conftest import configured
from tests.made_up import (
    INF,
    BASE_TIMESTAMP,
    SHAPES_SCHEMA,
    combine_records,
    make_input_df,
    make_record,
)
from waveframe.analysis import robust, validation
from waveframe.plans import normalize
from waveframe.sources.filesystem import Folder, TaskFolder
from waveframe.sources.tables import read_table
from waveframe.sources.versions import Store
from waveframe.streaming.rhythm import read_heart_rate

WIDTH = 50


def make_job_inputs(spark, records):
    """Build the job's four input DataFrames from ``{record_id: beat symbols}``. Only lead 1 of record 1 is named."""
    samples, annotations = combine_records(
        make_record(*record, rate=50) for record in records.items()
    )
    catalog = make_input_df(
        spark,
        "record_catalog",
        [(record_id, None, 50, BASE_TIMESTAMP) for record_id in records],
    )
    lead_map = make_input_df(spark, "lead_map", [(1, 1, "MLII", 0)])
    return (
        make_input_df(spark, "signals", samples),
        make_input_df(spark, "annotations", annotations),
        catalog,
        lead_map,
    )


def read_csv_files(folder):
    """Return the contents of every CSV file under the folder, including hidden ones, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*.csv")
    }


def get_file_mtimes(folder, pattern="*"):
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob(pattern)
        if path.is_file()
    }


def run_from_scratch(spark, records, folder):
    normalize.normalize_records(*make_job_inputs(spark, records), str(folder), WIDTH)
    return read_csv_files(folder)


def test_output_files_have_expected_paths_headers_and_row_order(spark, tmp_path):
    output = normalize.normalize_records(
        *make_job_inputs(spark, {1: "NVN", 2: "N~"}), str(tmp_path), WIDTH
    )
    files = read_csv_files(tmp_path)
    assert sorted(files) == sorted(row.file for row in output.files().collect())
    assert sorted(files) == [
        "beats/lead_no=1/shard=0/1_MLII__RR_50.csv",
        "beats/lead_no=2/shard=0/1_NON__RR_50.csv",
        "signals/lead_no=1/shard=0/1_MLII_50.csv",
        "signals/lead_no=1/shard=0/2_NON_50.csv",
        "signals/lead_no=2/shard=0/1_NON_50.csv",
        "signals/lead_no=2/shard=0/2_NON_50.csv",
    ]
    signal = pd.read_csv(tmp_path / "signals/lead_no=1/shard=0/1_MLII_50.csv")
    assert (
        list(signal) == ["Time", "Voltage"]
        and len(signal) == 3 * WIDTH
        and signal["Time"].is_monotonic_increasing
    )
    beats = files["beats/lead_no=2/shard=0/1_NON__RR_50.csv"]
    assert beats == "Start_Time,RR_Interval,BeatType\n26,50,N\n76,50,V\n126,50,N\n"
    assert {(row.record_id, row.status) for row in output.report().collect()} == {
        (1, "complete"),
        (2, "signal_only"),
    }


def write_files(folder, files):
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


def test_normalize_beats_full_run_overwrites_previous_output(spark, tmp_path):
    for records in ({1: "NN", 2: "NN"}, {1: "N"}):
        normalize.normalize_beats(
            *make_job_inputs(spark, records)[:3], str(tmp_path / "out"), WIDTH
        )
    assert spark.read.parquet(str(tmp_path / "out/stretched_beats")).count() == 2


def test_failed_task_leaves_no_partial_file_and_retry_succeeds(spark, tmp_path):
    folder = TaskFolder(Folder(spark, tmp_path).uri)
    with pytest.raises(ZeroDivisionError), folder.create("a/1.csv") as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not (tmp_path / "a/1.csv").exists()
    with folder.create("a/1.csv") as first, folder.create("a/1.csv") as speculative:
        first.write(b"whole")
        speculative.write(b"whole")
    assert (tmp_path / "a/1.csv").read_bytes() == b"whole"


def test_invalid_samples_are_quarantined_with_all_reasons(spark, tmp_path):
    rows = [
        (1, 0, 1.0, 0.0, 0.0),
        (1, 1, None, 0.0, 0.0),
        *[(1, 2, 1.0, None, INF)] * 2,
        (1, 3, 2.0, 0.0, 0.0),
    ]
    validation.validate_signals(make_input_df(spark, "signals", rows), str(tmp_path))
    quarantined = Store(spark, tmp_path).read(validation.QUARANTINE).collect()
    assert sorted(
        (row.sample_idx, row.voltage_lead2, row.reasons) for row in quarantined
    ) == [
        (1, 0.0, ["bad_time"]),
        (2, INF, ["bad_lead1", "bad_lead2", "time_not_rising"]),
    ]


@pytest.mark.parametrize("local_shapes", [2, 100])
def test_outliers_are_dropped_iteratively_and_final_template_is_published(
    spark, tmp_path, local_shapes
):
    amplitudes = [-1.0, 1.0] * 6 + [20.0, 1000.0]
    rows = [
        (1, 1, beat_idx, "N", [amplitude, 5.0])
        for beat_idx, amplitude in enumerate(amplitudes)
    ]
    shapes = spark.createDataFrame(rows, SHAPES_SCHEMA)
    with configured(spark, {"spark.waveframe.local_shapes": local_shapes}):
        result = (
            robust.robust_beat_templates(shapes, str(tmp_path))
            .orderBy("beat_idx")
            .collect()
        )
    assert [row.dropped_round for row in result] == [None] * 12 + [2, 1]
    assert Store(spark, tmp_path).read(robust.TEMPLATES).first().mean == pytest.approx(
        [0, 5]
    )
