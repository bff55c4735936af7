"""Tests for writing, concatenating and reading output files on mounted and session-scoped remote file systems."""

import time
import uuid
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.test_jobs import WIDTH, make_job_inputs, write_files
from waveframe.plans import normalize
from waveframe.session import create_isolated_session
from waveframe.sources.csv_files import profile_csv_files, write_parts
from waveframe.sources.filesystem import Folder

# Hadoop's RawLocalFileSystem supports concat, so it can stand in for HDFS.
CONCAT_FS_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def remote_store(spark, backing_dir, **settings):
    """Return an isolated session and a URI for ``backing_dir`` that only that session can resolve."""
    mount_id = uuid.uuid4().hex
    backing_dir.mkdir(exist_ok=True)
    mount_conf = {f"fs.viewfs.mounttable.s{mount_id}.link./data": backing_dir.as_uri()}
    return (
        create_isolated_session(spark, mount_conf | settings),
        f"viewfs://s{mount_id}/data",
    )


def plan_nodes(df):
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def test_sink_starts_writing_before_input_is_exhausted(spark, tmp_path):
    def generate_batches(batches):
        # Emit enough rows to flush every intermediate buffer.
        for offset in range(0, 100_000, 1000):
            yield pa.record_batch(
                {
                    "part_name": ["b"] * 1000,
                    "line_no": range(offset, offset + 1000),
                    "v": [2] * 1000,
                }
            )
        write_started = any(
            list(Path(tmp_path).rglob("*.csv")) or time.sleep(0.1) for _ in range(200)
        )
        yield pa.record_batch(
            {"part_name": ["a"], "line_no": [0], "v": [int(write_started)]}
        )

    df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches, "part_name string, line_no long, v long"
    )
    write_parts(df, Folder(spark, tmp_path / "parts"))
    assert next(tmp_path.glob("parts/part_name=a/*.csv")).read_text() == "v\n1\n"


@pytest.mark.parametrize("uri", ["viewfs://unknown/data/out", "nowhere://store/out"])
def test_unresolvable_uri_fails_fast(spark, tmp_path, monkeypatch, uri):
    monkeypatch.chdir(tmp_path)
    monkeypatch.delattr(normalize, "read_folder")
    with pytest.raises(OSError, match="cannot resolve"):
        normalize.normalize_text_records(
            str(tmp_path), str(tmp_path), *make_job_inputs(spark, {1: "N"})[2:], uri
        )
    assert not list(tmp_path.iterdir())


def test_driver_does_not_list_part_or_result_directories_in_remote_store(
    spark, tmp_path, monkeypatch
):
    listed_paths = []
    original_entries = Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda folder, path="": listed_paths.append(path)
        or original_entries(folder, path),
    )
    session, uri = remote_store(spark, tmp_path)
    output = normalize.normalize_records(
        *make_job_inputs(session, dict.fromkeys(range(1, 7), "NN")), f"{uri}/out", WIDTH
    )
    assert (
        sorted(row.n_rows for row in output.measure_files().collect())
        == [2] * 12 + [2 * WIDTH] * 12
    )
    assert not [
        path for path in listed_paths if "part_name=" in path or "lead_no=" in path
    ]
    assert not list(tmp_path.rglob("*.csv.crc"))

    write_files(
        tmp_path / "out",
        {"signals/lead_no=1/.hidden.csv": "h\n1\n", "beats/empty.csv": ""},
    )
    row_counts = dict(output.files_on_disk().select("path", "n_rows").collect())
    assert (
        len(row_counts),
        row_counts["signals/lead_no=1/.hidden.csv"],
        row_counts["beats/empty.csv"],
    ) == (26, 1, 0)


def test_move_all_skips_missing_files_in_remote_store(spark, tmp_path):
    write_files(tmp_path, {"old/b": "b", "old/d": "d", "old/e": "e", "new/deep/c": "c"})
    folder = Folder(*remote_store(spark, tmp_path))
    folder.move_all(
        [f"old/{name}" for name in "abcde"],
        folder,
        [f"new/deep/{name}" for name in "abcde"],
    )
    assert {
        path.name: path.read_text() for path in tmp_path.glob("new/deep/*")
    } == dict(zip("bcde", "bcde"))
    assert not list(tmp_path.glob("old/*"))


def test_whole_file_and_line_by_line_profiles_match(spark, tmp_path):
    # The malformed files are synthetic test data.
    contents = [
        "T,V\n0,3\n1.5,-4\n",
        "T,V\n",
        "1,2\r\n3,4\r5,6",
        "T,V\n,1\n\n2,\n",
        "T,V\n7\nx,1_0\n 8 ,2,z\n",
    ]
    contents.append("\N{BYTE ORDER MARK}1,2")
    write_files(tmp_path, {f"{i}.csv": text for i, text in enumerate(contents)})
    whole_file_profile = profile_csv_files(spark, tmp_path).toArrow()
    with configured(spark, {"spark.waveframe.whole_file_bytes": 1}):
        assert_same_rows(
            whole_file_profile, profile_csv_files(spark, tmp_path).toArrow()
        )
    assert whole_file_profile.sort_by("path")["n_rows"].to_pylist() == [
        2,
        0,
        2,
        3,
        3,
        0,
    ]
