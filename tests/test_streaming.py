"""Tests for streaming job behavior across micro-batches and crashes. Final results are covered in test_queries."""

import os
import re
from collections import Counter
from functools import partial
from inspect import signature

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.conftest import configured
from tests.made_up import BASE_TIMESTAMP, make_arrow_table, make_input_df
from tests.test_versions import count_scanned_rows
from waveframe.sources.filesystem import Folder
from waveframe.sources.tables import SCHEMAS
from waveframe.sources.versions import Transaction, Store
from waveframe.streaming import beats, episodes, rhythm, signals
from waveframe.tuning import SHUFFLE_PARTITIONS_KEY


class StreamingJobRunner:
    """Run a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, spark, tmp_path, start, *tables):
        self.spark = spark
        self.folder = tmp_path / "output"
        self.landings = {name: tmp_path / name for name in tables}
        for landing_dir in self.landings.values():
            landing_dir.mkdir()
        streams = (
            spark.readStream.schema(SCHEMAS[name]).parquet(str(path))
            for name, path in self.landings.items()
        )
        self.start = partial(start, *streams, folder=str(self.folder))

    def land(self, **rows_by_table):
        for name, batch in rows_by_table.items():
            make_input_df(self.spark, name, batch).coalesce(1).write.mode(
                "append"
            ).parquet(str(self.landings[name]))

    def run(self, **rows_by_table):
        self.land(**rows_by_table)
        query = self.start()
        query.awaitTermination()
        return query

    def read(self, reader, *columns):
        return sorted(
            map(tuple, reader(self.spark, str(self.folder)).select(*columns).collect())
        )


def samples(*sample_indexes):
    return [(1, i, i / 250, float(i), 1.0) for i in sample_indexes]


@pytest.fixture
def eager_compaction(spark):
    with configured(
        spark, {"spark.waveframe.piled_commits": 2, SHUFFLE_PARTITIONS_KEY: 2}
    ):
        yield


@pytest.mark.parametrize("published", [False, True])
def test_crash_during_compaction_leaves_beats_unchanged(
    spark, eager_compaction, tmp_path, monkeypatch, published
):
    job = StreamingJobRunner(
        spark, tmp_path, beats.start_segment_beats, "signals", "annotations"
    )
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if published or ".since-0." in new_name:
            original_rename(folder, name, new_name)
        if ".since-0." not in new_name:
            raise ZeroDivisionError

    job.run(
        signals=samples(1, 2),
        annotations=[(1, 0, 0, 3, "", "N"), (1, 1, 3, 3, "", "N")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Folder, "rename", failing_rename)
        job.run(signals=samples(3, 4))
    job.run(signals=samples(4, 5, 6))
    assert job.read(beats.read_complete_beats, "ann_idx", "max_voltage") == [
        (0, 1.0),
        (0, 3.0),
        (1, 1.0),
        (1, 6.0),
    ]
    assert len(Store(spark, job.folder).snapshot().numbers) == 1


def test_late_samples_update_compacted_output(spark, eager_compaction, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, signals.start_remove_baseline, "signals")
    for offset in (0, 400, 200):
        job.run(signals=samples(*range(offset, offset + 200)))
    voltages = [
        row[2]
        for row in job.read(signals.read_filtered, "lead_no", "sample_idx", "voltage")
        if row[0] == 1
    ]
    np.testing.assert_allclose(
        voltages, brute_force.remove_baseline(np.arange(600.0)), atol=1e-8
    )
    assert len(Store(spark, job.folder).snapshot().numbers) == 1


def test_late_first_annotation_restores_previously_dropped_annotation(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, rhythm.start_beat_audit, "annotations")
    columns = ["dropped_ann_idx", "n_beats", "n_valid", "ok"]
    job.run(annotations=[(1, 1, 0, 1, "", "+"), (1, 2, 0, 1, "", "N")])
    assert job.read(rhythm.read_beat_audit, *columns) == [(1, 1, 1, True)]
    job.run(annotations=[(1, 0, 0, 1, "", "N"), (1, 2, 0, 1, "", "N")])
    assert job.read(rhythm.read_beat_audit, *columns) == [(0, 2, 1, False)]


def test_late_beat_updates_window_running_totals(spark, eager_compaction, tmp_path):
    start = partial(
        rhythm.start_heart_rate,
        catalog=make_input_df(spark, "record_catalog", [(1, None, 2, BASE_TIMESTAMP)]),
    )
    job = StreamingJobRunner(spark, tmp_path, start, "annotations")
    beat = (1, 1, 6, 2, "", "N")
    job.run(annotations=[beat])
    job.run(annotations=[beat, (1, 0, 4, 4, "", "N")])
    windows = job.read(
        rhythm.read_heart_rate,
        "window_start_s",
        "n_beats",
        "heart_rate_bpm",
        "longest_rr_s",
    )
    assert windows == [(start_s, 2, 40.0, 2.0) for start_s in (-45, -30, -15, 0)]
    assert Store(spark, job.folder).read(rhythm.WINDOW_TOTALS).count() == len(windows)


def test_late_dropout_merges_two_episodes(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, episodes.start_lead_off_episodes, "signals"
    )
    columns = ["start_ms", "end_ms", "n_samples"]
    job.run(
        signals=[(1, i, time_s, None, 1.0) for i, time_s in enumerate([0.0, 3.0, 5.0])]
    )
    assert job.read(episodes.read_lead_off_episodes, *columns) == [
        (0, 0, 1),
        (3000, 3000, 1),
        (5000, 5000, 1),
    ]
    job.run(signals=[(1, 9, 1.5, None, 1.0)])
    assert job.read(episodes.read_lead_off_episodes, *columns) == [
        (0, 3000, 3),
        (5000, 5000, 1),
    ]


def test_batch_rewrites_only_nearby_episodes_without_splitting_long_episodes(
    spark, tmp_path
):
    job = StreamingJobRunner(
        spark, tmp_path, episodes.start_lead_off_episodes, "signals"
    )
    job.run(
        signals=[
            (1, i, time_s, None, 1.0)
            for i, time_s in enumerate([-0.5, 0.5, 9.0, 599.5])
        ]
    )
    job.run(signals=[(1, 9, 600.5, None, 1.0)])
    actual = job.read(
        episodes.read_lead_off_episodes, "start_ms", "end_ms", "n_samples"
    )
    assert actual == [(-500, 500, 2), (9000, 9000, 1), (599_500, 600_500, 2)]
    assert Store(spark, job.folder).snapshot().history(episodes.EPISODES).count() == 5


def test_beat_is_emitted_once_when_last_sample_arrives(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, beats.start_segment_beats, "signals", "annotations"
    )
    annotation = (1, 0, 0, 3, "", "N")
    job.run(signals=samples(1, 3, 3), annotations=[annotation])
    assert job.read(beats.read_complete_beats, "ann_idx") == []
    job.run(signals=samples(2))
    job.run(signals=samples(2, 4), annotations=[annotation])
    assert job.read(
        beats.read_complete_beats, "lead_no", "n_finite", "max_voltage"
    ) == [(1, 3, 3.0), (2, 3, 1.0)]


def test_multi_block_beat_is_emitted_once_regardless_of_arrival_order(
    spark, tiny_units, tmp_path
):
    job = StreamingJobRunner(
        spark, tmp_path, beats.start_segment_beats, "signals", "annotations"
    )
    job.run(
        signals=samples(*range(1500)),
        annotations=[(1, 0, 0, 2000, "", "N"), (1, 1, 0, 10**18, "", "N")],
    )
    job.run(signals=samples(*range(1500, 2500)))
    job.run(signals=samples(2500), annotations=[(1, 2, 100, 2200, "", "N")])
    assert (
        job.read(beats.read_complete_beats, "ann_idx", "n_finite")
        == [(0, 2000)] * 2 + [(2, 2200)] * 2
    )


@pytest.mark.parametrize("start", [rhythm.start_heart_rate, beats.start_segment_beats])
def test_samples_and_annotations_are_never_partitioned_by_record_id_alone(
    spark, tiny_units, tmp_path, monkeypatch, capsys, start
):
    rows_by_table = {
        "signals": samples(0, 1, 2),
        "annotations": [(1, 0, 0, 2, "", "N")],
    }
    tables = [name for name in rows_by_table if name in signature(start).parameters]
    if "catalog" in signature(start).parameters:
        start = partial(
            start,
            catalog=make_input_df(
                spark, "record_catalog", [(1, None, 2, BASE_TIMESTAMP)]
            ),
        )
    original_write = Transaction.write
    monkeypatch.setattr(
        Transaction,
        "write",
        lambda self, table, df: df.explain("formatted")
        or original_write(self, table, df),
    )
    query = StreamingJobRunner(spark, tmp_path, start, *tables).run(
        **{name: rows_by_table[name] for name in tables}
    )
    print(
        spark._jvm.PythonSQLUtils.explainString(
            query._jsq.streamingQuery().lastExecution(), "formatted"
        )
    )
    exchanges = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\((.*), \d+\)",
        capsys.readouterr().out,
    )
    columns_shuffled_by_record = " ".join(
        columns for columns, keys in exchanges if re.fullmatch(r"record_id#\w+", keys)
    )
    assert exchanges and not re.search(
        "sample_idx|time_s|ann_idx|r_idx|run_first", columns_shuffled_by_record
    )


def test_in_order_samples_rewrite_only_series_tail(spark, tiny_units, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, signals.start_remove_baseline, "signals")
    job.run(signals=samples(*range(14_000)))
    job.run(signals=samples(*range(14_000, 14_100)))
    store = Store(spark, job.folder)
    rewritten_df = store.snapshot().history(signals.FILTERED)
    rewritten_df = rewritten_df.filter(
        f"version = '{store.last_commit().version}' AND lead_no = 1"
    )
    assert sorted(row.start for row in rewritten_df.select("start").collect()) == [
        5 * 2304,
        6 * 2304,
    ]
    voltages = [
        row[2]
        for row in job.read(signals.read_filtered, "lead_no", "sample_idx", "voltage")
        if row[0] == 1
    ]
    np.testing.assert_allclose(
        voltages, brute_force.remove_baseline(np.arange(14_100.0)), atol=1e-8
    )


@pytest.fixture
def largest_lookups(monkeypatch):
    """Track the maximum number of rows returned by a single lookup, per table."""
    original_read = Transaction.read
    max_rows_by_table = Counter()

    def counting_read(txn, table, among):
        result_df = original_read(txn, table, among)
        max_rows_by_table[table.name] = max(
            max_rows_by_table[table.name], result_df.count()
        )
        return result_df

    monkeypatch.setattr(Transaction, "read", counting_read)
    return max_rows_by_table


def test_only_samples_older_than_tail_trigger_full_record_read(
    spark, tiny_units, tmp_path, largest_lookups
):
    job = StreamingJobRunner(spark, tmp_path, signals.start_remove_baseline, "signals")
    voltages = np.random.default_rng(0).random(30_200)
    very_late_idx = 100
    slightly_late_idx = 29_400
    ingested = set()

    def run_batch(sample_indexes):
        largest_lookups.clear()
        ingested.update(sample_indexes)
        # Lead 2 first appears in the second batch, so it has no stored tail at that point.
        job.run(
            signals=[
                (1, i, i / 250, float(voltages[i]), 1.0 if i >= 30_000 else None)
                for i in sample_indexes
            ]
        )
        actual = job.read(signals.read_filtered, "lead_no", "sample_idx", "voltage")
        expected = brute_force.remove_baseline(voltages[sorted(ingested)])
        np.testing.assert_allclose(
            [row[2] for row in actual if row[0] == 1], expected, atol=1e-8
        )
        assert [row[1] for row in actual if row[0] == 2] == sorted(
            i for i in ingested if i >= 30_000
        )
        return max(largest_lookups.values())

    n_chunks = run_batch(set(range(30_000)) - {very_late_idx, slightly_late_idx})
    assert run_batch([slightly_late_idx, *range(30_000, 30_100)]) < n_chunks / 2
    assert run_batch([very_late_idx]) >= n_chunks
    assert run_batch(range(30_100, 30_200)) < n_chunks / 2


def test_completed_or_pending_long_beats_do_not_read_stored_runs(
    spark, tiny_units, tmp_path, largest_lookups
):
    job = StreamingJobRunner(
        spark, tmp_path, beats.start_segment_beats, "signals", "annotations"
    )
    job.run(
        signals=samples(*range(5000)),
        annotations=[(1, 0, 0, 2000, "", "N"), (1, 1, 0, 10**18, "", "N")],
    )
    largest_lookups.clear()
    job.run(signals=samples(5000))
    assert largest_lookups[beats.RUNS.name] == 0
    assert job.read(beats.read_complete_beats, "ann_idx", "n_finite") == [(0, 2000)] * 2


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    for batch_id in range(20):
        rows = [
            (record_id, batch_id, 32.0 * batch_id, 1.0, 1.0) for record_id in range(200)
        ]
        pq.write_table(
            make_arrow_table("signals", rows), tmp_path / f"{batch_id}.parquet"
        )
        os.utime(tmp_path / f"{batch_id}.parquet", (batch_id, batch_id))
    original_read = Transaction.read
    rows_scanned = Counter()

    def counting_read(txn, table, among):
        result_df = original_read(txn, table, among)
        if txn.numbers[-1] in (4, 19):
            with configured(txn.spark, {"spark.sql.adaptive.enabled": "false"}):
                result_df.toArrow()
            rows_scanned[txn.numbers[-1]] += count_scanned_rows(result_df)
        return result_df

    monkeypatch.setattr(Transaction, "read", counting_read)
    stream_reader = spark.readStream.schema(SCHEMAS["signals"]).option(
        "maxFilesPerTrigger", 1
    )
    with configured(spark, {SHUFFLE_PARTITIONS_KEY: 1}):
        signals.start_resample(
            stream_reader.parquet(f"{tmp_path}/*.parquet"), str(tmp_path / "out")
        ).awaitTermination()
    assert 0 < rows_scanned[19] <= rows_scanned[4]
    assert signals.read_ticks(spark, str(tmp_path / "out")).count() == 20 * 200 * 2
