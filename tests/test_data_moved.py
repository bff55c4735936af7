"""Tests for the volume of data that jobs shuffle, store and transfer to Python. All recordings are synthetic."""

from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.made_up import (
    BASE_TIMESTAMP,
    SHAPES_SCHEMA,
    combine_records,
    make_record,
    write_tables,
)
from waveframe.analysis import fidelity, morphology, peaks, robust, waves
from waveframe.learning.neighbours import similar_beats
from waveframe.operators.beats import (
    explode_points,
    extract_filtered_heartbeats,
    materialize_beat_shapes,
)
from waveframe.operators.quantiles import pointwise_percentiles
from waveframe.operators.series import pack_series
from waveframe.operators.wavelet import denoise, remove_baseline
from waveframe.plans.normalize import normalize_beats
from waveframe.session import ARROW_BATCH_BYTES_KEY
from waveframe.sources import scratch, versions
from waveframe.sources.tables import SCHEMAS, read_tables
from waveframe.sources.versions import Transaction, Store, Table

RECORD_IDS = range(1, 5)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("recordings")
    samples, annotations = combine_records(
        make_record(record_id, "NNNVNNLNNA" * 10) for record_id in RECORD_IDS
    )
    write_tables(
        path,
        signals=[(*row[:3], round(row[3], 2), round(row[4], 2)) for row in samples],
        annotations=annotations,
        record_catalog=[
            (record_id, "cart", 250, BASE_TIMESTAMP) for record_id in RECORD_IDS
        ],
    )
    return str(path)


@pytest.fixture
def tables(spark, folder):
    return read_tables(spark, folder, "signals", "annotations")


def measure_shuffle_bytes(spark, job):
    """Run ``job()`` and return its result as an Arrow table, along with the shuffle bytes written."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = job()
        result = result_df.toArrow()
    return result, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


@pytest.fixture(scope="module")
def cutting(spark, folder):
    """Baseline shuffle bytes for filtering the leads and extracting their beats."""
    return measure_shuffle_bytes(
        spark,
        lambda: extract_filtered_heartbeats(
            *read_tables(spark, folder, "signals", "annotations")
        ),
    )[1]


def test_resampled_beats_use_zstd_compression(spark, folder, tmp_path):
    inputs = read_tables(spark, folder, "signals", "annotations", "record_catalog")
    assert (
        normalize_beats(*inputs, str(tmp_path), width=300).count()
        == len(RECORD_IDS) * 2 * 100 * 300
    )
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("stretched_beats/*/*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_similar_beats_shuffles_each_shape_once_per_shard_and_keeps_recall(spark):
    points = np.random.default_rng(0).normal(size=(1500, 64))
    record_ids = np.arange(1500) // 10
    shapes = spark.createDataFrame(
        [(i // 10, 1, i, "N", point.tolist()) for i, point in enumerate(points)],
        SHAPES_SCHEMA,
    )
    with configured(
        spark, {"spark.waveframe.cell_shapes": 16, "spark.waveframe.local_shapes": 2400}
    ):
        result, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: similar_beats(shapes)
        )
    exact_distances = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    exact_distances[record_ids[:, None] == record_ids] = np.inf
    query_idx, match_idx, distance = (
        result[name].to_numpy() for name in ("beat_idx", "match_beat_idx", "distance")
    )
    assert len(query_idx) == len(set(zip(query_idx, match_idx))) == 5 * len(points)
    np.testing.assert_allclose(
        distance, exact_distances[query_idx, match_idx], atol=1e-9
    )
    assert np.mean(distance <= np.sort(exact_distances)[query_idx, 4] + 1e-9) >= 0.9
    assert shuffle_bytes / points.nbytes < 12


def test_no_extra_sample_shuffle_when_annotations_exceed_broadcast_limit(spark, tables):
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: explode_points(extract_filtered_heartbeats(*tables))
    )
    with configured(spark, {"spark.waveframe.broadcast_bytes": 1000}):
        result, fallback_bytes = measure_shuffle_bytes(
            spark, lambda: explode_points(extract_filtered_heartbeats(*tables))
        )
    assert_same_rows(result, expected, tolerance=0)
    assert fallback_bytes / baseline_bytes < 1.1


def test_sample_indices_add_negligible_shuffle_to_baseline_removal(spark, tables):
    _, pack_bytes = measure_shuffle_bytes(spark, lambda: pack_series(tables[0]))
    blocks, filter_bytes = measure_shuffle_bytes(
        spark, lambda: remove_baseline(tables[0])
    )
    assert all(
        indices == list(range(len(indices)))
        for indices in blocks["sample_idx"].to_pylist()
    )
    assert (filter_bytes - pack_bytes) / sum(blocks["size"].to_pylist()) < 8.5


def test_delineate_waves_extracts_beats_once_and_handles_multi_row_beats(
    spark, tables, cutting
):
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: waves.delineate_waves(*tables)
    )
    assert shuffle_bytes / cutting < 1.4
    with configured(spark, {"spark.waveframe.block_samples": 280}):
        assert_same_rows(waves.delineate_waves(*tables).toArrow(), result)


def test_beat_templates_avoid_reshuffling_all_beats(spark, tables, cutting):
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: morphology.beat_templates(*tables)
    )
    assert sum(result["n_beats"].to_pylist()) == len(RECORD_IDS) * 2 * 100 * 2114
    assert shuffle_bytes / cutting < 1.5


def test_percentile_summaries_shuffle_much_less_than_input_vectors(spark):
    n_groups, group_size, width = 10, 4000, 32
    ids = spark.range(n_groups * group_size).selectExpr(
        "id", f"id div {group_size} AS key"
    )
    group_sizes = spark.range(n_groups).selectExpr(
        "id AS key", f"{group_size} AS max_rows"
    )

    def to_shapes(df):
        return df.selectExpr(
            "*",
            f"transform(sequence(1, {width}), i -> xxhash64(id, i) / pow(2, 64) + 0.5) AS shape",
        )

    job = partial(
        pointwise_percentiles,
        ids,
        ["key"],
        ["id"],
        to_shapes,
        [5, 50],
        n_groups * group_size,
        group_sizes,
    )
    result, shuffle_bytes = measure_shuffle_bytes(spark, job)
    vectors = np.stack(
        to_shapes(ids).toArrow().sort_by("id")["shape"].to_numpy()
    ).reshape(n_groups, group_size, width)
    assert result.num_rows == n_groups * width * 2
    for row in result.to_pylist():
        rank = np.mean(vectors[row["key"], :, row["point_idx"]] <= row["value"])
        assert row["count"] == group_size and abs(rank - row["pct"] / 100) < 0.005
    assert shuffle_bytes / vectors.nbytes < 0.25


@pytest.fixture
def plain_session(spark):
    """A session that uses Spark's default Arrow batch size."""
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield session
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def check_small_batches(job, session, folder, tables, monkeypatch, capsys):
    expected = job(*tables).toArrow()
    batch_limits = []
    original_write = scratch.write_table

    def spy_write(df, *args):
        batch_limits.append(df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "write_table", spy_write)
    result = job(*read_tables(session, folder, "signals", "annotations"))
    result.explain()
    assert "MapInArrow" not in capsys.readouterr().out and set(batch_limits) == {
        str(1 << 23)
    }
    assert result.sparkSession is session
    assert_same_rows(result.toArrow(), expected)


def test_peak_scoring_limits_arrow_batch_size_in_default_session(
    plain_session, folder, tables, monkeypatch, capsys
):
    check_small_batches(
        peaks.score_peak_detection, plain_session, folder, tables, monkeypatch, capsys
    )


def test_template_match_uses_one_shuffle_and_long_series_path_agrees(
    spark, tables, cutting
):
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: morphology.beat_template_match(*tables)
    )
    assert shuffle_bytes / cutting < 1.7
    # Each series has about 20,000 samples, so this block size makes some too long for a single task.
    with configured(spark, {"spark.waveframe.block_samples": 1250}):
        assert_same_rows(morphology.beat_template_match(*tables).toArrow(), result)


def read_signal_stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["signals"]).parquet(f"{folder}/signals.*")


@pytest.fixture
def stream_limits(monkeypatch):
    """Collect the Arrow batch size limits in effect during streaming writes."""
    batch_limits = set()
    original_write = Transaction.write

    def spy_write(txn, table, df):
        batch_limits.add(df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None))
        return original_write(txn, table, df)

    monkeypatch.setattr(Transaction, "write", spy_write)
    return batch_limits


BLOCKS = Table("blocks", "id bigint, values array<double>", ["id"])


def make_block_store(spark, path):
    """Create a store with 300 rows of 8 KB each, 100 of which were updated by an upsert."""
    store = Store(spark, path)
    for first_id in (0, 100):
        values_expr = f"transform(sequence(1, 1000), i -> double(xxhash64(id, i, {first_id}))) AS values"
        with store.commit("test") as txn:
            txn.write(
                BLOCKS,
                spark.range(first_id, first_id + 200).selectExpr("id", values_expr),
            )
    return store


def test_store_read_drops_superseded_rows_without_shuffling_arrays(spark, tmp_path):
    store = make_block_store(spark, tmp_path)
    result, shuffle_bytes = measure_shuffle_bytes(spark, lambda: store.read(BLOCKS))
    assert sorted(result["id"].to_pylist()) == list(range(300))
    assert shuffle_bytes / result.nbytes < 0.1


def test_large_key_lookup_does_not_shuffle_arrays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_FILTER_KEYS", 10)
    snapshot = make_block_store(spark, tmp_path).snapshot()
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: snapshot.read(BLOCKS, among=spark.range(50, 250))
    )
    assert sorted(result["id"].to_pylist()) == list(range(50, 250))
    assert shuffle_bytes / result.nbytes < 0.1


def test_resampling_error_limits_arrow_batch_size_in_default_session(
    plain_session, folder, tables, monkeypatch, capsys
):
    check_small_batches(
        fidelity.resampling_error, plain_session, folder, tables, monkeypatch, capsys
    )


def test_robust_templates_flag_outliers_without_reshuffling_shapes(
    spark, tables, tmp_path
):
    shapes = materialize_beat_shapes(*tables)
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: robust.robust_beat_templates(shapes, str(tmp_path))
    )
    assert all(
        row["dropped_round"] for row in result.to_pylist() if row["beat_type"] == "V"
    )
    assert shuffle_bytes / shapes.toArrow()["shape"].nbytes < 2.8


def test_noise_estimation_does_not_shuffle_timestamps_into_blocks(spark, tables):
    _, filter_bytes = measure_shuffle_bytes(spark, lambda: remove_baseline(tables[0]))
    # The finest wavelet band is materialized eagerly while the plan is built.
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: denoise(tables[0]).limit(0))
    assert shuffle_bytes / filter_bytes < 0.8


def test_template_match_materializes_beats_only_for_long_records(
    spark, tables, monkeypatch
):
    written_dfs = []
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: written_dfs.append(original_write(*args)) or written_dfs[-1],
    )
    signals, annotations = tables
    oversized_beat = annotations.filter("record_id = 1 AND ann_idx = 1").withColumns(
        {"ann_idx": lit(999), "rr": lit(10**9)}
    )
    assert (
        morphology.beat_template_match(
            signals, annotations.union(oversized_beat)
        ).count()
        == len(RECORD_IDS) * 2 * 100 + 2
    )
    sample_dfs = [
        df.select("record_id") for df in written_dfs if "voltage" in df.columns
    ]
    assert {row.record_id for df in sample_dfs for row in df.collect()} == {1}
