"""Tests for the Parquet storage size of long-format results. All recordings are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from tests.brute_force import Dataset
from tests.compare import assert_matches_parts, assert_same_rows
from tests.conftest import configured
from tests.made_up import combine_records, make_record, write_tables
from tests.test_data_moved import measure_shuffle_bytes
from waveframe.operators.beats import explode_points, upsample_beats, extract_raw_beats
from waveframe.operators.series import pack_series, series_extents
from waveframe.queries import steps
from waveframe.sources.tables import read_table, read_tables


@pytest.fixture(scope="module")
def records(tmp_path_factory):
    path = tmp_path_factory.mktemp("recordings")
    samples, annotations = combine_records(
        make_record(record_id, "NNVNN") for record_id in range(1, 21)
    )
    write_tables(
        path,
        signals=[(*row[:3], round(row[3], 2), round(row[4], 2)) for row in samples],
        annotations=annotations,
    )
    return Dataset(path)


def stored(df, folder):
    """Round-trip ``df`` through Parquet and return the table and the compressed bytes per ``time_s`` value.

    Dictionary encoding is disabled because the time values in large files exceed any dictionary size limit.
    """
    df.write.option("parquet.enable.dictionary", "false").mode("append").parquet(
        str(folder)
    )
    footers = [pq.read_metadata(path) for path in folder.glob("*.parquet")]
    time_col_idx = df.columns.index("time_s")
    n_bytes = sum(
        footer.row_group(0).column(time_col_idx).total_compressed_size
        for footer in footers
        if footer.num_rows
    )
    table = pq.read_table(folder)
    return table, n_bytes / len(table)


def iter_resampled_grids(dataset):
    for key, grid, voltages in dataset.resampled(dataset.series):
        yield {
            "record_id": key[0],
            "lead_no": key[1],
            "grid_idx": range(len(grid)),
            "time_s": grid,
        }, voltages


def test_uniform_grid_compresses_times_shared_by_both_leads(spark, records, tmp_path):
    actual, bytes_per_value = stored(steps.uniform_grid(spark, records.path), tmp_path)
    assert_matches_parts(actual, (grid for grid, _ in iter_resampled_grids(records)))
    assert bytes_per_value < 5.5


def test_series_extents_does_not_shuffle_voltages_or_sample_indexes(spark, records):
    signals = read_table(spark, records.path, "signals")
    extents, n_bytes = measure_shuffle_bytes(spark, lambda: series_extents(signals))
    assert sum(extents["n_samples"].to_pylist()) == 2 * signals.count()
    assert n_bytes / measure_shuffle_bytes(spark, lambda: pack_series(signals))[1] < 0.5


def test_upsampled_beats_compress_shared_times(spark, records, tmp_path):
    actual, bytes_by_time = stored(
        steps.stretch_beats(spark, records.path), tmp_path / "by-time"
    )
    segments = extract_raw_beats(
        *read_tables(spark, records.path, "signals", "annotations")
    )
    expected, bytes_by_beat = stored(
        explode_points(upsample_beats(segments)), tmp_path / "by-beat"
    )
    assert_same_rows(actual, expected, tolerance=0)
    assert bytes_by_time / bytes_by_beat < 0.7


def test_upsampling_partition_count_scales_with_output_points(spark, records):
    with configured(spark, {"spark.waveframe.part_rows": 2 * 2114}):
        partition_ids = steps.stretch_beats(spark, records.path).selectExpr(
            "spark_partition_id() AS task"
        )
        assert partition_ids.distinct().count() >= 20
