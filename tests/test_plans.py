"""Tests for the query plan properties that determine whether a job scales."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, size, xxhash64

from tests.compare import assert_matches_parts
from tests.conftest import SMALL_SIZE_SETTINGS, configured
from tests.made_up import combine_records, make_input_df, make_record
from waveframe.operators import beats as cutting
from waveframe.operators import series as packing
from waveframe.operators.annotations import count_beats
from waveframe.operators.beats import extract_raw_beats
from waveframe.operators.resample import split_grid_ranges, resample_record
from waveframe.operators.series import pack_series, build_raw_chunks
from waveframe.plans.normalize import normalize_records
from waveframe.queries import discover_queries
from waveframe.sources.tables import read_table, read_tables
from waveframe.tuning import get_tuning_config


def get_executed_plan(df, capsys):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    checksum_df = df.agg(bit_xor(xxhash64(*df.columns)))
    checksum_df.collect()
    checksum_df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["remove_baseline", "reconstruct_missing_lead"])
def test_plan_scans_voltages_once_and_uses_only_equi_joins(spark, ward, capsys, name):
    plan = get_executed_plan(discover_queries()[name](spark, ward.path), capsys)
    assert (
        sum(
            "FileScan" in line and "voltage_lead1" in line for line in plan.splitlines()
        )
        == 1
    )
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


def test_normalize_packs_only_records_in_catalog(spark, ward, tmp_path, monkeypatch):
    packed_dfs = []
    original_gather = packing._gather_buckets
    monkeypatch.setattr(
        packing,
        "_gather_buckets",
        lambda df: packed_dfs.append(df) or original_gather(df),
    )
    *tables, catalog, lead_map = read_tables(
        spark, ward.path, "signals", "annotations", "record_catalog", "lead_map"
    )
    record_id = min(
        key for key in ward.catalog if (key, 1) in ward.series and ward.beats(key)
    )
    normalize_records(
        *tables,
        catalog.filter(f"record_id = {record_id}"),
        lead_map,
        str(tmp_path),
        width=2,
    )
    assert [df.select("record_id").distinct().collect() for df in packed_dfs] == [
        [(record_id,)]
    ]


def test_oversized_beat_routes_only_its_record_to_long_beat_path(spark, monkeypatch):
    captured_runs = []
    original_cut_long = cutting._cut_long
    monkeypatch.setattr(
        cutting,
        "_cut_long",
        lambda runs, ranges: captured_runs.append(runs)
        or original_cut_long(runs, ranges),
    )
    samples, annotation_rows = combine_records(
        make_record(record_id, "NN", rate=50) for record_id in (1, 2)
    )
    annotations = make_input_df(
        spark, "annotations", [*annotation_rows, (2, 9, 5, 10**9, "", "N")]
    )
    beats = extract_raw_beats(make_input_df(spark, "signals", samples), annotations)
    assert (
        captured_runs[0].select("record_id").distinct().collect() == [(2,)]
        and beats.count() == 10
    )


def test_sample_count_reads_only_key_columns(spark, ward, capsys):
    plan = get_executed_plan(
        discover_queries()["reconcile_catalog"](spark, ward.path), capsys
    )
    assert "ReadSchema: struct<record_id:bigint,sample_idx:bigint>" in plan


@pytest.mark.parametrize("broadcast_bytes", [1, 1000])
def test_chunk_size_is_bounded_with_irregular_timestamps(
    spark, tiny_units, awkward, broadcast_bytes
):
    overrides = {
        "spark.waveframe.broadcast_bytes": broadcast_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 0,
    }
    with configured(spark, overrides):
        chunks = build_raw_chunks(read_table(spark, awkward.path, "signals"))
        max_chunk_size, n_samples = chunks.agg(
            F.max(size("time_s")), F.sum("size")
        ).first()
    assert max_chunk_size <= SMALL_SIZE_SETTINGS["crowded_bucket_rows"]
    assert n_samples == sum(len(times) for _, times, _ in awkward.series.values())


def test_coarse_grid_is_exact_and_shuffles_only_adjacent_samples(spark, awkward):
    signals, annotations = (
        read_table(spark, awkward.path, name) for name in ("signals", "annotations")
    )
    series = pack_series(signals, count_beats(annotations))
    grid_ranges = split_grid_ranges(series, 3)
    assert grid_ranges.filter("size(time_s) > 4 * (grid_to - grid_from)").isEmpty()
    expected = (
        {
            "record_id": key[0],
            "lead_no": key[1],
            "grid_idx": range(len(grid)),
            "time_s": grid,
            "voltage": voltages,
        }
        for key, grid, voltages in awkward.resampled(awkward.series, width=3)
    )
    assert_matches_parts(resample_record(series, width=3).toArrow(), expected)


def test_oversized_beat_is_split_across_rows(spark, tiny_units, awkward):
    signals, annotations = (
        read_table(spark, awkward.path, name) for name in ("signals", "annotations")
    )
    beats = extract_raw_beats(signals, annotations)
    max_beat_samples, max_row_samples = beats.agg(
        F.max("n_samples"), F.max(size("time_s"))
    ).first()
    assert max_row_samples <= SMALL_SIZE_SETTINGS["block_samples"] < max_beat_samples


def test_tuning_sizes_must_be_positive(spark):
    with configured(spark, {"spark.waveframe.window_rows": 0}), pytest.raises(
        ValueError, match="window_rows"
    ):
        get_tuning_config(spark.range(1))
