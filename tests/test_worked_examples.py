"""Worked examples for the core operators, on records small enough to verify by hand."""

import numpy as np
import pytest

from tests.made_up import make_input_df
from waveframe.model import SERIES_KEYS
from waveframe.operators import annotations as marks
from waveframe.operators import beats, records, resample
from waveframe.operators.interpolate import interpolate_linear
from waveframe.operators.series import pack_series
from waveframe.sources.standard_records import standard_catalog, standard_lead_map

TIMES = [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0]
LEAD1 = [0.0, 2.0, 4.0, 2.0, 0.0, -2.0, -4.0, 0.0]


@pytest.fixture(scope="module")
def signals(spark):
    return make_input_df(
        spark,
        "signals",
        [(100, i, t, v, 10 - 2 * t) for i, (t, v) in enumerate(zip(TIMES, LEAD1))],
    )


@pytest.fixture(scope="module")
def annotations(spark):
    return make_annotations_df(spark, "N")


def make_annotations_df(spark, symbol):
    data = [
        (100, 0, 0, 1, "0.0", "+"),
        (100, 1, 1, 3, "0.5", symbol),
        (100, 2, 4, 2, "2.0", "V"),
    ]
    return make_input_df(spark, "annotations", data)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def values(df, *columns):
    """Return the values of the last column, sorted by the preceding columns."""
    return [row[-1] for row in rows(df, *columns)]


def test_drops_first_annotation_and_shifts_the_rest(annotations):
    shifted_df = marks.shift_annotations(marks.drop_first_annotation(annotations))
    assert rows(shifted_df, "beat_idx", "r_idx", "rr", "beat_type") == [
        (0, 2, 4, "N"),
        (1, 5, 3, "V"),
    ]


def test_assemble_beats_spaces_beats_evenly_on_both_leads(annotations):
    beats_df = marks.assemble_beats(marks.drop_first_annotation(annotations), width=5)
    expected = [
        (lead_no, *beat) for lead_no in (1, 2) for beat in [(2, 5, "N"), (7, 5, "V")]
    ]
    assert (
        rows(beats_df, "lead_no", "start_time", "rr_interval", "beat_type") == expected
    )


@pytest.mark.parametrize("symbol", ["~", "v", None])
def test_non_beat_symbol_excludes_record_unless_keep_valid_is_set(spark, symbol):
    annotations_df = marks.drop_first_annotation(make_annotations_df(spark, symbol))
    assert marks.assemble_beats(annotations_df, width=5).isEmpty()
    valid_df = marks.assemble_beats(annotations_df, width=5, keep_valid=True).filter(
        "lead_no = 1"
    )
    assert rows(valid_df, "beat_idx", "start_time", "beat_type") == [(1, 7, "V")]


def test_uniform_grid_ends_one_step_before_last_sample(signals, annotations):
    extent_df = resample.compute_series_extents(signals, annotations, width=5).filter(
        "lead_no = 1"
    )
    assert rows(
        extent_df, "n_samples", "n_beats", "t_start", "t_end", "n_points", "step"
    ) == [(8, 2, 0.0, 4.0, 10, 0.4)]
    assert values(
        resample.build_uniform_grid(extent_df), "grid_idx", "time_s"
    ) == pytest.approx(0.4 * np.arange(10))


def test_resample_record_interpolates_linearly(signals, annotations):
    resampled_df = resample.resample_record(
        pack_series(signals, marks.count_beats(annotations)), width=5
    )
    expected = [
        0,
        1.6,
        3.2,
        3.2,
        1.6,
        0,
        -1.6,
        -3.2,
        -3.2,
        -1.6,
        *(10 - 0.8 * np.arange(10)),
    ]
    assert values(resampled_df, "lead_no", "grid_idx", "voltage") == pytest.approx(
        expected
    )


def test_interpolation_range_ends_at_last_sample_inclusive(spark, signals):
    probes_df = make_input_df(
        spark,
        "probe_points",
        [(1, 100, 1, 3.5), (2, 100, 1, 4.0), (3, 100, 1, 4.1), (4, 100, 1, 0.25)],
    )
    result_df = interpolate_linear(pack_series(signals), probes_df, max_gap_s=0.5)
    expected = [
        (1, "in_gap", None),
        (2, "ok", 0.0),
        (3, "outside", None),
        (4, "ok", 1.0),
    ]
    assert rows(result_df, "probe_id", "status", "voltage") == expected


def test_keeps_ticks_within_bigint_range_and_reports_overflow_rows(spark):
    times = [(2**62 + 2**20) / 250, (2**63 - 1) / 250, 1e300]
    signals = make_input_df(
        spark,
        "signals",
        [(1, sample_idx, time, 1.0, None) for sample_idx, time in enumerate(times)],
    )
    candidate_ticks = [
        *range(2**62 + 2**20 - 9000, 2**62 + 2**20 + 9000),
        *range(2**63 - 9000, 2**63),
    ]
    ticks_df = resample.explode_ticks(resample.resample_to_rate(pack_series(signals)))
    assert values(ticks_df, "tick") == [
        tick for tick in candidate_ticks if float(tick) / 250 in times
    ]
    assert values(resample.find_tick_overflow_rows(signals), "sample_idx") == [2]


def test_inclusive_grid_contains_both_endpoints(spark):
    grid_df = resample.build_inclusive_grid(
        make_input_df(spark, "excerpt_requests", [(1, 100, 0.25, 1.3, 5)])
    )
    assert values(grid_df, "grid_idx", "time_s") == pytest.approx(
        [0.25, 0.5125, 0.775, 1.0375, 1.3]
    )


def test_extracts_and_upsamples_beats(signals, annotations):
    raw_beats_df = beats.extract_raw_beats(signals, annotations).filter("lead_no = 1")
    assert values(raw_beats_df, "beat_idx", "voltage") == [[4, 2, 0], [-2, -4]]
    assert rows(beats.upsample_beats(raw_beats_df, width=5), "time_s", "voltage") == [
        ([1, 1.25, 1.5, 1.75, 2], [4, 3, 2, 1, 0]),
        ([2.5, 2.625, 2.75, 2.875, 3], [-2, -2.5, -3, -3.5, -4]),
    ]


@pytest.mark.parametrize(
    ("beat", "width", "stretched"),
    [
        ([0, 8, 16], 4, [0, 4, 8, 16]),
        ([0, 8, 16], 5, [0, 4, 8, 12, 16]),
        ([0, 8, 16], 6, [0, 2, 4, 8, 12, 16]),
        ([0, 8, 16], 3, [0, 8, 16]),
        ([0, 8, 16], 2, [0, 8, 16]),
        ([7], 3, [7, 7, 7]),
    ],
)
def test_upsample_beats_inserts_midpoints_left_to_right(spark, beat, width, stretched):
    samples = [float(value) for value in beat]
    metadata_schema = (
        "start long, n_samples long, next_time double, next_voltage double"
    )
    schema = f"{metadata_schema}, time_s array<double>, voltage array<double>"
    segment_df = spark.createDataFrame(
        [(0, len(beat), None, None, samples, samples)], schema
    )
    assert rows(beats.upsample_beats(segment_df, width), "time_s", "voltage") == [
        (stretched, stretched)
    ]


def test_describe_leads_resolves_standard_lead_names(spark):
    catalog = standard_catalog(spark)
    leads_df = records.describe_leads(
        catalog.union(spark.range(999, 1000)), standard_lead_map(spark)
    )
    lead_names = {row[:2]: row[2] for row in rows(leads_df, *SERIES_KEYS, "lead_name")}
    expected = {
        100: ("MLII", "V5"),
        101: ("MLII", "V1"),
        102: ("MLII", "V2"),
        114: ("V5", "MLII"),
        124: ("MLII", "V4"),
    }
    expected[999] = ("NON", "NON")
    assert len(lead_names) == 2 * 49
    assert {
        record_id: (lead_names[record_id, 1], lead_names[record_id, 2])
        for record_id in expected
    } == expected
