"""Tests for wave delineation on synthetic beats with known wave positions."""

import numpy as np
import pytest

from tests.made_up import NORMAL_WAVES, combine_records, make_input_df, make_record
from waveframe.analysis.waves import delineate_waves

WAVE_POINT_COLUMNS = [
    f"{wave}_{point}_s"
    for wave in ("p", "qrs", "t")
    for point in ("onset", "peak", "end")
]
SAMPLE_RATES_HZ = {1: 128, 2: 250, 3: 360}


@pytest.fixture(scope="module")
def found(spark):
    """Return fiducial points for upright and inverted leads at three sample rates, in seconds from each R peak."""
    records = [
        make_record(record_id, "NNNNVNNNNVNNN", rate=rate, beat_s=0.9)
        for record_id, rate in SAMPLE_RATES_HZ.items()
    ]
    samples, annotations = combine_records(records)
    result = delineate_waves(
        make_input_df(spark, "signals", samples),
        make_input_df(spark, "annotations", annotations),
    ).toPandas()
    peak_times = {
        (record_id, ann_idx - 1): r_idx / SAMPLE_RATES_HZ[record_id]
        for record_id, ann_idx, r_idx, *_ in annotations
    }
    result[WAVE_POINT_COLUMNS] -= np.array(
        [[peak_times[key]] for key in zip(result["record_id"], result["beat_idx"])]
    )
    return result


def test_returns_one_row_per_beat_and_lead(found):
    assert len(found) == 13 * 2 * len(SAMPLE_RATES_HZ)


def test_normal_beat_fiducial_points_match_ground_truth(found):
    (p, p_width, _), (q, q_width, _), _, (s, s_width, _), (t, t_width, _) = NORMAL_WAVES
    expected = [
        p - 2.5 * p_width,
        p,
        p + 2.5 * p_width,
        q - 2 * q_width,
        0,
        s + 2 * s_width,
    ]
    expected += [t - 2.5 * t_width, t, t + 2.5 * t_width]
    errors = (
        (found[found["beat_type"] == "N"][WAVE_POINT_COLUMNS] - expected)
        .abs()
        .fillna(np.inf)
    )
    assert (errors.quantile(0.9, interpolation="higher") <= 0.03).all()


def test_ventricular_beats_have_wider_qrs(found):
    qrs_widths = found.groupby("beat_type")["qrs_ms"]
    assert qrs_widths.max()["N"] < 120 < qrs_widths.min()["V"]
