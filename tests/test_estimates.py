"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.conftest import configured
from waveframe.analysis.simplify import simplify_series
from waveframe.queries import records, signals


@pytest.fixture(params=["awkward", "ward"])
def data(request):
    if request.param == "awkward":
        request.getfixturevalue("tiny_units")
    return request.getfixturevalue(request.param)


def assert_near_percentile(values, estimate, percent, tolerance):
    """Assert that the estimate is one of the values and ranks within ``tolerance`` percent (per column if 2-D)."""
    assert (np.abs(values - estimate).min(axis=0) <= 1e-8).all()
    assert (
        (values < estimate - 1e-8).sum(axis=0)
        <= (percent + tolerance) * len(values) / 100
    ).all()
    assert (
        (values <= estimate + 1e-8).sum(axis=0)
        >= (percent - tolerance) * len(values) / 100
    ).all()


def test_voltage_quantiles(spark, data):
    result = signals.approx_voltage_quantiles(spark, data.path).collect()
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert sorted(row[:3] for row in result) == sorted(
        (*key, pct) for key in data.filtered for pct in percentiles
    )
    for row in result:
        voltages = data.filtered[row.record_id, row.lead_no][2]
        assert row.n_samples == len(voltages)
        assert_near_percentile(voltages, row.voltage, row.pct, 0.5)


def test_rr_interval_quantiles(spark, data):
    rr_by_class = defaultdict(list)
    for record_id, annotations in data.marks.items():
        rate = data.catalog.get(record_id, {}).get("sample_rate_hz") or 0
        for _, _, rr, _, symbol in annotations:
            if rate > 0 and (rr or 0) > 0 and symbol in data.classes:
                rr_by_class[data.classes[symbol]].append(1000.0 * rr / rate)
    result = records.approx_rr_quantiles(spark, data.path).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (name, pct) for name in rr_by_class for pct in (5, 25, 50, 75, 95)
    )
    for row in result:
        assert row.n_beats == len(rr_by_class[row.beat_class])
        assert_near_percentile(
            np.array(rr_by_class[row.beat_class]), row.rr_ms, row.pct, 1
        )


def test_simplify_series_meets_error_and_size_bounds(spark, data):
    result = signals.simplify_series(spark, data.path).toPandas().sort_values("time_s")
    simplified = dict(iter(result.groupby(["record_id", "lead_no"])))
    assert set(simplified) == set(data.series)
    for key, (idx, t, v) in data.series.items():
        is_retained = np.isin(idx, simplified[key]["sample_idx"])
        assert is_retained[0] and is_retained[-1]
        assert simplified[key]["time_s"].tolist() == t[is_retained].tolist()
        assert simplified[key]["voltage"].tolist() == v[is_retained].tolist()
        assert (
            np.abs(np.interp(t, t[is_retained], v[is_retained]) - v).max()
            <= 0.05 + 1e-8
        )
    assert len(result) <= 1.5 * sum(
        brute_force.count_douglas_peucker_points(t, v, 0.05)
        for _, t, v in data.series.values()
    )


@pytest.mark.parametrize(
    ("voltage", "most"), [("id / 1000", 2), ("double(abs(id % 20 - 10))", 1.05 * 6000)]
)
def test_simplify_reduces_linear_and_periodic_signals_to_about_their_vertices(
    spark, voltage, most
):
    columns = [
        "1L AS record_id",
        "id AS sample_idx",
        "id / 250 AS time_s",
        "double(NULL) AS voltage_lead2",
    ]
    assert (
        2
        <= simplify_series(
            spark.range(60_000).selectExpr(*columns, f"{voltage} AS voltage_lead1")
        ).count()
        <= most
    )


@pytest.mark.parametrize("period", [20, 150, 600, 720, 800, 1000, 2000])
def test_simplify_keeps_about_one_sample_per_triangle_wave_vertex(spark, period):
    columns = [
        "1L AS record_id",
        "id AS sample_idx",
        "id / 250 AS time_s",
        "double(NULL) AS voltage_lead2",
    ]
    wave = spark.range(65_536).selectExpr(
        *columns, f"abs(id % {period} * 2 / {period} - 1) AS voltage_lead1"
    )
    assert simplify_series(wave).count() == pytest.approx(2 * 65_536 / period, abs=3)


@pytest.mark.parametrize(
    ("length", "block_samples"), [(194_401, 1 << 16), (21_601, 1024)]
)
def test_simplified_segments_span_block_boundaries(spark, length, block_samples):
    sample_idx = np.arange(length)
    t = sample_idx / 360
    ramp = np.linspace(0, 1, length)
    rng = np.random.default_rng(0)
    hum = 0.04 * np.sin(2 * np.pi * 50 * t)
    is_interior = (0 < ramp) & (ramp < 1)
    waveforms = [
        hum,
        0 * t,
        4 * ramp,
        hum + ramp,
        3 * np.abs(ramp - 0.4),
        np.sin(9 * ramp),
        np.floor(2.5 * ramp),
    ]
    waveforms += [
        is_interior * rng.uniform(-0.05, 0.05, length),
        is_interior * np.sign(hum) * 0.045,
        np.where(ramp < 0.9, hum, 1),
    ]
    series = [*(np.round(waveform * 200) / 200 for waveform in waveforms), 2 * ramp**2]
    columns = {"sample_idx": sample_idx, "time_s": t, "voltage_lead2": np.nan * t}
    tables = (
        pa.table(columns | {"record_id": [record_id] * length, "voltage_lead1": v})
        for record_id, v in enumerate(series)
    )
    with configured(spark, {"spark.waveframe.block_samples": block_samples}):
        result = simplify_series(
            spark.createDataFrame(pa.concat_tables(tables))
        ).toPandas()
    for record_id, v in enumerate(series):
        retained_idx = np.sort(
            result.loc[result["record_id"] == record_id, "sample_idx"]
        )
        assert (retained_idx[0], retained_idx[-1]) == (0, length - 1) and np.diff(
            retained_idx
        ).all()
        assert (
            np.abs(np.interp(t, t[retained_idx], v[retained_idx]) - v).max()
            <= 0.05 + 1e-8
        )
        assert len(retained_idx) <= 1.5 * brute_force.count_douglas_peucker_points(
            t, v, 0.05, enough=len(retained_idx)
        ), record_id
