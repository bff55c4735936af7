"""Tests for packed binary records. The corrupt files are synthetic test data."""

import pandas as pd
import pytest

from tests.conftest import configured
from tests.made_up import INF, NAN, make_input_df
from waveframe.sources.packed import read_packed_records, write_packed_records


@pytest.mark.parametrize("part_rows", [2, 1000])
def test_frames_encode_rounded_clipped_and_missing_values_and_fill_gaps(
    spark, tmp_path, part_rows
):
    voltages = {
        -3: (1.0, -0.005),
        -2: (0.0025, -0.0025),
        -1: (1e308, -11.0),
        6: (None, NAN),
        7: (-INF, 0.0),
    }
    rows = [(1, sample_idx, None, *pair) for sample_idx, pair in voltages.items()]
    with configured(
        spark,
        {"spark.waveframe.part_rows": part_rows, "spark.waveframe.block_samples": 4},
    ):
        write_packed_records(
            make_input_df(
                spark, "signals", [*rows, rows[0], (-2, 2**62, 0.0, 0.0, 0.0)]
            ),
            str(tmp_path),
        )
        samples_df, errors_df = read_packed_records(spark, str(tmp_path))
    frames = ["C8F0FF", "010000", "FF8701", *["008800"] * 7, "000800"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "-2.dat",
        "1.dat",
        "index",
    ]
    assert (tmp_path / "1.dat").read_bytes() == bytes.fromhex("".join(frames))
    values = [
        (1.0, -0.005),
        (0.005, 0.0),
        (10.235, -10.235),
        *[(None, None)] * 7,
        (None, 0.0),
    ]
    expected = [
        (1, sample_idx, frame_hex, *pair)
        for sample_idx, (frame_hex, pair) in enumerate(zip(frames, values), -3)
    ]
    assert (
        sorted(samples_df.collect()) == [(-2, 2**62, "000000", 0.0, 0.0), *expected]
        and errors_df.isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_packed_records(make_input_df(spark, "signals", rows), str(tmp_path))
