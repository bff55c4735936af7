"""Test data builders. All recordings, devices and corrupted files here are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from waveframe.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2025, 3, 9)
SHAPES_SCHEMA = (
    "record_id long, lead_no int, beat_idx long, beat_type string, shape array<double>"
)

# (offset from the R peak in seconds, width in seconds, amplitude in millivolts) of the P, Q, R, S and T waves.
NORMAL_WAVES = [
    (-0.18, 0.022, 0.16),
    (-0.03, 0.008, -0.12),
    (0, 0.012, 1.2),
    (0.03, 0.009, -0.25),
    (0.26, 0.045, 0.35),
]
VENTRICULAR_WAVES = [(0, 0.035, -1.5), (0.28, 0.06, 0.5)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, rows):
    """Build an input table from tuples. If a row omits the trailing arrival time, derive it from the row's key."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    rows = [
        row if len(row) == len(schema) else (*row, _arrival_time(*row[:2]))
        for row in rows
    ]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )


def heartbeat_signal(times, peak_times, symbols):
    waves = (VENTRICULAR_WAVES if symbol == "V" else NORMAL_WAVES for symbol in symbols)
    return sum(
        amplitude * np.exp(-0.5 * ((times - peak_time - offset) / width) ** 2)
        for peak_time, beat_waves in zip(peak_times, waves)
        for offset, width, amplitude in beat_waves
    )


def make_record(
    record_id, symbols, rate=250, start=0.0, beat_s=0.8, jitter_s=0.06, noise=0.01
):
    """Generate the sample and annotation rows of a realistic record. The first annotation is a rhythm annotation."""
    rng = np.random.default_rng(abs(record_id))
    lengths = np.round(
        rate * (beat_s + rng.uniform(-jitter_s, jitter_s, len(symbols)))
    ).astype(int)
    peaks = rate // 2 + np.cumsum(lengths) - lengths
    times = np.arange(peaks[-1] + lengths[-1] * 9 // 10) / rate
    ecg = heartbeat_signal(times, peaks / rate, symbols)
    leads = [
        gain * ecg + 0.3 * np.sin(times + gain) + rng.normal(0, noise, len(times))
        for gain in (1, -0.6)
    ]
    samples = [
        (record_id, i, *values)
        for i, values in enumerate(zip(np.round(start + times, 3), *leads))
    ]
    annotations = [(record_id, 0, 3, int(peaks[0]) - 3, "0.1", "+")]
    annotations += [
        (record_id, i + 1, int(peaks[i]), int(lengths[i]), "0:00.8", symbol)
        for i, symbol in enumerate(symbols)
    ]
    return samples, annotations


def combine_records(records):
    """Concatenate several records into one list of sample rows and one list of annotation rows."""
    return [sum(rows, []) for rows in zip(*records)]


def format_signal_file(samples):
    return "Time Voltage_Lead1 Voltage_Lead2\n" + "".join(
        f"{t:.3f} {v1:.3f} {v2:.3f}\n" for _, _, t, v1, v2 in samples
    )


def format_annotation_file(annotations):
    return "R_TimeIndex RR_interval BeatDuration BeatType\n" + "".join(
        " ".join(map(str, row[2:])) + "\n" for row in annotations
    )


def write_edge_case_records(folder):
    samples, annotations = combine_records(
        [
            _dirty_long_record(),
            _stalled_clock_record(),
            _dense_clock_record(),
            _shuffled_time_record(),
            *_small_records(),
        ]
    )
    rng = np.random.default_rng(0)
    signal_files, annotation_files = _make_deliveries()
    rates = {1: 250, 2: 360, 3: None, 4: 0, -5: 128} | dict.fromkeys(
        [6, 7, 8, 9, 10, 12, 13, *range(20, 28), 99], 250
    )
    write_tables(
        folder,
        signals=[samples[i] for i in rng.permutation(len(samples))],
        annotations=[annotations[i] for i in rng.permutation(len(annotations))],
        signal_files=signal_files,
        annotation_files=annotation_files,
        record_catalog=[
            (record_id, [None, "cart", "Cart"][record_id % 3], rate, BASE_TIMESTAMP)
            for record_id, rate in rates.items()
        ],
        lead_map=[
            *[
                (1, 1, "V5", 1),
                (1, 1, "MLII", 2),
                (1, 1, "MLII", 2),
                (1, 2, "V1", -4),
                (1, 3, "V2", 9),
            ],
            *[
                (2, 1, "V1", 0),
                (2, 2, "V1", 0),
                (3, 1, "../a b/Ω%", 0),
                (-5, 2, "", 0),
                (20, 1, "MLII", 0),
            ],
        ],
        probe_points=[
            (probe_id, *probe) for probe_id, probe in enumerate(_make_probes())
        ],
        excerpt_requests=[
            (request_id, *request)
            for request_id, request in enumerate(_EXCERPT_REQUESTS)
        ],
        beat_classes=[
            ("N", "normal"),
            ("L", "normal"),
            ("V", "ventricular"),
            ("r", "ventricular"),
            ("/", "other"),
        ],
    )


def _arrival_time(record_id, index):
    """Return a deterministic arrival time that simulates 50-row packets arriving out of order over three days."""
    return BASE_TIMESTAMP + timedelta(
        seconds=(7919 * (record_id + index // 50 + index % 2) ** 2) % 250_000 + 0.25
    )


def _replace_fields(row, **overrides):
    """Return a copy of a sample or annotation row with the given fields replaced."""
    names = (
        ["time", "lead1", "lead2"]
        if len(row) == 5
        else ["r_idx", "rr", "duration", "symbol"]
    )
    return *row[:2], *(
        overrides.get(name, value) for name, value in zip(names, row[2:])
    )


def _dirty_long_record():
    samples, annotations = make_record(
        1, "NNNNNNNVVNNNNNVVVNNNNNNNVNNNNNNN", start=-3.0
    )
    sample_overrides = {
        10: {"time": None},
        11: {"time": NAN},
        12: {"time": INF},
        300: {"lead1": -INF},
        301: {"lead2": NAN},
    }
    sample_overrides |= {
        400: {"time": samples[399][2]},
        500: {"time": samples[499][2]},
        499: {"lead1": None},
    }
    sample_overrides |= {
        700: {"time": samples[690][2] + 0.001},
        900: {"time": 15.0015},
        6000: {"time": 400.0},
    }
    sample_overrides |= {
        i: {"lead2": None}
        for i in [*range(1240, 1260), *range(2200, 2900), 3399, 3899, 4398]
    }
    sample_overrides |= {i: {"lead1": 5.115} for i in range(3000, 3040)} | {
        i: {"lead1": 0.2} for i in range(4500, 4750)
    }
    sample_overrides |= {5000: {"lead1": None, "lead2": NAN}}
    samples = [
        _replace_fields(row, **sample_overrides.get(row[1], {}))
        for row in samples
        if not 1500 <= row[1] < 1625
    ]
    ann_overrides = {
        3: {"r_idx": None},
        5: {"rr": None},
        10: {"rr": 65535},
        12: {"rr": -7},
        16: {"symbol": "~"},
        19: {"rr": 0},
    }
    ann_overrides |= {20: {"rr": 10**18}, 21: {"symbol": "r"}, 22: {"symbol": "E"}}
    ann_overrides |= {27: {"r_idx": -40}, 28: {"rr": 1}, 29: {"rr": 2}}
    annotations = [
        _replace_fields(row, **ann_overrides.get(row[1], {}))
        for row in annotations
        if row[1] != 24
    ]
    annotations += [
        (1, 40, 3000, 1500, None, "/"),
        (1, 1000, 3100, 2114, "", "L"),
        (1, 1001, 10**7, 200, "x", "N"),
    ]
    return samples + samples[::97], annotations + annotations[::5]


def _stalled_clock_record():
    samples, annotations = make_record(2, "NNLLNVVN", rate=360, start=10.0)
    samples = [
        _replace_fields(row, time=11.0) if 400 < row[1] < 1200 else row
        for row in samples
    ]
    samples[360] = _replace_fields(samples[360], lead1=None)
    return samples + [samples[2000]] * 1200, annotations + [annotations[2]] * 30


def _dense_clock_record():
    samples, annotations = make_record(3, "NNNVNNN")
    return [_replace_fields(row, time=1e-6 * row[1]) for row in samples], annotations


def _shuffled_time_record():
    samples, annotations = make_record(4, "NNV", rate=128)
    times = np.random.default_rng(4).permutation(len(samples))
    return [
        _replace_fields(row, time=time / 16) for row, time in zip(samples, times)
    ], annotations


def _small_records():
    def make_annotations(record_id, *rows):
        return [
            (record_id, 2 * i + 5, r_idx, rr, "1", symbol)
            for i, (r_idx, rr, symbol) in enumerate(rows)
        ]

    samples, annotations = make_record(-5, "NNNNNNNN", rate=128, start=-100.0)
    yield [_replace_fields(row, lead1=None) for row in samples], annotations
    yield [(6, 0, 2.0, 1.5, -1.0)], make_annotations(6, (0, 1, "N"), (-1, 5, "N"))
    yield [(7, 0, 0.0, 1.0, 2.0), (7, 9, 9.0, 3.0, None)], make_annotations(
        7, (0, 1, None), (None, 1, "N"), *[(-1, 10, "N")] * 11
    )
    flat_samples = [(8, i, float(i), 0.7, 0.0) for i in range(21)]
    yield flat_samples, make_annotations(
        8, (0, 4, "N"), (4, 8, "N"), (12, 8, "N "), (13, 3, "Ｎ")
    )
    non_beats = [(500, 9, ""), (509, 9, None), (530, 9, "v")]
    yield [], make_annotations(
        9, (0, 250, "N"), (250, 250, "N"), *non_beats, (None, 9, "V"), (9, 9, "V")
    )
    yield [(10, i, i / 250, i % 3 / 2, -0.0) for i in range(9)], []
    yield make_record(11, "NVN")
    yield [(12, i, None, 1.0, 1.0) for i in range(3)], make_annotations(
        12, (0, 1, "N"), (0, 2, "N")
    )
    yield [
        (13, i, time, i, -i) for i, time in enumerate([-0.0, 0.0, 0.25, 0.504, 0.508])
    ], make_annotations(13, (1, 2, "N"))


def _make_probes():
    times = [None, NAN, INF, -1e300, -3.001, 400.1]
    times += [
        -3.0,
        -2.998,
        -0.002,
        0.0,
        0.0005,
        1.999,
        2.0,
        2.0,
        3.2,
        7.0,
        200.0,
        400.0,
    ]
    return product([1, 3, 4, -5, 6, 7, 9], [1, 2, 3], times)


_EXCERPT_REQUESTS = [
    *[
        (1, 0.25, 1.3, 5),
        (1, -4.0, 401.0, 20_000),
        (1, 9.0, 1.0, 33),
        (1, 2.0, 2.0, 3),
        (1, 1.0, 5.0, 1),
    ],
    *[
        (1, 1.0, 2.0, 0),
        (1, 1.0, 2.0, -1),
        (1, 1.0, 2.0, None),
        (1, None, 2.0, 4),
        (1, 1.0, NAN, 4),
        (1, -INF, 2.0, 4),
    ],
    *[(6, 2.0, 3.0, 2), (9, 0.0, 1.0, 4), (3, 0.0, 0.002, 40), (7, 0.0, 9.0, 4)],
]


def _make_deliveries():
    samples, annotations = make_record(20, "NNVN")
    valid_signal = format_signal_file(samples)
    valid_annotations = format_annotation_file(annotations)
    malformed_signal = (
        " \r\n\n\tVoltage_Lead2 Extra  Time\tVoltage_Lead1 Time\r\n"
        "+0.100 x 0 1.250e-01 9\r\n\r\nNaN x 1 .5 9 surplus\n0,125 x 2 5. 9\n0.5d x 3 Inf\n1e999 x 4 −1\n"
        '- x 4 2E1\n"1" x 5\n7 x 6.5 1\u0085\n7 x 7 -3\n7 x 7 -3\n8\rx\r8\r4'
    )
    malformed_annotations = (
        "BeatType R_TimeIndex Channel RR_interval BeatDuration\n"
        '" +3 0 -2 0:00.8\nN NaN 0 212.5 NaN\nN 1234567890123456789 0 007 é\nNaN ٣ 0\nＮ 5 0 1e2 1 more\n'
    )
    corrected_annotations = format_annotation_file(
        make_record(-5, "NNNNVNNN", rate=128)[1][:7]
    )
    signal_files = [
        *[
            (20, 0, valid_signal[:300]),
            (20, 1, valid_signal),
            (21, 0, valid_signal),
            (21, 0, malformed_signal),
            (22, 2, ""),
        ],
        *[
            (22, 1, valid_signal),
            (23, 0, valid_signal),
            (25, 0, format_signal_file(samples[:1])),
            (26, 2, valid_signal),
        ],
        *[
            (27, 1, valid_signal.replace("Time", "time")),
            (28, 0, valid_signal),
            (3, 1, format_signal_file(samples[:700])),
        ],
        *[(4, 0, "Time Voltage_Lead1 Voltage_Lead2"), (7, 0, " \n\t\r\n")],
    ]
    annotation_files = [
        *[
            (20, 2, valid_annotations),
            (21, 1, malformed_annotations),
            (22, 0, valid_annotations),
            (24, 0, valid_annotations),
            (25, 0, valid_annotations),
        ],
        *[
            (26, 0, format_annotation_file(annotations[:1])),
            (27, 0, valid_annotations),
            (28, 2, valid_annotations),
            (8, 1, valid_annotations),
        ],
        *[
            (2, 0, malformed_annotations),
            (-5, 1, corrected_annotations),
            (6, 0, "BeatType\nN"),
        ],
    ]
    return _assign_file_ids(signal_files), _assign_file_ids(annotation_files)


def _assign_file_ids(files):
    return [
        (100 + i, record_id, BASE_TIMESTAMP + timedelta(day), text)
        for i, (record_id, day, text) in enumerate(files)
    ]
