"""Single-machine reference implementations of the signal computations, independent of the library code."""

import math
import re
from collections import defaultdict
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

WIDTH = 2114
BEAT_SYMBOLS = set("NLRBAaJSVrFejnE/fQ?")

# The sym5 low-pass filter coefficients and the corresponding high-pass quadrature mirror filter.
LOW_PASS = [
    0.027333068345077982,
    0.029519490925774643,
    -0.039134249302383094,
    0.1993975339773936,
    0.7234076904024206,
    0.6339789634582119,
    0.01660210576452232,
    -0.17532808990845047,
    -0.021101834024758855,
    0.019538882735286728,
]
HIGH_PASS = [(-1) ** (j + 1) * LOW_PASS[9 - j] for j in range(10)]


def is_finite(value):
    return value is not None and math.isfinite(value)


def rms(values):
    return math.sqrt(np.mean(np.square(values)))


def table(parts):
    """Concatenate column dicts into a pandas DataFrame, broadcasting scalars to constant columns."""
    frames = [
        pd.DataFrame(part if any(np.ndim(value) for value in part.values()) else [part])
        for part in parts
    ]
    return (
        pd.concat([frame.astype(object) for frame in frames], ignore_index=True)
        if frames
        else pd.DataFrame()
    )


def decompose(x):
    bands = {}
    for level in range(1, 9):
        n = len(x)
        k = np.arange((n + 9) // 2)
        mirrored = np.concatenate([x, x[::-1]])
        bands[f"D{level}"] = sum(
            HIGH_PASS[j] * mirrored[(2 * k + 1 - j) % (2 * n)] for j in range(10)
        )
        x = sum(LOW_PASS[j] * mirrored[(2 * k + 1 - j) % (2 * n)] for j in range(10))
    return bands | {"A8": x}


def reconstruct(bands, n, zeroed=()):
    bands = {name: values * (name not in zeroed) for name, values in bands.items()}
    x = bands["A8"]
    for level in range(8, 0, -1):
        out = np.zeros(len(bands[f"D{level - 1}"]) if level > 1 else n)
        for j in range(10):
            i = 2 * np.arange(len(x)) + 1 - j
            in_bounds = (i >= 0) & (i < len(out))
            out[i[in_bounds]] += (x * LOW_PASS[j] + bands[f"D{level}"] * HIGH_PASS[j])[
                in_bounds
            ]
        x = out
    return x


def remove_baseline(x):
    return reconstruct(decompose(x), len(x), ("A8", "D8"))


def stretch_to_width(values, width):
    values = list(values)
    if len(values) == 1:
        return values * width
    while len(values) < width:
        n_missing = width - len(values)
        upsampled = values[:1]
        for gap_idx, (left, right) in enumerate(pairwise(values)):
            upsampled += [(left + right) / 2, right] if gap_idx < n_missing else [right]
        values = upsampled
    return values


def warped_distance(a, b, band):
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i in range(len(a)):
        for j in range(max(i - band, 0), min(i + band + 1, len(b))):
            cost[i, j] = (a[i] - b[j]) ** 2 + min(
                cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
            )
    return math.sqrt(cost[len(a) - 1, len(b) - 1])


def count_douglas_peucker_points(t, v, tolerance, enough=math.inf):
    """Count the samples retained by Douglas-Peucker simplification, stopping once the count reaches ``enough``."""
    n_points = min(len(t), 2)
    segments = [(0, len(t) - 1)]
    while segments and n_points < enough:
        a, b = segments.pop()
        error = np.abs(v[a : b + 1] - np.interp(t[a : b + 1], t[[a, b]], v[[a, b]]))
        if error.max() > tolerance:
            n_points += 1
            segments += [(a, a + error.argmax()), (a + error.argmax(), b)]
    return n_points


def parse_file(content, parsers):
    """Parse whitespace-delimited text into rows. Return None if the header is missing a required column."""
    lines = [
        fields
        for line in content.split("\n")
        if (fields := re.findall(r"[^ \t\r]+", line))
    ]
    if not lines or not set(parsers) <= set(lines[0]):
        return None
    column_indices = {name: lines[0].index(name) for name in parsers}
    return [
        [
            parsers[name](line[i]) if i < len(line) else None
            for name, i in column_indices.items()
        ]
        for line in lines[1:]
    ]


def _parse_decimal(text):
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if match and is_finite(float(text)) else None


def _parse_integer(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None


def _parse_text(text):
    return None if text == "NaN" else text


SIGNAL_PARSERS = {
    "Time": _parse_decimal,
    "Voltage_Lead1": _parse_decimal,
    "Voltage_Lead2": _parse_decimal,
}
ANNOTATION_PARSERS = {
    "R_TimeIndex": _parse_integer,
    "RR_interval": _parse_integer,
    "BeatDuration": _parse_text,
    "BeatType": _parse_text,
}


class Records:
    """Samples ``(sample_idx, time, lead 1, lead 2)`` and annotations ``(ann_idx, r_idx, rr, duration, symbol)`` by record."""

    def __init__(self, samples, annotations):
        self.samples, self.marks = samples, annotations

    @cached_property
    def series(self):
        series_by_key = {}
        for record_id, rows in self.samples.items():
            for lead_no in (1, 2):
                by_time = {}
                for row in rows:
                    if is_finite(row[1]) and is_finite(row[1 + lead_no]):
                        by_time.setdefault(row[1], (row[0], row[1], row[1 + lead_no]))
                if by_time:
                    series_by_key[record_id, lead_no] = tuple(
                        map(np.array, zip(*(by_time[t] for t in sorted(by_time))))
                    )
        return series_by_key

    @cached_property
    def filtered(self):
        return {
            key: (idx, t, remove_baseline(v))
            for key, (idx, t, v) in self.series.items()
        }

    def beats(self, record_id):
        return self.marks.get(record_id, [])[1:]

    def start_time(self, record_id, beat_idx):
        first_r_idx = self.beats(record_id)[0][1]
        return None if first_r_idx is None else first_r_idx + 1 + WIDTH * beat_idx

    def segments(self, series):
        for (record_id, lead_no), (idx, t, v) in series.items():
            for beat_idx, (_, r_idx, rr, _, symbol) in enumerate(self.beats(record_id)):
                if (
                    r_idx is not None
                    and rr is not None
                    and (mask := (idx > r_idx) & (idx <= r_idx + rr)).any()
                ):
                    beat = {
                        "record_id": record_id,
                        "lead_no": lead_no,
                        "beat_idx": beat_idx,
                        "beat_type": symbol,
                    }
                    yield beat, idx[mask], t[mask], v[mask]

    def heartbeats(self):
        return [
            seg
            for seg in self.segments(self.filtered)
            if seg[0]["beat_type"] in BEAT_SYMBOLS and len(seg[1]) > 1
        ]

    def shapes(self, width=128):
        """Return a DataFrame of heartbeats and a row-aligned matrix of their uniformly resampled voltages."""
        beats = self.heartbeats()
        matrix = np.array(
            [np.interp(np.linspace(t[0], t[-1], width), t, v) for _, _, t, v in beats]
        )
        columns = ["record_id", "lead_no", "beat_idx", "beat_type"]
        return pd.DataFrame([beat for beat, *_ in beats], columns=columns), matrix

    def resampled(self, series, width=WIDTH):
        for (record_id, lead_no), (_, t, v) in series.items():
            if len(t) > 1 and (n_points := width * len(self.beats(record_id))):
                grid = t[0] + np.arange(n_points) * ((t[-1] - t[0]) / n_points)
                yield (record_id, lead_no), grid, np.interp(grid, t, v)

    def peaks(self, key):
        _, t, v = self.filtered[key]
        amplitude = np.abs(v)
        start = t.searchsorted(t - 0.3125)
        end = t.searchsorted(t + 0.3125, "right")
        return [
            i
            for i in np.flatnonzero(amplitude >= 0.4)
            if start[i] + amplitude[start[i] : end[i]].argmax() == i
        ]


class Dataset(Records):
    """Records and lookup tables loaded from the Parquet files in a data directory."""

    def __init__(self, path):
        self.path = str(path)
        super().__init__(self._by_record("signals"), self._by_record("annotations"))
        self.catalog = {row["record_id"]: row for row in self.rows("record_catalog")}
        self.classes = {
            row["beat_type"]: row["beat_class"] for row in self.rows("beat_classes")
        }
        rules = sorted(self.rows("lead_map"), key=lambda rule: rule["priority"])
        self.names = {
            (rule["record_id"], rule["lead_no"]): rule["lead_name"] for rule in rules
        }

    def rows(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    def delivered(self, table_name, parsers):
        """Map each record id to the indexed rows of its latest file, or to None if the header is invalid."""
        files = sorted(
            self.rows(table_name),
            key=lambda file: (file["delivered_at"], file["file_id"]),
        )
        parsed = {
            file["record_id"]: parse_file(file["content"], parsers) for file in files
        }
        return {
            key: rows and [(index, *row) for index, row in enumerate(rows)]
            for key, rows in parsed.items()
        }

    def _by_record(self, table_name):
        columns = (
            pq.read_table(f"{self.path}/{table_name}.parquet")
            .drop_columns("received_at")
            .to_pydict()
        )
        deduplicated = defaultdict(dict)
        for record_id, *row in zip(*columns.values()):
            deduplicated[record_id][row[0]] = tuple(row)
        return {
            record_id: [rows[index] for index in sorted(rows)]
            for record_id, rows in deduplicated.items()
        }
