"""Expected results for queries that cannot be expressed in SQL. Each query has a generator that yields column dicts."""

import math
from collections import Counter
from urllib.parse import quote_plus

import numpy as np

from tests import brute_force as bf
from tests.brute_force import WIDTH, rms


def _series_key_columns(key):
    return {"record_id": key[0], "lead_no": key[1]}


def _named_series_columns(data, key):
    return _series_key_columns(key) | {"lead_name": data.names.get(key, "NON")}


def _window_masks(t):
    window_indices = np.floor(t / 10).astype(np.int64)
    return [(window, window_indices == window) for window in np.unique(window_indices)]


def _series_row_indices(beats):
    return beats.groupby(["record_id", "lead_no"]).indices.values()


def remove_baseline(data):
    for key, (idx, t, v) in data.filtered.items():
        yield _series_key_columns(key) | {"sample_idx": idx, "time_s": t, "voltage": v}


def wavelet_decompose(data):
    for key, (_, _, v) in data.series.items():
        for band, values in bf.decompose(v).items():
            yield _series_key_columns(key) | {
                "band": band,
                "coef_idx": np.arange(len(values)),
                "coefficient": values,
            }


def suppress_bands(data):
    for band in wavelet_decompose(data):
        yield band | {"coefficient": 0.0} if band["band"] in ("A8", "D8") else band


def wavelet_reconstruct(data):
    for key, (_, _, v) in data.series.items():
        reconstructed = bf.reconstruct(bf.decompose(v), len(v), ("A8", "D8", "D1"))
        yield _series_key_columns(key) | {
            "series_idx": np.arange(len(v)),
            "voltage": reconstructed,
        }


def wavelet_denoise(data):
    for key, (idx, t, v) in data.series.items():
        bands = bf.decompose(v)
        threshold = (
            np.median(np.abs(bands["D1"])) / 0.6745 * math.sqrt(2 * math.log(len(v)))
        )
        for band in ("D1", "D2", "D3", "D4"):
            bands[band] = np.sign(bands[band]) * np.maximum(
                np.abs(bands[band]) - threshold, 0
            )
        denoised = bf.reconstruct(bands, len(v), ("A8", "D8"))
        yield _series_key_columns(key) | {
            "sample_idx": idx,
            "time_s": t,
            "voltage": denoised,
            "threshold": threshold,
        }


def wavelet_band_energy(data):
    for key, (_, _, v) in data.series.items():
        bands = bf.decompose(v)
        total_energy = sum(values @ values for values in bands.values())
        for band, values in bands.items():
            energy = values @ values
            share = energy / total_energy if total_energy >= 1e-12 else None
            yield _series_key_columns(key) | {
                "band": band,
                "n_coefs": len(values),
                "energy": energy,
                "energy_share": share,
            }


def wavelet_compress(data):
    for key, (_, _, v) in data.series.items():
        thresholded = {
            band: values * (np.abs(values) >= 0.05)
            for band, values in bf.decompose(v).items()
        }
        error = bf.reconstruct(thresholded, len(v)) - v
        counts = {
            "n_coefs": sum(map(len, thresholded.values())),
            "n_kept": sum(map(np.count_nonzero, thresholded.values())),
        }
        yield _series_key_columns(key) | {"n_samples": len(v)} | counts | {
            "rmse": rms(error),
            "max_error": np.abs(error).max(),
        }


def baseline_drift_profile(data):
    for key, (_, t, v) in data.filtered.items():
        for window, mask in _window_masks(t):
            drift = (data.series[key][2] - v)[mask]
            stats = {
                "drift_mean": drift.mean(),
                "drift_range": np.ptp(drift),
                "filtered_rms": rms(v[mask]),
            }
            yield _series_key_columns(key) | {
                "window_idx": window,
                "n_samples": mask.sum(),
            } | stats


def lead_agreement(data):
    for record_id in data.samples:
        if (record_id, 1) in data.filtered and (record_id, 2) in data.filtered:
            (idx1, t, v1), (idx2, _, v2) = (
                data.filtered[record_id, 1],
                data.filtered[record_id, 2],
            )
            _, common1, common2 = np.intersect1d(idx1, idx2, return_indices=True)
            for window, mask in _window_masks(t[common1]):
                x, y = v1[common1][mask], v2[common2][mask]
                has_variance = min(x.std(), y.std()) >= 1e-6
                yield {
                    "record_id": record_id,
                    "window_idx": window,
                    "n_pairs": len(x),
                    "correlation": np.corrcoef(x, y)[0, 1] if has_variance else None,
                    "slope": (
                        np.cov(x, y)[0, 1] / x.var(ddof=1) if has_variance else None
                    ),
                }


def resample_excerpts(data):
    for request in data.rows("excerpt_requests"):
        start = request["start_s"]
        stop = request["stop_s"]
        steps = request["steps"]
        if not (bf.is_finite(start) and bf.is_finite(stop) and steps and steps > 0):
            continue
        times = start + np.arange(steps) * (stop - start) / max(steps - 1, 1)
        for key in {(request["record_id"], 1), (request["record_id"], 2)} & set(
            data.filtered
        ):
            _, t, v = data.filtered[key]
            in_range = np.flatnonzero((times >= t[0]) & (times <= t[-1]))
            points = {
                "grid_idx": in_range,
                "time_s": times[in_range],
                "voltage": np.interp(times[in_range], t, v),
            }
            yield {"request_id": request["request_id"]} | _series_key_columns(
                key
            ) | points


def resampling_error(data):
    for width in (64, 256, WIDTH):
        for key, grid, values in data.resampled(data.series, width):
            _, t, v = data.series[key]
            error = np.abs(np.interp(t, grid, values) - v)
            yield _series_key_columns(key) | {
                "width": width,
                "n_samples": len(t),
                "rmse": rms(error),
                "max_error": error.max(),
            }


def resample_beats(data):
    for beat, _, t, v in data.heartbeats():
        times = np.linspace(t[0], t[-1], WIDTH)
        yield beat | {
            "point_idx": np.arange(WIDTH),
            "time_s": times,
            "voltage": np.interp(times, t, v),
        }


def stretch_beats(data, series=None):
    for beat, _, t, v in data.segments(data.series if series is None else series):
        times = bf.stretch_to_width(t, WIDTH)
        voltages = bf.stretch_to_width(v, WIDTH)
        yield beat | {
            "point_idx": np.arange(len(times)),
            "time_s": times,
            "voltage": voltages,
        }


def normalize_beats(data):
    for beat in stretch_beats(data, data.filtered):
        if beat["record_id"] in data.catalog:
            yield beat | {
                "start_time": data.start_time(beat["record_id"], beat["beat_idx"]),
                "rr_interval": WIDTH,
            }


def beat_features(data):
    rr_by_series = {}
    for beat, _, t, v in data.heartbeats():
        rr_history = rr_by_series.setdefault((beat["record_id"], beat["lead_no"]), [])
        rr = data.beats(beat["record_id"])[beat["beat_idx"]][2]
        yield beat | {
            "n_samples": len(t),
            "min_voltage": v.min(),
            "max_voltage": v.max(),
            "voltage_rms": rms(v),
            "max_slope": np.abs(np.diff(v) / np.diff(t)).max(),
            "rr_ratio": (
                rr / (sum(rr_history[-10:]) / len(rr_history[-10:]))
                if rr_history
                else None
            ),
        }
        rr_history.append(rr)


def beat_templates(data):
    beats, shapes = data.shapes(WIDTH)
    for (record_id, lead_no, symbol), rows in beats.groupby(
        ["record_id", "lead_no", "beat_type"]
    ).indices.items():
        group_shapes = shapes[rows]
        points = {
            "point_idx": np.arange(WIDTH),
            "mean_voltage": group_shapes.mean(0),
            "sd_voltage": group_shapes.std(0),
        }
        yield _series_key_columns((record_id, lead_no)) | {
            "beat_type": symbol,
            "n_beats": len(rows),
        } | points


def beat_template_match(data):
    beats, shapes = data.shapes(WIDTH)
    for rows in _series_row_indices(beats):
        symbols = beats["beat_type"].to_numpy()[rows]
        dominant_type = Counter(sorted(symbols)).most_common(1)[0][0]
        template = shapes[rows[symbols == dominant_type]].mean(0)
        for row in rows:
            has_variance = min(shapes[row].std(), template.std()) >= 1e-6
            yield beats.iloc[row].to_dict() | {
                "template_type": dominant_type,
                "rms_distance": rms(shapes[row] - template),
                "correlation": (
                    np.corrcoef(shapes[row], template)[0, 1] if has_variance else None
                ),
            }


def warp_beats_to_template(data):
    beats, shapes = data.shapes()
    for rows in _series_row_indices(beats):
        template = shapes[rows].mean(0).tolist()
        for row in rows:
            dtw, euclidean = (
                bf.warped_distance(shapes[row].tolist(), template, band)
                for band in (16, 0)
            )
            yield beats.iloc[row].to_dict() | {
                "warped_distance": dtw,
                "plain_distance": euclidean,
            }


def robust_beat_templates(data):
    beats, shapes = data.shapes()
    for rows in _series_row_indices(beats):
        outlier_rounds, inliers, round_no = {}, rows, 0
        while round_no == 0 or round_no in outlier_rounds.values():
            round_no += 1
            template = shapes[inliers].mean(0)
            distances = np.linalg.norm(shapes[inliers] - template, axis=1)
            outlier_rounds |= dict.fromkeys(
                inliers[distances > 1e-6 + 3 * np.median(distances)], round_no
            )
            inliers = np.array([row for row in inliers if row not in outlier_rounds])
        for row in rows:
            distance = np.linalg.norm(shapes[row] - template)
            yield beats.iloc[row].to_dict() | {
                "dropped_round": outlier_rounds.get(row),
                "distance": distance,
            }


def beat_principal_components(data):
    beats, shapes = data.shapes()
    for lead_no, rows in beats.groupby("lead_no").indices.items():
        if len(rows) >= 6:
            _, singular_values, components = np.linalg.svd(
                shapes[rows] - shapes[rows].mean(0), full_matrices=False
            )
            for i, component in enumerate(components[:5]):
                yield {
                    "lead_no": lead_no,
                    "component": i + 1,
                    "point_idx": np.arange(128),
                    "loading": component
                    * np.sign(component[np.abs(component).argmax()]),
                    "eigenvalue": singular_values[i] ** 2 / (len(rows) - 1),
                    "mean_voltage": shapes[rows].mean(0),
                }


def detect_r_peaks(data):
    for key, (idx, t, v) in data.filtered.items():
        if peaks := data.peaks(key):
            rr = np.array([*np.diff(idx[peaks]), None])
            yield _series_key_columns(key) | {
                "sample_idx": idx[peaks],
                "time_s": t[peaks],
                "voltage": v[peaks],
                "rr": rr,
            }


def score_peak_detection(data):
    for key, (idx, t, _) in data.filtered.items():
        time_by_idx = dict(zip(idx.tolist(), t))
        annotations = data.marks.get(key[0], [])
        beat_times = np.array(
            [
                time_by_idx[ann[1]]
                for ann in annotations
                if ann[4] in bf.BEAT_SYMBOLS and ann[1] in time_by_idx
            ]
        )
        matches = np.abs(beat_times[:, None] - t[data.peaks(key)]) <= 0.15625
        (n_beats, n_peaks), n_found, n_confirmed = (
            matches.shape,
            matches.any(1).sum(),
            matches.any(0).sum(),
        )
        if n_beats or n_peaks:
            yield _series_key_columns(key) | {
                "n_beats": n_beats,
                "n_peaks": n_peaks,
                "n_found": n_found,
                "n_confirmed": n_confirmed,
                "sensitivity": n_found / n_beats if n_beats else None,
                "positive_predictivity": n_confirmed / n_peaks if n_peaks else None,
            }


def reconstruct_missing_lead(data):
    for record_id in data.samples:
        lead1, lead2 = (
            dict(zip(*data.filtered.get((record_id, lead_no), ([], [], []))[::2]))
            for lead_no in (1, 2)
        )
        valid_idx = [
            s for s in lead1 if all(s + lag in lead1 for lag in (-4, -2, 2, 4))
        ]
        train_mask = np.array([s in lead2 for s in valid_idx])
        if train_mask.sum() >= 100:
            features = np.array(
                [
                    [1.0, *(lead1[s + lag] for lag in (-4, -2, 0, 2, 4))]
                    for s in valid_idx
                ]
            )
            measured = np.array([lead2.get(s) for s in valid_idx])
            ridge_penalty = math.sqrt(0.001 * train_mask.sum()) * np.eye(6)[1:]
            weights = np.linalg.lstsq(
                np.vstack([features[train_mask], ridge_penalty]),
                [*measured[train_mask], *np.zeros(5)],
            )[0]
            yield {
                "record_id": record_id,
                "sample_idx": valid_idx,
                "measured": measured,
                "estimate": features @ weights,
            }


def normalize_records(data):
    for key, grid, values in data.resampled(data.filtered):
        if key[0] in data.catalog:
            yield _named_series_columns(data, key) | {
                "grid_idx": np.arange(len(grid)),
                "time_s": grid,
                "voltage": values,
            }


def summarize_written_series(data, records=None):
    """Yield summary statistics for the files written by a full run over ``records`` (defaults to ``data``)."""
    records = records or data
    for key, grid, values in records.resampled(records.filtered):
        if key[0] in data.catalog:
            beats = records.beats(key[0])
            n_beat_rows = len(beats) * all(beat[4] in bf.BEAT_SYMBOLS for beat in beats)
            stats = {
                "n_points": len(grid),
                "last_time_s": grid[-1],
                "voltage_rms": rms(values),
            }
            yield _named_series_columns(data, key) | stats | {
                "n_beat_rows": n_beat_rows
            }


def _parse_deliveries(data):
    return data.delivered("signal_files", bf.SIGNAL_PARSERS), data.delivered(
        "annotation_files", bf.ANNOTATION_PARSERS
    )


def _drop_empty_files(files):
    return {record_id: rows for record_id, rows in files.items() if rows}


def stream_normalize_deliveries(data):
    return summarize_written_series(
        data, bf.Records(*map(_drop_empty_files, _parse_deliveries(data)))
    )


def normalize_text_records(data):
    samples, annotations = _parse_deliveries(data)
    records = bf.Records(_drop_empty_files(samples), _drop_empty_files(annotations))
    summaries = {
        (row["record_id"], row["lead_no"]): row
        for row in summarize_written_series(data, records)
    }
    empty_summary = {
        "n_points": 0,
        "last_time_s": None,
        "voltage_rms": None,
        "n_beat_rows": 0,
    }
    for key in [
        (record_id, lead_no)
        for record_id in {*samples, *annotations} & set(data.catalog)
        for lead_no in (1, 2)
    ]:
        row = _named_series_columns(data, key) | summaries.get(key, empty_summary)
        statuses = {
            "missing_file": key[0] not in samples or key[0] not in annotations,
            "bad_header": samples.get(key[0]) is None
            or annotations.get(key[0]) is None,
            "no_beats": not records.beats(key[0]),
            "too_short": not row["n_points"],
            "signal_only": not row["n_beat_rows"],
            "complete": True,
        }
        last_start = (
            records.start_time(key[0], row["n_beat_rows"] - 1)
            if row["n_beat_rows"]
            else None
        )
        yield row | {
            "status": next(filter(statuses.get, statuses)),
            "last_start_time": last_start,
        }


def refresh_output_folder(data):
    file_kinds = [
        ("signal", "signals", "", "n_points"),
        ("beats", "beats", "__RR", "n_beat_rows"),
    ]
    for row in stream_normalize_deliveries(data):
        key = row["record_id"], row["lead_no"]
        for kind, folder, infix, count_column in file_kinds:
            file_name = f"{key[0]}_{row['lead_name']}{infix}_{WIDTH}.csv"
            path = f"{folder}/lead_no={key[1]}/shard={key[0] // 1000 % 1000}/{quote_plus(file_name)}"
            if row[count_column]:
                yield _series_key_columns(key) | {
                    "kind": kind,
                    "file_name": file_name,
                    "path": path,
                    "n_rows": row[count_column],
                }


def normalize_to_remote_store(data):
    records = bf.Records(*map(_drop_empty_files, _parse_deliveries(data)))
    signal_stats = {
        key: (grid[0], grid[-1], rms(values))
        for key, grid, values in records.resampled(records.filtered)
    }
    for row in refresh_output_folder(data):
        del row["path"]
        start_times = (
            records.start_time(row["record_id"], beat_idx)
            for beat_idx in (0, row["n_rows"] - 1)
        )
        stats = (
            signal_stats[row["record_id"], row["lead_no"]]
            if row["kind"] == "signal"
            else (*start_times, None)
        )
        yield row | dict(zip(["first_time", "last_time", "voltage_rms"], stats))


def renormalize_changed_records(data):
    samples, annotations = map(_drop_empty_files, _parse_deliveries(data))
    for row in summarize_written_series(
        data, bf.Records(data.samples | samples, data.marks | annotations)
    ):
        yield row | {
            "refreshed": row["record_id"] in samples or row["record_id"] in annotations
        }


stream_remove_baseline = remove_baseline
