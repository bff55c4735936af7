"""Tests for the ML jobs: invariants on edge-case records and accuracy on realistic held-out records."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from tests.brute_force import BEAT_SYMBOLS, is_finite
from tests.conftest import configured
from tests.made_up import SHAPES_SCHEMA, make_input_df, make_record
from waveframe.learning import classify, neighbours, states
from waveframe.learning import shapes as unsupervised
from waveframe.learning.folds import cross_fit
from waveframe.operators.beats import materialize_beat_shapes
from waveframe.queries import learned
from waveframe.sources.tables import read_table, read_tables
from waveframe.sources.versions import Store

BEAT_KEY = ["record_id", "lead_no", "beat_idx"]
MATCH_KEY_COLUMNS = [("record_id", "beat_idx"), ("match_record_id", "match_beat_idx")]


@pytest.fixture(scope="module")
def shapes(spark, hospital):
    return materialize_beat_shapes(
        *read_tables(spark, hospital.path, "signals", "annotations")
    )


def split_by_lead(result, data):
    """Return the result rows and the brute-force reference shapes for each lead, aligned row by row."""
    beats, matrix = data.shapes()
    result_pdf = result.toPandas()
    rows = beats.merge(result_pdf, on=[*BEAT_KEY, "beat_type"], validate="one_to_one")
    assert len(rows) == len(beats) == len(result_pdf)
    return [
        (rows.iloc[indices], matrix[indices])
        for indices in rows.groupby("lead_no").indices.values()
    ]


def pairwise_distances(points, others):
    return np.sqrt(
        np.maximum(
            (points**2).sum(1)[:, None] - 2 * points @ others.T + (others**2).sum(1), 0
        )
    )


def best_kmeans_cost(points):
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < 8:
            weights = pairwise_distances(points, centroids).min(1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(50):
            labels = pairwise_distances(points, centroids).argmin(1)
            centroids = np.array(
                [points[labels == cluster].mean(0) for cluster in np.unique(labels)]
            )
        costs.append((pairwise_distances(points, centroids).min(1) ** 2).sum())
    return min(costs)


def check_clusters(result, data):
    for rows, points in split_by_lead(result, data):
        cluster_ids, labels = np.unique(rows["cluster_no"], return_inverse=True)
        distances = pairwise_distances(
            points,
            np.array([points[labels == i].mean(0) for i in range(len(cluster_ids))]),
        )
        assert set(cluster_ids) <= set(range(8))
        np.testing.assert_allclose(
            rows["distance"], distances[np.arange(len(labels)), labels], atol=1e-6
        )
        assert (distances.argmin(1) == labels).mean() >= 0.95
        assert (rows["distance"] ** 2).sum() <= (
            1.4 if len(rows) >= 2000 else 2
        ) * best_kmeans_cost(points)


def check_anomalies(result, data):
    for rows, _ in split_by_lead(result, data):
        ranked = rows.sort_values(
            ["score", "record_id", "beat_idx"], ascending=[False, True, True]
        )
        assert np.isfinite(rows["score"]).all() and (rows["score"] >= 0).all()
        assert ranked["flagged"].tolist() == [
            rank < math.ceil(len(rows) / 20) for rank in range(len(rows))
        ]
        ventricular, normal = (
            rows["score"][rows["beat_type"] == symbol].to_numpy() for symbol in "VN"
        )
        if len(ventricular) >= 20:
            assert (ventricular[:, None] > normal).mean() >= 0.9


def check_matches(result, data):
    beats, matrix = data.shapes()
    index_by_key = {
        key: i
        for i, key in enumerate(beats[BEAT_KEY].itertuples(index=False, name=None))
    }
    matches = result.toPandas().sort_values([*BEAT_KEY, "match_rank"])
    query_idx, match_idx = (
        [index_by_key[key] for key in zip(matches[r], matches["lead_no"], matches[b])]
        for r, b in MATCH_KEY_COLUMNS
    )
    np.testing.assert_allclose(
        matches["distance"],
        np.linalg.norm(matrix[query_idx] - matrix[match_idx], axis=1),
        atol=1e-6,
    )
    assert (matches["record_id"] != matches["match_record_id"]).all() and len(
        set(zip(query_idx, match_idx))
    ) == len(matches)
    assert matches["match_rank"].tolist() == [1, 2, 3, 4, 5] * len(beats)
    assert matches.index.equals(
        matches.sort_values(
            [*BEAT_KEY, "distance", "match_record_id", "match_beat_idx"]
        ).index
    )
    kth_distance = np.empty(len(beats))
    for (record_id, lead_no), indices in beats.groupby(
        ["record_id", "lead_no"]
    ).indices.items():
        candidates = matrix[
            (beats["record_id"] != record_id) & (beats["lead_no"] == lead_no)
        ]
        kth_distance[indices] = np.sort(
            pairwise_distances(matrix[indices], candidates), axis=1
        )[:, 4]
    assert (matches["distance"] <= kth_distance[query_idx] + 1e-6).mean() >= 0.93


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (learned.cluster_beat_shapes, check_clusters),
        (learned.score_beat_anomalies, check_anomalies),
        (learned.similar_beats, check_matches),
    ],
)
def test_edge_case_records(spark, tiny_units, awkward, query, check):
    check(query(spark, awkward.path), awkward)


def test_clusters_are_compact_and_centroids_are_published(
    spark, shapes, hospital, tmp_path
):
    check_clusters(unsupervised.cluster_beat_shapes(shapes, str(tmp_path)), hospital)
    centroids = Store(spark, tmp_path).read(unsupervised.CLUSTER_MEANS_TABLE).collect()
    assert (
        len(centroids) == 16
        and sum(row["count"] for row in centroids) == shapes.count()
    )


def test_ventricular_beats_score_as_anomalies(shapes, hospital):
    check_anomalies(unsupervised.score_beat_anomalies(shapes), hospital)


def test_similar_beats_maintains_recall_with_many_cells(spark, shapes, hospital):
    with configured(spark, {"spark.waveframe.cell_shapes": 32}):
        check_matches(neighbours.similar_beats(shapes), hospital)


def test_similar_beats_handles_duplicate_shapes_and_few_candidates(spark, tiny_units):
    duplicates = [
        (record_id, 1, beat_idx, "N", [0.0, 0.0])
        for record_id in (1, 2)
        for beat_idx in range(40)
    ]
    few_candidates = [
        (1, 2, beat_idx, "N", [float(beat_idx), 0.0]) for beat_idx in range(30)
    ] + [(2, 2, 0, "N", [-99.0, 0.0])]
    result = neighbours.similar_beats(
        spark.createDataFrame(duplicates + few_candidates, SHAPES_SCHEMA)
    )
    counts = result.groupBy("record_id", "lead_no").count().collect()
    assert sorted(map(tuple, counts)) == [
        (1, 1, 200),
        (1, 2, 30),
        (2, 1, 200),
        (2, 2, 5),
    ]


def test_beat_classification_is_accurate_on_held_out_records(
    spark, shapes, hospital, tmp_path
):
    annotations, classes = read_tables(
        spark, hospital.path, "annotations", "beat_classes"
    )
    result = classify.classify_beats(
        shapes, annotations, classes, str(tmp_path)
    ).toPandas()
    is_correct = result["true_class"] == result["predicted_class"]
    is_actual, is_predicted = (
        result[column] == "ventricular" for column in ("true_class", "predicted_class")
    )
    assert is_correct.mean() > (result["true_class"] == "normal").mean()
    assert (
        2 * (is_actual & is_correct).sum() / (is_actual.sum() + is_predicted.sum())
        >= 0.8
    )

    scores = (
        Store(spark, tmp_path)
        .read(classify.CLASS_SCORES)
        .where("class = 'ventricular'")
        .first()
    )
    assert (scores.precision, scores.recall) == pytest.approx(
        (is_correct[is_predicted].mean(), is_correct[is_actual].mean())
    )

    model = PipelineModel.load(str(next(tmp_path.glob("models/*/fold=1"))))
    inputs = classify.build_beat_inputs(shapes, annotations).withColumn(
        "features", array_to_vector("inputs")
    )
    reloaded_predictions = (
        model.transform(inputs)
        .select("record_id", "beat_idx", "predicted_class")
        .toPandas()
    )
    assert (
        len(result[result["fold"] == 1].merge(reloaded_predictions))
        == (result["fold"] == 1).sum()
    )


def check_annotations(result, data):
    """Validate the detected annotations and match them to the ground truth.

    Return the symbol pairs of mutually nearest detected and true beats, and the number of detected and true beats.
    """
    pairs, n_detected, n_true = [], 0, 0
    assert set(result["beat_type"]) <= set(BEAT_SYMBOLS)
    for record_id, samples in data.samples.items():
        detected = result[result["record_id"] == record_id].sort_values("ann_idx")
        assert (
            detected["ann_idx"].tolist() == list(range(len(detected)))
            and detected["rr"][-1:].isna().all()
        )
        assert (
            detected["rr"][:-1].tolist() == np.diff(detected["r_idx"]).tolist()
            and not (detected["rr"] <= 0).any()
        )
        time_by_idx = {
            sample_idx: time for sample_idx, time, *_ in samples if is_finite(time)
        }
        times = np.array([time_by_idx[sample_idx] for sample_idx in detected["r_idx"]])
        true_beats = [
            (time_by_idx[ann[1]], ann[4])
            for ann in data.marks.get(record_id, [])
            if ann[4] in BEAT_SYMBOLS and ann[1] in time_by_idx
        ]
        n_detected = n_detected + len(detected) * bool(true_beats)
        n_true = n_true + len(true_beats)
        time_diffs = np.abs(times[:, None] - [time for time, _ in true_beats])
        for row, column in enumerate(time_diffs.argmin(axis=1) if true_beats else []):
            if (
                time_diffs[:, column].argmin() == row
                and time_diffs[row, column] <= 0.15625
            ):
                pairs.append((detected["beat_type"].iloc[row], true_beats[column][1]))
    return np.array(pairs), n_detected, n_true


def test_classifies_every_labelled_beat_in_edge_case_records(spark, awkward):
    beats = (
        beat
        for beat in awkward.shapes()[0].itertuples()
        if beat.beat_type in awkward.classes
    )
    expected = {
        (b.record_id, b.beat_idx, b.record_id % 3, awkward.classes[b.beat_type])
        for b in beats
    }
    result = learned.classify_beats(spark, awkward.path).collect()
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert {row.predicted_class for row in result} <= set(awkward.classes.values())


def test_lead_name_inference_is_accurate_on_held_out_records(spark, shapes, hospital):
    result = classify.infer_lead_names(
        shapes, read_table(spark, hospital.path, "lead_map")
    ).collect()
    series_keys = set(
        hospital.shapes()[0][["record_id", "lead_no"]].itertuples(
            index=False, name=None
        )
    )
    assert sorted(row[:4] for row in result) == [
        (*key, key[0] % 3, hospital.names.get(key)) for key in sorted(series_keys)
    ]
    assert all(row.predicted_name for row in result)
    assert (
        np.mean(
            [row.predicted_name == row.known_name for row in result if row.known_name]
        )
        >= 0.85
    )


def test_cross_fit_does_not_leak_labels_from_held_out_fold(spark):
    rows = [(0, "own", [1.0]), (3, "own", [2.0]), (-2, None, [1.0]), (2, None, [5.0])]
    examples = spark.createDataFrame(
        rows, "record_id long, name string, inputs array<double>"
    )
    predictions_df, models = cross_fit(examples, "name", "guess", penalty=0.1)
    predictions = {
        row.record_id: (row.fold, row.guess) for row in predictions_df.collect()
    }
    assert sorted(models) == [1, 2]
    assert predictions == {0: (0, None), 3: (0, None), -2: (1, "own"), 2: (2, "own")}


def test_rhythm_states_track_heart_rate_changes_and_recur(spark):
    samples, annotations = [], [(1, 0, 0, 1, "", "+")]
    for beat_s in (1.2, 0.5, 1.2):
        offset, (new_samples, new_annotations) = len(samples), make_record(
            1, "N" * 16, beat_s=beat_s, jitter_s=0
        )
        samples += [
            (1, offset + i, (offset + i) / 250, *leads)
            for _, i, _, *leads in new_samples
        ]
        annotations += [
            (1, len(annotations) + i, offset + r_idx, *rest)
            for i, (_, _, r_idx, *rest) in enumerate(new_annotations[1:])
        ]
    tables = (
        make_input_df(spark, "signals", samples),
        make_input_df(spark, "annotations", annotations),
        make_input_df(spark, "record_catalog", []),
    )
    result = (
        states.segment_rhythm_states(*tables, states=2).orderBy("segment_idx").collect()
    )
    segments = [(row.state, row.first_beat_idx, row.last_beat_idx) for row in result]
    assert segments == [(0, 0, 15), (1, 16, 31), (0, 32, 47)]
    assert [row.heart_rate_bpm for row in result] == pytest.approx([50, 120, 50])


def test_rhythm_segments_cover_every_heartbeat_exactly_once(spark, tiny_units, awkward):
    beat_counts = awkward.shapes()[0].groupby("record_id")["beat_idx"].nunique()
    result = (
        learned.segment_rhythm_states(spark, awkward.path)
        .toPandas()
        .sort_values("segment_idx")
    )
    assert (
        result.groupby("record_id")["n_beats"].sum().to_dict() == beat_counts.to_dict()
    )
    for _, segments in result.groupby("record_id"):
        assert segments["segment_idx"].tolist() == list(range(len(segments)))
        assert (np.diff(segments["state"]) != 0).all()
        assert (
            segments["first_beat_idx"].to_numpy()[1:]
            > segments["last_beat_idx"].to_numpy()[:-1]
        ).all()
