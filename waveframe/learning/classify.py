"""Classify beats and infer lead names from normalized beat shapes."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, max_by, min_by, percentile_approx

from waveframe.functions.arrow import map_matrices
from waveframe.learning.folds import cross_fit, precision_and_recall
from waveframe.model import RECORD_KEYS, SERIES_KEYS
from waveframe.operators.annotations import drop_first_annotation, filter_beats
from waveframe.operators.joins import salted_join
from waveframe.operators.ordering import with_lag
from waveframe.operators.records import resolve_lead_names
from waveframe.operators.vectors import shape_moments, with_template
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Store, Table
from waveframe.threads import run_in_parallel

PREDICTIONS = Table(
    "predictions",
    "record_id bigint, beat_idx bigint, fold int, true_class string, predicted_class string",
)
CLASS_SCORES = Table(
    "class_scores",
    "class string, n_true bigint, n_predicted bigint, precision double, recall double",
)

# Bin edges for average pooling. A shape spans one R peak to the next, so bins are narrow over the beat's QRS complex
# and wide over its T wave. The remaining points belong to the next beat and are excluded.
_POOLING_EDGES = np.array([*range(0, 16, 2), *range(16, 81, 8)])

# Offset in millivolts added to amplitudes to avoid dividing by zero on flat leads.
_AMPLITUDE_FLOOR = 0.02
_FEATURE_CLIP_LIMIT = 8.0


def classify_beats(
    shapes: DataFrame, annotations: DataFrame, beat_classes: DataFrame, output: str
) -> DataFrame:
    """Predict each beat's class from its morphology and timing, using out-of-fold models with folds split by record.

    Writes the predictions and per-class precision and recall to ``output``, and one ``PipelineModel`` per fold under
    ``models/``. Each model expects a ``features`` vector built from the ``inputs`` of :func:`build_beat_inputs`.
    """
    labels = beat_classes.selectExpr("beat_type", "beat_class AS true_class")
    examples = build_beat_inputs(shapes, annotations).join(labels, "beat_type")
    predicted, models = cross_fit(
        examples, "true_class", "predicted_class", penalty=0.002
    )
    with Store(shapes.sparkSession, output).commit("classify", full=True) as draft:
        models_dir = f"{draft.uri}/{draft.subfolder('models')}"
        save_tasks = (
            partial(model.save, f"{models_dir}/fold={fold}")
            for fold, model in models.items()
        )
        predictions, *_ = run_in_parallel(
            partial(draft.write, PREDICTIONS, predicted), *save_tasks
        )
        draft.write(
            CLASS_SCORES,
            precision_and_recall(predictions, "true_class", "predicted_class"),
        )
    return predictions


def build_beat_inputs(shapes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return one row per beat with the feature array ``inputs``: adjacent RR intervals and morphology in both leads.

    Features are normalized per record so that they generalize to unseen patients. If a beat has only one lead, that
    lead's features are used for both.
    """
    lead_features = map_matrices(
        with_template(shapes, shape_moments(shapes, SERIES_KEYS)),
        _relative_morphology,
        "form array<double>",
    )
    beat_features = lead_features.groupBy("record_id", "beat_idx", "beat_type").agg(
        concat(min_by("form", "lead_no"), max_by("form", "lead_no")).alias("forms")
    )
    beats = beat_features.join(
        _relative_timing(annotations).hint("merge"), ["record_id", "beat_idx"]
    )
    return beats.selectExpr(
        "record_id", "beat_idx", "beat_type", "concat(timing, forms) AS inputs"
    )


def infer_lead_names(shapes: DataFrame, lead_map: DataFrame) -> DataFrame:
    """Predict each lead's name from its mean beat, using models trained on the named leads of the other folds."""
    known_names = resolve_lead_names(lead_map).selectExpr(
        *SERIES_KEYS, "lead_name AS known_name"
    )
    examples = map_matrices(
        shape_moments(shapes, SERIES_KEYS),
        _mean_beat_features,
        "inputs array<double>",
        SERIES_KEYS,
    )
    predicted, _ = cross_fit(
        examples.join(known_names, SERIES_KEYS, "left"),
        "known_name",
        "predicted_name",
        penalty=0.005,
    )
    return predicted.select(*SERIES_KEYS, "fold", "known_name", "predicted_name")


def _relative_timing(annotations: DataFrame) -> DataFrame:
    """Return the clamped log ratios of the RR intervals before and after each beat to the record's median interval."""
    beats = materialize(filter_beats(drop_first_annotation(annotations)), "beats")
    median_rr = (
        beats.filter("rr > 0")
        .groupBy(RECORD_KEYS)
        .agg(percentile_approx("rr", 0.5, 200).alias("usual"))
    )
    beats = with_lag(
        salted_join(beats, median_rr, RECORD_KEYS, "beat_idx"),
        RECORD_KEYS,
        "beat_idx",
        "r_idx",
        "previous",
    )
    intervals = ("try_subtract(r_idx, previous)", "rr")
    log_ratios = (
        f"ln(least(greatest(coalesce({interval} / usual, 1), 0.25), 4))"
        for interval in intervals
    )
    return beats.selectExpr(
        "record_id", "beat_idx", f"array({', '.join(log_ratios)}) AS timing"
    )


def _average_pool(shapes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(shapes, _POOLING_EDGES, axis=1)[:, :-1] / np.diff(
        _POOLING_EDGES
    )


def _rms_amplitude(shapes: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(shapes).mean(axis=1, keepdims=True)) + _AMPLITUDE_FLOOR


def _relative_morphology(shape, template):
    scale = np.where(template[:, :1] + template[:, -1:] < 0, -1, 1) / _rms_amplitude(
        template
    )
    deviation = (shape - template) * scale
    first_half = deviation[:, : shape.shape[1] // 2]
    features = np.hstack(
        [
            _average_pool(shape * scale),
            _average_pool(deviation),
            np.log(_rms_amplitude(first_half)),
        ]
    )
    return (np.clip(features, -_FEATURE_CLIP_LIMIT, _FEATURE_CLIP_LIMIT),)


def _mean_beat_features(mean):
    return (np.hstack([mean / _rms_amplitude(mean), np.log(_rms_amplitude(mean))]),)
