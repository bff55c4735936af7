"""Learn recurring rhythm states across all records and segment each record by state."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    get,
    lit,
    log1p,
    stddev_pop,
)

from waveframe.model import RECORD_KEYS, SERIES_KEYS
from waveframe.operators.beats import beat_shapes, extract_filtered_heartbeats
from waveframe.operators.joins import salted_join
from waveframe.operators.ordering import sum_before, with_lag
from waveframe.operators.records import get_valid_sample_rates
from waveframe.operators.vectors import shape_moments, with_distance, with_template
from waveframe.sources.scratch import materialize

DEFAULT_NUM_STATES = 4

# Features are aggregated over epochs of this many annotations, so a single outlier beat does not form its own segment.
BEATS_PER_EPOCH = 8

# Beat durations are clamped to this range, in seconds, so an invalid annotation cannot form its own state.
_BEAT_DURATION_RANGE_S = (0.25, 3.0)

_FEATURE_COLUMNS = ["log_rate", "irregularity", "deviation"]


def segment_rhythm_states(
    signals: DataFrame,
    annotations: DataFrame,
    catalog: DataFrame,
    states: int = DEFAULT_NUM_STATES,
    seed: int = 1,
) -> DataFrame:
    """Return one row per contiguous segment with the same ``state``. A record's segments cover all of its heartbeats.

    Epochs are clustered with k-means on heart rate, beat duration variability and shape deviation from the lead's
    mean beat. States are numbered in order of increasing heart rate.
    """
    epochs = materialize(
        _compute_epoch_features(signals, annotations, catalog), "epochs"
    )
    labelled = _assign_epoch_states(epochs, states, seed)
    transitions = with_lag(labelled, RECORD_KEYS, "epoch", "state", "previous")
    transitions = transitions.selectExpr("*", "if(state != previous, 1, 0) AS changes")
    segmented = sum_before(
        transitions, RECORD_KEYS, "epoch", col("changes"), "earlier_changes"
    )
    return segmented.groupBy(
        "record_id", expr("earlier_changes + changes AS segment_idx"), "state"
    ).agg(
        F.min("first_beat_idx").alias("first_beat_idx"),
        F.max("last_beat_idx").alias("last_beat_idx"),
        F.sum("n_beats").alias("n_beats"),
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        expr("exp(sum(log_rate * n_beats) / sum(n_beats)) AS heart_rate_bpm"),
        avg("irregularity").alias("irregularity"),
        avg("deviation").alias("shape_deviation"),
    )


def _compute_epoch_features(
    signals: DataFrame, annotations: DataFrame, catalog: DataFrame
) -> DataFrame:
    beats = extract_filtered_heartbeats(signals, annotations, keep=["rr"]).selectExpr(
        "*",
        "t_start AS start_s",
        "t_end AS end_s",
        "(n_samples - 1) / (t_end - t_start) AS measured_rate_hz",
    )
    shapes = materialize(beat_shapes(beats), "shapes")
    distances = with_distance(with_template(shapes, shape_moments(shapes, SERIES_KEYS)))
    # Records without a nominal sample rate fall back to the rate measured from their timestamps.
    with_rates = salted_join(
        distances,
        get_valid_sample_rates(catalog),
        RECORD_KEYS,
        "beat_idx",
        "left",
        source=shapes,
    )
    min_duration_s, max_duration_s = _BEAT_DURATION_RANGE_S
    duration_expr = "rr / coalesce(sample_rate_hz, measured_rate_hz)"
    log_rate = expr(
        f"ln(60 / least(greatest({duration_expr}, {min_duration_s}), {max_duration_s}))"
    )
    return with_rates.groupBy(
        "record_id", expr(f"beat_idx div {BEATS_PER_EPOCH} AS epoch")
    ).agg(
        F.min("beat_idx").alias("first_beat_idx"),
        F.max("beat_idx").alias("last_beat_idx"),
        count_distinct("beat_idx").alias("n_beats"),
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        avg(log_rate).alias("log_rate"),
        stddev_pop(log_rate).alias("irregularity"),
        avg(log1p("distance")).alias("deviation"),
    )


def _assign_epoch_states(epochs: DataFrame, states: int, seed: int) -> DataFrame:
    if epochs.isEmpty():
        return epochs.withColumn("state", lit(0))
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features"),
        KMeans(k=states, seed=seed, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(epochs)
    cluster_rates = [
        (centroid[0], cluster)
        for cluster, centroid in enumerate(model.stages[-1].clusterCenters())
    ]
    cluster_to_state = lit(
        [sorted(cluster_rates).index(rate) for rate in cluster_rates]
    )
    return model.transform(epochs).select(
        *epochs.columns, get(cluster_to_state, "prediction").alias("state")
    )
