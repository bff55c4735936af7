"""Machine learning queries on beat data."""

from pyspark.sql import DataFrame, SparkSession

from waveframe.learning import classify, leads, neighbours, shapes, states
from waveframe.operators.beats import (
    beat_shapes,
    extract_filtered_heartbeats,
    materialize_beat_shapes,
)
from waveframe.sources.scratch import create_scratch_folder
from waveframe.sources.tables import read_table, read_tables


def cluster_beat_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group beats by shape into eight clusters per lead number."""
    return shapes.cluster_beat_shapes(
        _load_stored_shapes(spark, data_dir), create_scratch_folder(spark, "clusters")
    )


def beat_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components of the beat shapes per lead number."""
    return shapes.compute_beat_pca(_load_beat_shapes(spark, data_dir))


def score_beat_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each beat and flag the top 5%."""
    return shapes.score_beat_anomalies(_load_stored_shapes(spark, data_dir))


def similar_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each beat's five nearest neighbours in other records."""
    return neighbours.similar_beats(_load_stored_shapes(spark, data_dir))


def classify_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of each beat using a model trained with its record held out."""
    annotations, beat_classes = read_tables(
        spark, data_dir, "annotations", "beat_classes"
    )
    model_dir = create_scratch_folder(spark, "models")
    return classify.classify_beats(
        _load_stored_shapes(spark, data_dir), annotations, beat_classes, model_dir
    )


def infer_lead_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lead's name from its beats, to label unmapped leads and flag suspect mappings."""
    return classify.infer_lead_names(
        _load_beat_shapes(spark, data_dir), read_table(spark, data_dir, "lead_map")
    )


def reconstruct_missing_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead 2 from lead 1 throughout each record, including during dropouts."""
    return leads.reconstruct_missing_lead(read_table(spark, data_dir, "signals"))


def segment_rhythm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each record by learned rhythm state."""
    return states.segment_rhythm_states(
        *read_tables(spark, data_dir, "signals", "annotations", "record_catalog")
    )


def _load_beat_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return beat_shapes(
        extract_filtered_heartbeats(
            *read_tables(spark, data_dir, "signals", "annotations")
        )
    )


def _load_stored_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_beat_shapes(
        *read_tables(spark, data_dir, "signals", "annotations")
    )
