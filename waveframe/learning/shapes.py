"""Unsupervised clustering, PCA and anomaly scoring of beat shapes across all records, per lead number."""

from functools import partial, reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, desc, lit

from waveframe.functions.arrow import map_matrices, map_rows
from waveframe.model import BEAT_KEYS, LEAD_COLUMNS, SERIES_KEYS
from waveframe.operators.ordering import with_sorted_row_number
from waveframe.operators.vectors import (
    shape_moments,
    shape_scatter,
    with_distance,
    with_template,
)
from waveframe.sources.scratch import materialize
from waveframe.sources.versions import Store, Table
from waveframe.threads import run_in_parallel

NUM_CLUSTERS = 8
DEFAULT_NUM_COMPONENTS = 5

# One in this many shapes is flagged as an anomaly.
ANOMALY_FLAG_ONE_IN = 20

CLUSTER_MEANS_TABLE = Table(
    "cluster_means", "lead_no int, cluster_no int, count bigint, mean array<double>"
)


def cluster_beat_shapes(
    shapes: DataFrame, output: str, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster each lead number's shapes with k-means and write the cluster means and sizes to ``output``.

    Returns each shape's ``cluster_no`` and its ``distance`` to that cluster's mean.
    """

    def cluster_lead(lead_no: int) -> DataFrame:
        points = shapes.filter(col("lead_no") == lead_no).withColumn(
            "features", array_to_vector("shape")
        )
        if points.isEmpty():
            return points.withColumn("cluster_no", lit(0))
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=4,
            maxIter=50,
            tol=0.01,
            predictionCol="cluster_no",
        )
        return kmeans.fit(points).transform(points)

    cluster_keys = ["lead_no", "cluster_no"]
    assigned = reduce(
        DataFrame.unionByName,
        run_in_parallel(*(partial(cluster_lead, lead_no) for lead_no in LEAD_COLUMNS)),
    )
    assigned = assigned.select(*BEAT_KEYS, "beat_type", "cluster_no", "shape")
    with Store(shapes.sparkSession, output).commit("clusters", full=True) as draft:
        means = draft.write(CLUSTER_MEANS_TABLE, shape_moments(assigned, cluster_keys))
    # Safe to broadcast: at most one mean per cluster and lead number.
    with_means = assigned.join(
        broadcast(means.selectExpr(*cluster_keys, "mean AS template")), cluster_keys
    )
    return with_distance(with_means).select(
        *BEAT_KEYS, "beat_type", "cluster_no", "distance"
    )


def compute_beat_pca(
    shapes: DataFrame, components: int = DEFAULT_NUM_COMPONENTS
) -> DataFrame:
    """Compute the principal components of each lead number's shapes, aggregating the covariance in a single pass.

    Returns one row per ``component`` and ``point_idx``. Signs are chosen so the largest absolute loading is positive.
    """
    scatter = shape_scatter(shapes, ["lead_no"]).filter(col("count") > components)
    output_schema = (
        "component int, eigenvalue double, loading array<double>, mean array<double>"
    )
    principal_axes = map_rows(
        scatter, partial(_compute_principal_axes, components=components), output_schema
    )
    return principal_axes.selectExpr(
        "*", "posexplode(loading) AS (point_idx, entry)"
    ).selectExpr(
        "lead_no",
        "component",
        "point_idx",
        "entry AS loading",
        "eigenvalue",
        "mean[point_idx] AS mean_voltage",
    )


def score_beat_anomalies(
    shapes: DataFrame, flag_one_in: int = ANOMALY_FLAG_ONE_IN
) -> DataFrame:
    """Return an anomaly ``score`` per shape, with ``flagged`` set for the top scores of each lead number (5% by default).

    The score is the geometric mean of two distances: to the mean of all shapes of the lead number, and to the mean of
    the other shapes in the same series. A morphology that is rare overall but typical for the patient therefore scores
    lower than a beat that is an outlier on both measures.
    """
    lead_stats = shape_moments(shapes, ["lead_no"]).selectExpr(
        "lead_no", "count AS total", "mean AS usual"
    )
    series_stats = shape_moments(shapes, SERIES_KEYS)
    # Safe to broadcast: ``lead_stats`` has one row per lead number.
    with_means = with_template(shapes, series_stats, keep=["count"]).join(
        broadcast(lead_stats), "lead_no"
    )
    scored = materialize(
        map_matrices(with_means, _compute_anomaly_scores, "score double"), "scores"
    )
    ranked = with_sorted_row_number(
        scored, ["lead_no"], [desc("score"), asc("record_id"), asc("beat_idx")], "place"
    )
    return ranked.selectExpr(
        *BEAT_KEYS, "beat_type", "score", f"place * {flag_one_in} < total AS flagged"
    )


def _compute_principal_axes(count, mean, scatter, *, components):
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter.reshape(len(mean), -1) / (count - 1)
    )
    for component in range(1, components + 1):
        axis = eigenvectors[:, -component]
        yield component, eigenvalues[-component], axis * np.sign(
            axis[np.abs(axis).argmax()]
        ), mean


def _compute_anomaly_scores(shape, template, count, usual):
    # Replace the shape's contribution to its series mean with the overall mean, which also handles single-beat series.
    leave_one_out_mean = template + (usual - shape) / count[:, None]
    return (
        np.sqrt(
            np.linalg.norm(shape - usual, axis=1)
            * np.linalg.norm(shape - leave_one_out_mean, axis=1)
        ),
    )
