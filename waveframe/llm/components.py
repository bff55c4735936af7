"""Connected components of a graph given as edges between 64-bit node ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from waveframe.llm.corpus import stored
from waveframe.llm.joins import skewed_join

_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints ``a`` and ``b`` of all edges. A component's id is one of its nodes.

    In each pass, every node picks as its leader the first of itself and its neighbours in a random order, and the edges
    are contracted accordingly. Reusing an order for a few passes collapses dense clusters, and each new order shrinks
    even a long chain by a constant factor, so the number of passes is logarithmic. Each pass is materialized, and
    high-degree nodes are salted.
    """
    leaders_by_pass = []
    edges = stored(edges.select("a", "b"), "links")
    while not leaders_by_pass or not edges.isEmpty():
        leaders = stored(
            _select_leaders(edges, seed=len(leaders_by_pass) // _PASSES_PER_SEED),
            "leaders",
        )
        edges = stored(_contract_edges(edges, leaders), "links")
        leaders_by_pass.append(leaders.select("node", "leader"))

    assignments = leaders_by_pass.pop()
    for previous_leaders in reversed(leaders_by_pass):
        joined = skewed_join(
            previous_leaders,
            assignments.toDF("leader", "last"),
            ["leader"],
            ["node"],
            "left",
        )
        assignments = joined.select("node", coalesce("last", "leader").alias("leader"))
    return assignments.toDF("node", "component")


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to one from each node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: Column) -> Column:
        return xxhash64(lit(seed), node)

    a, b = col("a"), col("b")
    endpoints = edges.select(
        explode(array(a, b)).alias("node"),
        when(rank(a) < rank(b), a).otherwise(b).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        min_by("best", rank(col("best"))).alias("leader"), count("*").alias("size")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for _ in range(2):
        relabelled = skewed_join(
            edges.toDF("node", "other"), leaders, ["node"], ["other"], sizes=leaders
        )
        edges = relabelled.select("other", "leader")
    non_loop_edges = edges.filter("other != leader")
    return non_loop_edges.select(
        least("other", "leader").alias("a"), greatest("other", "leader").alias("b")
    ).distinct()
