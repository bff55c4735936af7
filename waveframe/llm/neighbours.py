"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors.

A shard holds vectors of similar norm and direction. A query first searches its most promising shard to get a lower
bound on the score, and is then routed only to shards whose :mod:`~waveframe.llm.cones` can still exceed that bound.

Indexing and search both read ``vec_id`` and ``embedding`` and ignore other columns. Rows with a null id are dropped, as
are vectors that are null, empty or zero or contain a null or non-finite component. Rows are deduplicated by id, keeping
the greatest vector. Only vectors of the same dimension are compared.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    exists,
    forall,
    inline,
    lit,
    row_number,
    when,
)

from waveframe.functions.arrow import map_groups, to_matrix
from waveframe.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from waveframe.llm.cones import (
    CellCones,
    select_centroids,
    compute_directions_and_norms,
    find_nearest_centroids,
)
from waveframe.llm.corpus import deduplicate_by_key, stored, uniform
from waveframe.llm.vantage_tree import VantageTree
from waveframe.operators.joins import lookup_join

_MIN_SHARDS = 4
# Target vectors per centroid, and maximum centroids. The centroid and norm band counts bound the cone table's size.
_CELL_VECTORS, _MOST_CENTRES = 64, 4096
# Norms are bucketed into bands that each span a factor of sqrt(2), with this many on either side of the median norm.
_NORM_BANDS_PER_SIDE = 4
# Number of vector components multiplied per batch when computing exact scores.
_SCORE_BATCH_VALUES = 1 << 18

_SHARD_KEYS = ["dimension", "shard"]
_TREE_SCHEMA = (
    "ids array<long>, copies array<long>, points array<double>, vantages array<double>, radii array<double>, "
    "scale double"
)


class VectorIndex(NamedTuple):
    """An index with one ``trees`` row per shard and one ``cones`` row per cell. Both can be saved as Parquet."""

    trees: DataFrame
    cones: DataFrame


def build_index(
    vectors: DataFrame,
    shard_values: int = 1 << 19,
    leaf_size: int = 64,
    sample_values: int = 1 << 21,
) -> VectorIndex:
    """Index the vectors in shards of about ``shard_values`` components.

    Cell centroids are selected from a sample of about ``sample_values`` components. Small cells share a shard, and
    oversized cells are split across several. Identical vectors in a shard are stored as one point with multiple ids.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    centroids, median_norm = _sample_centroids(valid_vectors, sample_values)
    assigned = stored(
        valid_vectors.withColumn("place", _assign_cell(centroids, median_norm)).select(
            *valid_vectors.columns, "place.*"
        ),
        "cells",
    )
    cells = assigned.groupBy("band", "cell").agg(
        count("*").alias("n_vectors"),
        F.min("cosine").alias("least_cosine"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.sum("dimension").alias("size"),
    )
    cells = _assign_shards(
        cells.toArrow().sort_by([("band", "ascending"), ("cell", "ascending")]),
        shard_values,
    )
    cell_centroids = to_list_array(
        centroids[cells["cell"].to_numpy()].ravel(),
        np.arange(len(cells) + 1) * centroids.shape[1],
    )
    cones = stored(
        vectors.sparkSession.createDataFrame(
            cells.append_column("centre", cell_centroids)
        ),
        "cones",
    )

    shards = assigned.join(
        broadcast(cones.select("band", "cell", "first_shard", "n_shards")),
        ["band", "cell"],
    )
    shards = shards.selectExpr(
        "*",
        "first_shard + pmod(xxhash64(vec_id), n_shards) AS shard",
        "array(vec_id) AS ids",
    )
    trees = map_groups(
        shards,
        _SHARD_KEYS,
        ["vec_id"],
        partial(_build_tree, leaf_size=leaf_size),
        _TREE_SCHEMA,
    )
    return VectorIndex(stored(trees, "vantage-trees"), cones)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` neighbours, excluding its own id.

    Scores are double-precision inner products of the original vectors; ties go to the smaller id. The search is exact
    when ``factor`` is 1. Larger values prune shards and branches as if they were that many times farther, trading
    recall for speed. Each task searches one tree for about ``block_values`` query components, so a tree is replicated
    only when its queries exceed that size. Queries without candidates produce no rows.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    table = index.cones.select(*CellCones._fields).toArrow()
    if not len(table):
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    cones = CellCones(*(to_matrix(column.combine_chunks()) for column in table.columns))
    search = partial(
        _search_shards, index.trees, k=k, factor=factor, block_values=block_values
    )

    @arrow_udf("array<long>")
    def find_initial_shard(values: pa.Array) -> pa.Array:
        directions, _ = compute_directions_and_norms(values, cones.centre.shape[1])
        return to_list_array(
            cones.most_promising(directions, k + 1), np.arange(len(values) + 1)
        )

    @arrow_udf("array<long>")
    def find_candidate_shards(values: pa.Array, floors: pa.Array) -> pa.Array:
        directions, norms = compute_directions_and_norms(values, cones.centre.shape[1])
        shards = cones.within_reach(directions, floors.to_numpy() / norms, factor)
        return to_list_array(
            np.concatenate(shards), lengths_to_offsets(list(map(len, shards)))
        )

    unbounded = lit(-np.inf)
    initial_queries = stored(
        _filter_valid_vectors(queries).withColumns(
            {"floor": unbounded, "shards": find_initial_shard("values")}
        ),
        "queries",
    )
    initial_results = stored(search(initial_queries), "first-found")
    score_stats = initial_results.groupBy(col("query_id").alias("vec_id"))
    score_stats = score_stats.agg(
        count("*").alias("found"), F.min("score").alias("low")
    )
    lower_bound = when(
        (col("found") == k) & (col("low") < np.inf), col("low")
    ).otherwise(unbounded)
    remaining_shards = array_except(find_candidate_shards("values", "floor"), "shards")
    second_pass_queries = (
        initial_queries.join(score_stats, "vec_id", "left")
        .withColumn("floor", lower_bound)
        .withColumn("shards", remaining_shards)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = initial_results.union(
        search(stored(second_pass_queries.select(initial_queries.columns), "queries"))
    ).withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if there are none. Used to tune ``factor``."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("values"),
    )
    is_finite = forall("values", lambda value: F.abs(value) < float("inf"))
    valid_vectors = deduplicate_by_key(rows, "vec_id", "values").filter(
        is_finite & exists("values", lambda value: value != 0)
    )
    return valid_vectors.withColumn("dimension", F.size("values"))


def _sample_centroids(
    vectors: DataFrame, sample_values: int
) -> tuple[np.ndarray, float]:
    """Return the cell centroids and the median vector norm, both computed from a sample."""
    n_vectors, n_values = vectors.selectExpr(
        "count(*)", "coalesce(sum(dimension), 0)"
    ).first()
    sample = (
        vectors.filter(uniform("vec_id") * n_values < sample_values)
        .toArrow()
        .sort_by("vec_id")
    )
    if not len(sample):
        return np.ones((1, 1)), 1.0
    directions, norms = compute_directions_and_norms(
        sample["values"].combine_chunks(), int(np.median(sample["dimension"]))
    )
    n_centroids = (
        min(n_vectors // _CELL_VECTORS, len(sample) // 8, _MOST_CENTRES - 1) + 1
    )
    return select_centroids(directions, n_centroids), float(np.median(norms))


def _assign_cell(centres: np.ndarray, median_norm: float) -> Column:
    @arrow_udf("struct<band: long, cell: long, cosine: double, length: double>")
    def assign_batch(values: pa.Array) -> pa.Array:
        directions, norms = compute_directions_and_norms(values, centres.shape[1])
        bands = np.rint(2 * (np.log2(norms) - np.log2(median_norm))).clip(
            -_NORM_BANDS_PER_SIDE, _NORM_BANDS_PER_SIDE
        )
        columns = (
            bands.astype(np.int64),
            *find_nearest_centroids(directions, centres),
            norms,
        )
        return pa.StructArray.from_arrays(columns, ["band", "cell", "cosine", "length"])

    return assign_batch("values")


def _assign_shards(cells: pa.Table, shard_values: int) -> pa.Table:
    """Pack cells into shards in order. Each band starts a new shard so high-norm vectors cannot skew a tree's scale."""
    sizes = cells["size"].to_pylist()
    capacity = min(shard_values, sum(sizes) // _MIN_SHARDS + 1)
    first_shards = []
    shard_counts = []
    n_shards = 0
    remaining_capacity = 0
    last_band = None
    for band, size in zip(cells["band"].to_pylist(), sizes):
        shard_counts.append(-(-size // capacity))
        if size > remaining_capacity or band != last_band:
            n_shards = n_shards + shard_counts[-1]
            remaining_capacity = capacity
            last_band = band
        first_shards.append(n_shards - shard_counts[-1])
        remaining_capacity -= size
    columns = {
        "first_shard": pa.array(first_shards, pa.int64()),
        "n_shards": pa.array(shard_counts, pa.int64()),
    }
    return pa.table(dict(zip(cells.column_names, cells.columns)) | columns)


def _build_tree(dimension, ids, values, *, leaf_size) -> Iterator[tuple]:
    points, inverse_idx = np.unique(
        values.reshape(-1, dimension), axis=0, return_inverse=True
    )
    tree, order = VantageTree.build(points, leaf_size)
    tree_positions = np.argsort(order)[inverse_idx.ravel()]
    ids = ids[np.argsort(tree_positions, kind="stable")]
    yield ids, np.bincount(
        tree_positions
    ), tree.points.ravel(), tree.vantages.ravel(), tree.radii, tree.scale


def _search_shards(
    trees: DataFrame, queries: DataFrame, k: int, factor: float, block_values: int
) -> DataFrame:
    """Return ``query_id, vec_id, score`` for a query's top ``k`` at or above ``floor`` in each of its ``shards``."""
    probes = queries.selectExpr(
        "vec_id", "dimension", "explode(shards) AS shard", "floor", "values"
    )
    block_counts = probes.groupBy(_SHARD_KEYS).agg(
        ceil(F.sum("dimension") / block_values).alias("n_blocks")
    )
    block_counts = stored(block_counts, "demand")
    query_exprs = "array(vec_id) AS asking", "array(floor) AS floors", "values"
    query_blocks = lookup_join(probes, block_counts, _SHARD_KEYS, "vec_id", "inner")
    query_blocks = query_blocks.selectExpr(
        *_SHARD_KEYS, "pmod(xxhash64(shard, vec_id), n_blocks) AS block", *query_exprs
    )
    tree_replicas = trees.join(block_counts.hint("shuffle_hash"), _SHARD_KEYS)
    tree_replicas = tree_replicas.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    results = map_groups(
        tree_replicas.unionByName(query_blocks, allowMissingColumns=True),
        [*_SHARD_KEYS, "block"],
        [desc_nulls_last("scale")],
        partial(_search_tree, k=k, factor=factor),
        "query_id array<long>, vec_id array<long>, score array<double>",
        keep=[],
    )
    return results.select(inline(arrays_zip(*results.columns)))


def _search_tree(
    dimension,
    asking,
    floors,
    values,
    ids,
    copies,
    points,
    vantages,
    radii,
    scale,
    *,
    k,
    factor
):
    if scale is None or not len(asking):
        return
    tree = VantageTree(
        points.reshape(-1, dimension), vantages.reshape(-1, dimension), radii, scale
    )
    queries = values.reshape(-1, dimension)
    # Fetch k + 1 neighbours because the results may include the query's own row.
    query_idx, point_idx = tree.search(queries, k + 1, factor, floors)
    batches = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * dimension // _SCORE_BATCH_VALUES + 1
    )
    score = np.concatenate(
        [
            (queries[query_idx[batch]] * tree.points[point_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
    id_counts = np.minimum(copies[point_idx], k + 1)
    vec_id = ids[concat_ranges(lengths_to_offsets(copies)[point_idx], id_counts)]
    yield _select_top_k(
        asking[query_idx].repeat(id_counts), vec_id, score.repeat(id_counts), k
    )


def _select_top_k(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_id, -score, query_id))
    order = order[query_id[order] != vec_id[order]]
    rank = np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
    order = order[rank < k]
    return query_id[order], vec_id[order], score[order]
