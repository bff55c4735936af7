"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one *point*. Points get learned binary codes and are bucketed by code substring,
with one hash table per substring. Only codes are shuffled to the buckets. Full vectors are then joined to the few points
with a candidate match for exact verification. Edges are counted and reduced to star graphs locally, so a cluster's pairs
are never materialized as rows, and oversized buckets are split into tiles of bounded size. Points in a large cluster's
dense core are compared only with points outside it, and intra-core edge counts are computed by aggregation; see
:mod:`waveframe.llm.cores`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    count,
    exists,
    expr,
    forall,
    inline,
    lit,
    posexplode,
    when,
    xxhash64,
)

from waveframe.functions.arrow import Kernel, map_groups
from waveframe.llm.batches import to_list_array, concat_ranges
from waveframe.llm.components import connected_components, compute_star_edges
from waveframe.llm.cores import NO_CORE, DenseCores, find_dense_cores
from waveframe.llm.corpus import deduplicate_by_key, stored, uniform
from waveframe.llm.joins import skewed_join
from waveframe.llm.quantisation import BinaryCodes, train_binary_codes, l2_normalize

# Target bucket size for the largest label, used to choose the hash key length.
_POINTS_PER_BUCKET = 64
_LEAST_KEY_BITS, _MOST_KEY_BITS = 4, 32
# Longer vectors are folded to this many dimensions (summed by index modulo this value) before encoding.
_MAX_ENCODED_DIMENSIONS = 1024

_DIGEST_COLUMNS = ["digest1", "digest2"]
_BUCKET_KEYS = ["kind", "table", "key"]
_CORE_KEYS = ["kind", "core"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile_row", "tile_column"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    label: str | None = None,
    recall: float = 0.999,
    max_sample: int = 8192,
    tile_points: int = 512,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id``: each vector's degree and the smallest id in its connected component.

    Rows are linked if their ``embedding`` has the same length, their ``label`` column, if given, is equal and not null,
    and their double-precision cosine similarity is at least ``threshold``. There are no false positives. Recall is
    ``recall`` at the threshold, higher for more similar pairs, and 1 for identical vectors. The codes are fitted on at
    most ``max_sample`` distinct vectors; every row is indexed, and no bucket is capped.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Rows with a null id are
    dropped, duplicate ids keep the greatest vector, other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    rows = _with_blocking_key(vectors, label)
    points = rows.filter("kind IS NOT NULL").groupBy(*_DIGEST_COLUMNS, "kind", "vector")
    points = stored(
        points.agg(F.min("vec_id").alias("point"), count("*").alias("size")), "points"
    )
    codes, cores = _fit_codes_and_cores(
        points, threshold, recall, max_sample, tile_points
    )
    encoded = stored(_encode_points(points, codes, cores), "codes")

    tiles = _partition_into_tiles(_explode_hash_keys(encoded, codes), tile_points)
    candidates = _map_tiles(
        tiles,
        partial(_retrieve_candidates, codes=codes),
        "point long, stripe long, core long, code array<long>",
    )
    with_vectors = skewed_join(
        stored(candidates, "candidates"),
        points.select("point", "size", "vector"),
        ["point"],
        _TILE_KEYS,
    )
    edge_schema = "point array<long>, n_links array<long>, a array<long>, b array<long>"
    edges = _map_tiles(
        with_vectors,
        partial(_rerank_candidates, codes=codes, threshold=threshold),
        edge_schema,
    ).drop(*_TILE_KEYS)
    edges = stored(edges.unionByName(_build_intra_core_edges(encoded)), "reranked")

    clusters = points.drop("kind", "vector").join(
        _aggregate_components(edges), "point", "left"
    )
    members = skewed_join(
        rows.select("vec_id", *_DIGEST_COLUMNS),
        clusters,
        _DIGEST_COLUMNS,
        ["vec_id"],
        "left",
        sizes=points,
    )
    return members.selectExpr(
        "vec_id",
        "coalesce(size - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, point, vec_id) AS component_id",
    )


def _with_blocking_key(vectors: DataFrame, label: str | None) -> DataFrame:
    """Add the blocking key ``kind``, null for invalid vectors. Only vectors with the same key are compared."""
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        (lit("") if label is None else col(label).cast("string")).alias("label"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    blocking_key = when(
        is_valid, concat(F.size("vector").cast("string"), lit(":"), "label")
    )
    rows = deduplicate_by_key(rows, "vec_id", "vector").withColumn("kind", blocking_key)
    return rows.withColumns(
        {name: xxhash64(lit(name), "kind", "vector") for name in _DIGEST_COLUMNS}
    )


def _fit_codes_and_cores(
    points: DataFrame,
    threshold: float,
    recall: float,
    max_sample: int,
    tile_points: int,
) -> tuple[BinaryCodes, DenseCores]:
    n_points, max_block_size = (
        points.groupBy("kind").count().agg(F.sum("count"), F.max("count")).first()
    )
    sampled_points = (
        points.filter(uniform("point") * (n_points or 0) < max_sample)
        .orderBy(uniform("point"))
        .limit(max_sample)
    )
    sample = (
        sampled_points.select("vector").toArrow()["vector"].combine_chunks()
        if n_points
        else pa.array([[1.0]])
    )
    components = min(sample.value_lengths().to_numpy().max(), _MAX_ENCODED_DIMENSIONS)
    key_bits = min(
        max(
            ((max_block_size or 0) // _POINTS_PER_BUCKET).bit_length(), _LEAST_KEY_BITS
        ),
        _MOST_KEY_BITS,
    )
    unit_vectors = _to_unit_vectors(sample, components)
    tile_fraction = tile_points / (n_points or 1)
    return train_binary_codes(
        unit_vectors, threshold, key_bits, recall
    ), find_dense_cores(unit_vectors, threshold, tile_fraction)


def _to_unit_vectors(vectors: pa.ListArray, components: int) -> np.ndarray:
    """Resize vectors to a fixed dimension and L2-normalize. Padding preserves angles; folding approximates them."""
    lengths = vectors.value_lengths().to_numpy()
    flat_idx = (
        np.arange(len(vectors)).repeat(lengths) * components
        + concat_ranges(0, lengths) % components
    )
    return l2_normalize(
        np.bincount(
            flat_idx, vectors.flatten().to_numpy(), len(vectors) * components
        ).reshape(-1, components)
    )


def _encode_points(
    points: DataFrame, codes: BinaryCodes, cores: DenseCores
) -> DataFrame:
    @arrow_udf("array<long>")
    def encode(vectors: pa.Array) -> pa.Array:
        words = codes.encode(_to_unit_vectors(vectors, len(codes.mean)))
        return to_list_array(words.ravel(), np.arange(len(words) + 1) * words.shape[1])

    @arrow_udf("long")
    def assign_core(vectors: pa.Array) -> pa.Array:
        preserves_angles = vectors.value_lengths().to_numpy() <= len(codes.mean)
        return pa.array(
            np.where(
                preserves_angles,
                cores.of(_to_unit_vectors(vectors, len(codes.mean))),
                NO_CORE,
            )
        )

    return points.select(
        "point",
        "size",
        "kind",
        encode("vector").alias("code"),
        assign_core("vector").alias("core"),
    )


def _explode_hash_keys(encoded: DataFrame, codes: BinaryCodes) -> DataFrame:
    tables = zip(codes.words.tolist(), codes.masks.tolist())
    keys = array(*(col("code")[word].bitwiseAND(lit(mask)) for word, mask in tables))
    return encoded.drop("size").select("*", posexplode(keys).alias("table", "key"))


def _partition_into_tiles(entries: DataFrame, tile_points: int) -> DataFrame:
    """Hash-partition each bucket into stripes of about ``tile_points`` points, with one tile per pair of stripes.

    The largest core in an oversized bucket gets its own *inner* stripes, which are paired only with the *outer* ones.
    """
    core_count = f"if(core = {NO_CORE}, NULL, count)"
    bucket_sizes = entries.groupBy(*_BUCKET_KEYS, "core").count().groupBy(_BUCKET_KEYS)
    bucket_sizes = bucket_sizes.agg(
        F.sum("count").alias("size"),
        expr(f"max_by(core, {core_count}) AS largest_core"),
        expr(f"coalesce(max({core_count}), 0) AS inside"),
    )
    oversized = stored(bucket_sizes.filter(col("size") > tile_points), "crowded")
    n_inner = f"ceil(inside / {tile_points})"
    n_outer = f"coalesce(ceil((size - inside) / {tile_points}), 1)"
    point_hash = "xxhash64(point, key)"
    is_inner = "core <=> largest_core"
    striped = skewed_join(
        entries, oversized, _BUCKET_KEYS, ["point"], "left", sizes=oversized
    ).selectExpr(
        *entries.columns,
        f"if({is_inner}, {n_outer} + pmod({point_hash}, {n_inner}), pmod({point_hash}, {n_outer})) AS stripe",
        f"{n_outer} + if({is_inner}, 0, coalesce({n_inner}, 0)) AS partners",
    )
    replicated = striped.filter("partners > 0").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    )
    tile_coords = (
        "least(stripe, other) AS tile_row",
        "greatest(stripe, other) AS tile_column",
    )
    return replicated.selectExpr(*entries.columns, "stripe", *tile_coords)


def _map_tiles(members: DataFrame, kernel: Kernel, output_schema: str) -> DataFrame:
    """Call ``kernel`` on each tile, with the values of all its members as arrays."""
    array_columns = {
        name: array(name)
        for name in ("point", "stripe", "core", "size")
        if name in members.columns
    }
    return map_groups(
        members.withColumns(array_columns), _TILE_KEYS, [], kernel, output_schema
    )


def _find_candidate_pairs(
    codes, table, tile_row, tile_column, stripe, core, code
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member indices of a tile's row and column stripes, and a mask of the pairs to compare in this tile."""
    left = np.flatnonzero(stripe == tile_row)
    right = np.flatnonzero(stripe == tile_column)
    no_shared_core = (core[left, None] != core[right]) | (core[right] == NO_CORE)
    pairs = codes.candidates(table, code[left], code[right]) & no_shared_core
    return left, right, np.triu(pairs, 1) if tile_row == tile_column else pairs


def _retrieve_candidates(
    table, tile_row, tile_column, point, stripe, core, code, *, codes
) -> Iterator[tuple]:
    if len(point) > 1:
        code = code.reshape(len(point), -1)
        left, right, pairs = _find_candidate_pairs(
            codes, table, tile_row, tile_column, stripe, core, code
        )
        matched = np.union1d(left[pairs.any(axis=1)], right[pairs.any(axis=0)])
        yield from zip(
            point[matched].tolist(),
            stripe[matched].tolist(),
            core[matched].tolist(),
            code[matched],
        )


def _rerank_candidates(
    table,
    tile_row,
    tile_column,
    point,
    stripe,
    core,
    code,
    size,
    vector,
    *,
    codes,
    threshold,
):
    left, right, pairs = _find_candidate_pairs(
        codes, table, tile_row, tile_column, stripe, core, code.reshape(len(point), -1)
    )
    unit_vectors = l2_normalize(vector.astype(np.float64).reshape(len(point), -1))
    rows, columns = np.nonzero(
        pairs & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    if len(rows):
        a, b = left[rows], right[columns]
        n_links = (
            np.bincount(a, size[b], len(point)) + np.bincount(b, size[a], len(point))
        ).astype(np.int64)
        yield point[n_links > 0], n_links[n_links > 0], *compute_star_edges(
            point[a], point[b]
        )


def _build_intra_core_edges(encoded: DataFrame) -> DataFrame:
    """Return intra-core link counts and star edges to each core's smallest id, in :func:`_rerank_candidates` format."""
    members = encoded.filter(col("core") != NO_CORE).drop("code")
    cores = members.groupBy(_CORE_KEYS).agg(
        F.sum("size").alias("n_rows"), F.min("point").alias("smallest")
    )
    return skewed_join(members, cores, _CORE_KEYS, ["point"]).selectExpr(
        "array(point) AS point",
        "array(n_rows - size) AS n_links",
        "array(point) AS a",
        "array(smallest) AS b",
    )


def _aggregate_components(edges: DataFrame) -> DataFrame:
    """Return ``point, n_links, smallest`` for the points that have a link or belong to a core."""
    counts = edges.select(inline(arrays_zip("point", "n_links")))
    counts = counts.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    members = stored(
        connected_components(edges.select(inline(arrays_zip("a", "b"))).distinct()),
        "members",
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    with_min_id = skewed_join(
        members, components.drop("size"), ["component"], ["node"], sizes=components
    )
    return counts.join(with_min_id.selectExpr("node AS point", "smallest"), "point")
