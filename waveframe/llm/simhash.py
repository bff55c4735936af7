"""Near-duplicate detection with SimHash fingerprints and an exact, tiled Hamming distance search."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from waveframe.functions.arrow import iterate_rows
from waveframe.llm.batches import Batches
from waveframe.llm.components import connected_components, compute_star_edges
from waveframe.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    stored,
    select_texts,
)
from waveframe.llm.joins import skewed_join

_CELL_KEYS = ["shard", "ones"]
_TILE_KEYS = [*_CELL_KEYS, "tile"]

# Batch sizes for counting shingle hash bits, comparing pairs, and buffering edges before sparsification.
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 1 << 13,
    shard_size: int = 1 << 16,
) -> DataFrame:
    """Cluster near-duplicates, returning each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest ``doc_id`` in
    the connected component. The search is exact for any tile and shard size (see :func:`find_hamming_edges`).
    Fingerprints are deduplicated before comparison, so documents that share one add no comparisons.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with a null id are dropped,
    and the rest are deduplicated by id (see :func:`deduplicate_by_key`). Texts may have any length, other columns are
    ignored, and empty input produces empty output.
    """
    texts = repartition_if_small(select_texts(deduplicate_by_key(docs)))
    doc_hashes = stored(
        texts.select(
            "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    hash_groups = stored(
        doc_hashes.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("size")
        ),
        "classes",
    )
    edges = find_hamming_edges(
        hash_groups.select("fingerprint"), radius, tile_size, shard_size
    )
    components = stored(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(hash_groups, "fingerprint"),
        "linked",
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = skewed_join(
        components.select("fingerprint", "component"),
        component_ids,
        ["component"],
        ["fingerprint"],
    )
    lookup = hash_groups.join(labelled, "fingerprint", "left")
    return skewed_join(
        doc_hashes, lookup, ["fingerprint"], ["doc_id"], sizes=hash_groups
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "first_id").alias("component_id"),
    )


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the SimHash of a non-null text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """

    def compute_fingerprint(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(seed))
        votes = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
        return np.packbits(votes > 0).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(utf8.as_py()) for utf8 in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash_udf(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int, shard_size: int
) -> DataFrame:
    """Return edges ``a, b`` between distinct fingerprints, with the same components as all pairs within ``radius``.

    A tile holds about ``tile_size`` fingerprints with the same popcount. Tile pairs whose popcounts differ by more
    than the Hamming radius cannot contain a match and are pruned; the rest are compared exhaustively with XOR.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    sharded = fingerprints.select(
        "fingerprint",
        explode(_assign_shards(fingerprints.count(), radius, shard_size)).alias(
            "shard"
        ),
        bit_count("fingerprint").alias("ones"),
    )
    cells = sharded.groupBy(*_CELL_KEYS).agg(F.count("*").alias("size"))
    cells = stored(cells.withColumn("tiles", ceil(col("size") / tile_size)), "cells")
    tiles = stored(
        skewed_join(sharded, cells, _CELL_KEYS, ["fingerprint"], sizes=cells)
        .groupBy(*_CELL_KEYS, pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members")),
        "tiles",
    )
    other_tiles = tiles.toDF("shard", "other_ones", "other_tile", "other_members")
    pairs = (
        build_tile_pairs(cells, radius)
        .join(tiles, _TILE_KEYS)
        .join(other_tiles, ["shard", "other_ones", "other_tile"])
    )

    def compare_tiles(batches: Batches) -> Batches:
        edge_buffer, n_edges = [], 0
        for batch in batches:
            for members, other_members in iterate_rows(batch, batch.schema.names):
                for edges in _find_pairs_within_radius(members, other_members, radius):
                    edge_buffer.append(edges)
                    n_edges += edges.shape[1]
                    if n_edges >= _EDGE_BATCH_SIZE:
                        yield _sparsify_edges(edge_buffer)
                        edge_buffer, n_edges = [], 0
        if edge_buffer:
            yield _sparsify_edges(edge_buffer)

    return pairs.select("members", "other_members").mapInArrow(
        compare_tiles, "a long, b long"
    )


def build_tile_pairs(cells: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in the same shard whose popcounts differ by at most ``radius``.

    The ``tiles`` column of ``cells`` holds the number of tiles for each shard and popcount.
    """

    def explode_indices(count: str) -> Column:
        return explode(sequence(lit(0), col(count) - 1))

    other_cells = cells.select(
        "shard", col("ones").alias("other_ones"), col("tiles").alias("other_tiles")
    )
    return (
        cells.withColumn("other_ones", explode(sequence("ones", col("ones") + radius)))
        .join(other_cells, ["shard", "other_ones"])
        .withColumn("tile", explode_indices("tiles"))
        .repartition(*_TILE_KEYS)
        .withColumn("other_tile", explode_indices("other_tiles"))
        .filter("ones < other_ones or tile <= other_tile")
        .select(*_TILE_KEYS, "other_ones", "other_tile")
    )


def _assign_shards(count: int, radius: int, shard_size: int) -> Column:
    """Return a fingerprint's shard ids. Sharding keeps the number of tile pairs from growing quadratically.

    Fingerprints within ``radius`` agree on at least one of ``radius + 1`` disjoint bit bands, so they share a shard.
    The band width is chosen to give shards of about ``shard_size``; a width of zero gives a single shard.
    """
    stride = 64 // (radius + 1)
    width = min((count // shard_size).bit_length(), stride, 56)
    bands = range(radius + 1 if width else 1)
    values = (
        shiftright("fingerprint", band * stride).bitwiseAND((1 << width) - 1)
        for band in bands
    )
    return array(*(value * len(bands) + band for band, value in enumerate(values)))


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    chunk_size = max(_PAIR_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        matches = np.flatnonzero(
            np.bitwise_count((chunk[:, None] ^ right).view(np.uint64)) <= radius
        )
        if len(matches):
            yield np.stack([chunk[matches // len(right)], right[matches % len(right)]])


def _sparsify_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(compute_star_edges(*np.concatenate(edges, axis=1))), names=["a", "b"]
    )
