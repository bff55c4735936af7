import random

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)
from waveframe.llm.simhash import (
    find_hamming_edges,
    find_near_duplicates,
    build_tile_pairs,
)


def test_fingerprints_and_components_match_reference(spark, like_a_cluster):
    words = random_text(1, 1500).split()
    overlapping_texts = [
        " ".join(words[offset : offset + 1200]) for offset in range(0, 60, 2)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TWO\twords",
                "a b c d",
                random_text(2, 70_000),
                *overlapping_texts,
                *["copy"] * 20,
            ],
            -3,
        )
    )
    actual = find_near_duplicates(
        make_dirty_documents_df(spark, texts), tile_size=3, shard_size=16
    ).collect()
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.hamming_components(fingerprints, 3)
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in texts]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[components[doc_id]]).bit_count() > 3
        for doc_id in texts
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "shard_size"), [(3, 7, 10_000), (3, 4, 1), (6, 1000, 50)]
)
def test_edges_preserve_connectivity_across_tiles_and_shards(
    spark, like_a_cluster, radius, tile_size, shard_size
):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), n_bits))
            for n_bits in (0, radius, radius + 1)
        )
        fingerprints |= {centre ^ mask for mask in flip_masks}
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(
            signed_df, radius, tile_size, shard_size
        ).collect()
    ]
    expected = brute_force.hamming_components(
        {value: value for value in fingerprints}, radius
    )
    assert brute_force.connected_components(fingerprints, edges) == expected


def test_prunes_tile_pairs_whose_popcount_difference_exceeds_radius(spark):
    cells_df = spark.createDataFrame(
        [(0, 30, 2), (0, 33, 1), (0, 37, 1)], "shard long, ones int, tiles long"
    )
    pairs = collect_sorted_tuples(build_tile_pairs(cells_df, radius=3).drop("shard"))
    same_popcount_pairs = [
        (30, 0, 30, 0),
        (30, 0, 30, 1),
        (30, 1, 30, 1),
        (33, 0, 33, 0),
        (37, 0, 37, 0),
    ]
    assert pairs == sorted([*same_popcount_pairs, (30, 0, 33, 0), (30, 1, 33, 0)])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, {})).collect() == []
