from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_documents_df,
    random_text,
)
from waveframe.llm import substrings
from waveframe.llm.anchors import find_anchor_runs
from waveframe.llm.batches import to_byte_buffer
from waveframe.llm.bwt import (
    compute_lcp_array,
    find_repeated_positions,
    build_suffix_array,
)
from waveframe.llm.substrings import (
    remove_duplicate_spans,
    find_duplicate_spans,
    deduplicate_substrings,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abab", b"aaaaaaaaaaaa"]), min_size=1
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 30))
def test_lcp_array_matches_common_prefixes_of_adjacent_rotations(data, limit):
    block = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(block, limit)
    rotations = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert compute_lcp_array(block[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 20), st.randoms())
def test_repeat_detection_ignores_ineligible_positions(data, length, rng):
    eligible = np.array(
        [
            start + length <= len(data) and rng.random() < 0.7
            for start in range(len(data))
        ]
    )
    windows = [
        data[start : start + length] if eligible[start] else None
        for start in range(len(data))
    ]
    expected = [
        window is not None and window in windows[:start]
        for start, window in enumerate(windows)
    ]
    assert (
        find_repeated_positions(
            np.frombuffer(data, np.uint8), eligible, length
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY | st.binary(), max_size=5),
    st.integers(1, 20),
    st.integers(0, 10),
)
def test_each_window_has_exactly_one_content_defined_anchor(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    covered_windows = []
    anchor_by_window = {}
    for runs in find_anchor_runs(
        *to_byte_buffer(pa.array(texts, pa.binary())), window_size, anchor_size
    ):
        for text_index, run_start, run_length, anchor in zip(*runs):
            for start in range(run_start, run_start + run_length):
                covered_windows.append((text_index, start))
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][start : start + window_size], anchor
                    )
                    == anchor
                )
    assert covered_windows == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def assert_matches_reference(result_df, texts, min_length):
    duplicate_masks = brute_force.duplicate_byte_masks(texts, min_length)
    assert sorted(
        (row.doc_id, row.n_bytes, row.spans, row.kept) for row in result_df.collect()
    ) == [
        (
            doc_id,
            len(mask),
            brute_force.mask_to_spans(mask),
            brute_force.remove_masked_bytes(texts[doc_id], mask),
        )
        for doc_id, mask in duplicate_masks.items()
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(100, 1 << 20), (9, 1 << 12)])
def test_removed_spans_match_reference(spark, like_a_cluster, length, shard_bytes):
    passage = random_text(0, 60)
    long_text = random_text(1, 30_000)
    at_threshold = passage[:length]
    below_threshold = passage[50 : 49 + length]
    repetitive_texts = [
        passage,
        f"<{at_threshold}>",
        f"<{below_threshold}>",
        at_threshold + passage[-length:],
        at_threshold[:5],
        at_threshold[5:],
    ]
    repetitive_texts += ["é" * 300, "ab" * 9000]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                long_text + passage + long_text[70_000:140_000],
                long_text[65_000:66_000],
            ],
            -4,
        )
    )
    assert_matches_reference(
        remove_duplicate_spans(
            make_dirty_documents_df(spark, texts), length, shard_bytes
        ),
        texts,
        length,
    )


def test_shard_size_is_bounded_for_heavily_duplicated_text(spark, monkeypatch):
    max_shard_sizes = []
    original_verdicts = substrings._verdicts

    def record_max_shard_size(segments_df, length):
        max_shard_sizes.append(
            segments_df.groupBy("shard")
            .agg(F.sum(F.length("data")).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return original_verdicts(segments_df, length)

    monkeypatch.setattr(substrings, "_verdicts", record_max_shard_size)
    shared_passages = [
        random_text(0, 50),
        random_text(1, 50)[:90],
        random_text(2, 50)[:60],
    ]
    texts = {
        i: f"{random_text(10 + i, 20)} {shared_passages[i % 3]} {random_text(-i, 20)}"
        for i in range(3, 600)
    }
    assert_matches_reference(
        remove_duplicate_spans(make_documents_df(spark, texts), 100, shard_bytes=8000),
        texts,
        100,
    )
    assert (
        len(max_shard_sizes) > 2
        and max(size or 0 for size in max_shard_sizes) < 3 * 8000
    )


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    texts = {1: "é0123456789é", 2: "aĩ0123456789èb", 3: "0123456789", 4: None, 5: ""}
    deduplicated_df = deduplicate_substrings(
        make_dirty_documents_df(spark, texts), min_length=10
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(
        (row.doc_id, row.text, row.spans) for row in deduplicated_df.collect()
    ) == [
        (doc_id, text, "theirs")
        for doc_id, text in [(1, texts[1]), (2, "ab"), (4, None), (5, "")]
    ]


def test_empty_input(spark):
    assert find_duplicate_spans(make_documents_df(spark, {})).collect() == []
