import zlib
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_dirty_documents_df,
    make_dirty_rows,
    random_text,
)
from waveframe.llm import importance, word_buckets
from waveframe.llm.importance import resample_by_importance
from waveframe.llm.word_buckets import WordNGramHasher, crc32_combine


def assert_buckets_match_reference(texts, *hasher_args):
    n_words, buckets, offsets = WordNGramHasher(*hasher_args).of(
        pa.array(texts, pa.string())
    )
    assert n_words.tolist() == [
        len(brute_force.hash_word_ngrams(text, 1, 1, 1)) for text in texts
    ]
    actual = [buckets[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        brute_force.hash_word_ngrams(text, *hasher_args) for text in texts
    ]


@given(st.lists(st.tuples(st.binary(), st.binary(max_size=600)), min_size=1))
@settings(deadline=None)
def test_crc32_combine_matches_crc_of_concatenation(pairs):
    left_crcs, right_crcs = np.array(
        [list(map(zlib.crc32, pair)) for pair in pairs], np.uint32
    ).T
    combined = crc32_combine(
        left_crcs, right_crcs, np.array([len(pair[1]) for pair in pairs])
    )
    assert combined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@given(
    st.lists(st.text("abAB9Éé\x85\xa0日 _#\n\0`{", max_size=30), max_size=5),
    st.integers(1, 3),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_ngram_buckets_match_reference_for_any_dictionary_size(
    texts, min_n, dictionary_bytes
):
    with patch.object(word_buckets, "DICTIONARY_BYTES", dictionary_bytes):
        assert_buckets_match_reference(texts, min_n, 3, 100_000)


def test_long_words_are_hashed_without_truncation():
    words = ["x" * length for length in (255, 256, 257, 258, 3_000_000)]
    assert_buckets_match_reference(
        [" ".join([*words, "#0", "0", *words[:4], "é" * 200]), words[2]], 1, 2, 10_000
    )


@pytest.mark.parametrize("target", [[random_text(1, 50), None, "", "two words"], []])
def test_resampling_matches_reference_on_edge_cases(spark, like_a_cluster, target):
    texts = dict(
        enumerate(
            [
                random_text(1, 30),
                random_text(0, 100_000),
                *EDGE_CASE_TEXTS,
                *(random_text(n, n, "abc") for n in range(12)),
            ],
            -3,
        )
    )
    target_df = make_documents_df(spark, enumerate(target)).drop("doc_id")
    result_df = resample_by_importance(
        make_dirty_documents_df(spark, texts),
        target_df,
        40,
        WordNGramHasher(1, 2, 97),
        min_words=3,
        seed=5,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.resampled(make_dirty_rows(texts), target, 40, (1, 2, 97), 3, 5)
    )


def test_breaks_ties_by_lowest_id_and_rounds_sample_size_down(spark, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda seed: lit(0))
    docs_df = make_documents_df(
        spark,
        {
            doc_id: "like the target" if doc_id % 2 else "something else"
            for doc_id in range(19)
        },
    )
    result_df = resample_by_importance(
        docs_df, docs_df.filter("doc_id % 2 = 1"), percent=20, min_words=1
    )
    assert sorted(result_df.filter("rank > 0").select("rank", "doc_id").collect()) == [
        (1, 1),
        (2, 3),
        (3, 5),
    ]


def test_empty_input(spark):
    assert (
        resample_by_importance(
            make_documents_df(spark, {}), make_documents_df(spark, {1: "a target"})
        ).collect()
        == []
    )
