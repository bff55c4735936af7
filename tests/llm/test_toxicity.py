import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_documents_df,
    make_dirty_rows,
    random_text,
)
from waveframe.llm.toxicity import NGramHasher, score_toxicity, train_toxicity_model

# Synthetic toxic word used as test data.
TOXIC_WORD = "zyxwit"
LABELS_SCHEMA = "doc_id long, toxic int, text string"


def char_ngrams(text, sizes=(3, 4)):
    words = [f" {word} " for word in text.lower().split()]
    return {
        word[start : start + size]
        for word in words
        for size in sizes
        for start in range(len(word) - size + 1)
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: f"{random_text(doc_id, 30)} {TOXIC_WORD * (doc_id % 5 == 0)}"
        for doc_id in range(200)
    } | {200: None}
    labels = [(doc_id, int(doc_id % 5 == 0), "theirs") for doc_id in range(200)]
    labels += [
        (0, 0, None),
        (1, 0, None),
        (2, 7, None),
        (200, None, None),
        (None, 1, None),
        (999, 1, None),
    ]
    return train_toxicity_model(
        make_dirty_documents_df(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@given(*[st.text("abÉé \n", max_size=20)] * 2)
def test_hashes_correspond_to_char_ngrams_within_words(a, b):
    hash_sets = [
        set(np.concatenate(list(NGramHasher(3, 4).hashes(text)))) for text in (a, b)
    ]
    assert (len(hash_sets[0]), len(hash_sets[0] & hash_sets[1])) == (
        len(char_ngrams(a)),
        len(char_ngrams(a) & char_ngrams(b)),
    )


def test_features_are_scaled_by_smoothed_log_count_ratio(model):
    feature_indices = next(model.features.by_window([TOXIC_WORD[:4]]))[0].numbers
    assert len(feature_indices) and model.ratios[feature_indices] == pytest.approx(
        np.log((1 + 1 / 200) / (1 / 200))
    )


def test_detects_toxic_word_at_any_position_without_false_positives(
    spark, like_a_cluster, model
):
    filler = "".join(f"{i} " for i in range(100_000))
    toxic_texts = [
        f"{random_text(-1, 40)} {TOXIC_WORD.upper()}S!",
        filler + TOXIC_WORD,
        f"{filler[:65_531]} {TOXIC_WORD} {filler}",
    ]
    texts = dict(
        enumerate([*toxic_texts, *EDGE_CASE_TEXTS, filler, random_text(1000, 40)])
    )
    predictions = score_toxicity(make_dirty_documents_df(spark, texts), model).collect()
    assert len(predictions) == len(make_dirty_rows(texts)) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.score >= 0.7} == {0, 1, 2}


def test_learns_many_rare_toxic_words(spark):
    toxic_words = [
        random_text(-seed, 4).replace(" ", "")[:7] for seed in range(10_000, 10_200)
    ]
    texts = {
        doc_id: f"{random_text(doc_id, 20)} {toxic_words[doc_id // 2 % 200] * (doc_id % 2)}"
        for doc_id in range(6800)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2, None) for doc_id in range(6000)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, texts)
    predictions_pdf = score_toxicity(
        docs_df.filter("doc_id >= 6000"), train_toxicity_model(docs_df, labels_df)
    ).toPandas()
    positive_rate = (
        (predictions_pdf["score"] >= 0.7).groupby(predictions_pdf["doc_id"] % 2).mean()
    )
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.01


def test_features_and_scores_match_reference(spark):
    train_texts = [
        f"{random_text(doc_id, 20, 'abcdef')} {['ab', 'cafe', 'zyx'][doc_id % 3]}"
        for doc_id in range(90)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0), None) for doc_id in range(90)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        make_documents_df(spark, enumerate(train_texts)),
        labels_df,
        ngrams=NGramHasher(3, 4),
    )

    def log_likelihood(successes, trials):
        return sum(
            count * math.log(count / trials)
            for count in (successes, trials - successes)
            if count
        )

    def sublinear_tf(ngram, words):
        count = sum(
            f" {word} ".startswith(ngram, start)
            for word in words
            for start in range(len(word))
        )
        return count and 1 + math.log(count)

    def signed_hash(ngram):
        state = 1
        for character in ngram:
            state = (state + ord(character)) * 0x9E3779B97F4A7C15
        return (state + 2**63) % 2**64

    doc_freq, clean_doc_freq = (
        Counter(ngram for text in subset for ngram in char_ngrams(text))
        for subset in (train_texts, train_texts[::3])
    )
    ratios = {
        ngram: math.log(
            ((count - clean_doc_freq[ngram]) / 60 + 1 / 90)
            / (clean_doc_freq[ngram] / 30 + 1 / 90)
        )
        for ngram, count in doc_freq.items()
        if log_likelihood(count - clean_doc_freq[ngram], 60)
        + log_likelihood(clean_doc_freq[ngram], 30)
        - log_likelihood(count, 90)
        > 5.415
    }
    weights = dict(zip(sorted(ratios, key=signed_hash), model.weights, strict=True))
    eval_texts = [
        "",
        "ab",
        "CAFE zyx cafe cafes zyxzyx",
        random_text(1, 512, "abcz"),
        f"{random_text(2, 1500, 'abd')} zyx",
    ]
    expected = []
    for words in map(str.split, eval_texts):
        windows = [
            set(map(str.lower, words[start : start + 512]))
            for start in range(0, len(words) or 1, 512)
        ]
        max_window_score = max(
            sum(
                weights[ngram] * ratios[ngram] * sublinear_tf(ngram, window)
                for ngram in ratios
            )
            for window in windows
        )
        expected.append(
            1 / (1 + math.exp(-max_window_score - model.bias) * len(windows) ** 0.125)
        )
    predictions = sorted(
        score_toxicity(make_documents_df(spark, enumerate(eval_texts)), model).collect()
    )
    assert [row.score for row in predictions] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("marks", "share"), [([], 1 / 2), ([0, 0], 1 / 4), ([1], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs_df = make_documents_df(spark, {0: "one", 1: None})
    labels_df = spark.createDataFrame(
        [(doc_id, label, None) for doc_id, label in enumerate(marks)], LABELS_SCHEMA
    )
    scores = [
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels_df)
        ).collect()
    ]
    assert scores == pytest.approx([share] * 2)


def test_empty_input(spark, model):
    assert score_toxicity(make_documents_df(spark, {}), model).collect() == []
