from copy import deepcopy

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    make_dirty_documents_df,
    make_dirty_rows,
    random_text,
)
from waveframe.llm.byte_network import PADDING_ID, ByteConvNet
from waveframe.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)

ALPHABETS = {"la": "abcdefgh", "el": "αβγδεζηθ", "ru": "абвгдежз"}


def make_labelled_df(spark, step=1):
    languages = [*ALPHABETS] * 20
    texts = [
        random_text(seed, 40, ALPHABETS[language])
        for seed, language in enumerate(languages)
    ]
    rows = list(enumerate([*texts, None, "123", "unlabelled"]))
    return make_documents_df(
        spark, rows[::step], lang=[*languages, "xx", "yy", None][::step]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(spark), max_windows=100, window_bytes=32, steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(3, widths=(1, 3), filters=2, embedding=2, seed=0)
    network.weights = [weight.astype(float) for weight in network.weights]
    windows = rng.integers(257, size=(12, 5))
    labels = rng.integers(3, size=5)
    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        delta = 1e-6 * rng.normal(size=weight.shape) * (gradient != 0)
        losses = []
        for direction in (1, -1):
            weight += direction * delta
            losses.append(
                -network.log_probabilities(windows)[np.arange(5), labels].mean()
            )
        assert (
            losses[0] - losses[1] == pytest.approx((gradient * delta).sum(), rel=1e-3)
            and delta.any()
        )


def test_predicts_known_language_or_undetermined_for_every_row(
    spark, like_a_cluster, model
):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    predictions = identify_languages(
        make_dirty_documents_df(spark, texts), model
    ).collect()
    assert model.languages == sorted(ALPHABETS) and len(predictions) == len(
        make_dirty_rows(texts)
    )
    for doc_id, language, score in predictions:
        if any(map(str.isalpha, dict(make_dirty_rows(texts))[doc_id] or "")):
            assert language in ALPHABETS and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_long_text_is_classified_without_truncation(spark, model):
    text = " ".join(
        random_text(0, n_words, ALPHABETS[language])
        for language, n_words in [("la", 9000), ("ru", 90_000)]
    )
    assert (
        identify_languages(make_documents_df(spark, {1: text}), model).first().lang_pred
        == "ru"
    )


def test_probabilities_match_reference(model):
    embedding, filters, bias, output_weights, output_bias = model.network.weights
    kernel_size = model.network.reach
    texts = ["a", "βγ жз ab", f"{random_text(1, 9, 'abγδ')} {random_text(2, 9, 'аб')}"]
    expected = []
    for data in map(str.encode, texts):
        stride, mean_logits = model.window_bytes - kernel_size + 1, 0
        for start in range(0, len(data), stride):
            window = [*data[start:], *[PADDING_ID] * model.window_bytes][
                : model.window_bytes
            ]
            patches = (
                np.concatenate(
                    [embedding[byte] for byte in window[offset : offset + kernel_size]]
                )
                for offset in range(stride)
            )
            logits = (
                np.maximum(
                    np.max([patch @ filters for patch in patches], axis=0) + bias, 0
                )
                @ output_weights
                + output_bias
            )
            mean_logits += (
                min(len(data) - start, stride) / len(data) * logits.astype(float)
            )
        expected.append(np.exp(mean_logits) / np.exp(mean_logits).sum())
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), expected, rtol=1e-3
    )


def test_breaks_ties_by_language_order(spark, model):
    uniform_model = deepcopy(model)
    for weight in uniform_model.network.weights[-2:]:
        weight[:] = 0
    assert identify_languages(
        make_documents_df(spark, {1: "abc"}), uniform_model
    ).first() == (1, "el", pytest.approx(1 / 3))


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        make_labelled_df(spark, step=-1), max_windows=100, window_bytes=32, steps=100
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_filters_by_language_and_score_and_preserves_columns(spark, model):
    texts = {
        doc_id: random_text(99, 50, alphabet)
        for doc_id, alphabet in enumerate(ALPHABETS.values())
    } | {7: "", 8: "42"}
    docs_df = make_dirty_documents_df(spark, texts)
    filtered_df = keep_languages(docs_df, model, languages=["el", "ru"])
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and collect_sorted_tuples(filtered_df.select("doc_id")) == [(1,), (2,)]
    assert keep_languages(docs_df, model, min_score=1.01).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0)), ([None], ("und", 0)), (["la"], ("la", 1))],
)
def test_training_with_fewer_than_two_languages(spark, labels, expected):
    model = train_language_model(
        make_documents_df(
            spark, [(1, "abc")] * len(labels), lang=pa.array(labels, pa.string())
        )
    )
    docs_df = make_documents_df(spark, {1: "xyz"})
    assert collect_sorted_tuples(identify_languages(docs_df, model)) == [(1, *expected)]
    assert keep_languages(docs_df, model).count() == 1


def test_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, {}), model).collect() == []
