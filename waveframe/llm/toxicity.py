"""A toxicity classifier: logistic regression on character n-grams that are scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). Feature values are sublinear (log-scaled) n-gram frequencies
over the distinct words of a window. The windows cover the whole text and their scores are max-pooled, so a few insults
are detected in long and short texts alike, while weak signals in a long clean text do not accumulate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    from_json,
    log,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from waveframe.llm.batches import (
    Batches,
    iter_text_slices,
    to_list_array,
    lengths_to_offsets,
)
from waveframe.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    stored,
    select_texts,
    uniform,
)
from waveframe.tuning import get_fan_out_task_count

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 21
# Number of characters of a text to hash at a time.
_CHUNK_SIZE = 1 << 16
# Number of leading hash bits used to prefilter n-grams before the vocabulary lookup.
_PREFILTER_BITS = 20

WINDOW_WORDS = 512
# More windows make a false positive likelier, so the top window's odds are divided by the window count to this power.
LENGTH_DISCOUNT = 0.125
# Critical value of the likelihood-ratio test at p = 0.001, used for feature selection.
SIGNIFICANCE_THRESHOLD = 10.83


@dataclass(frozen=True)
class NGramHasher:
    """Computes 64-bit hashes of the character n-grams of a text's distinct words, lowercased and space-padded."""

    shortest: int = 3
    longest: int = 8

    def hashes(self, text: str) -> Iterator[np.ndarray]:
        words = " ".join(dict.fromkeys(text.lower().split()))
        code_points = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
        for start in range(0, len(code_points), _CHUNK_SIZE):
            chunk = code_points[start : start + _CHUNK_SIZE + self.longest - 1].astype(
                np.uint64
            )
            state = np.ones_like(chunk)
            in_word = chunk != ord(" ")
            is_valid = np.ones(len(chunk), bool)
            chunk_hashes = []
            for size in range(1, self.longest + 1):
                last_chars = chunk[size - 1 :]
                state = (state[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
                is_valid = is_valid[: len(last_chars)]
                if size >= self.shortest:
                    chunk_hashes.append(state[is_valid])
                if size > 1:
                    is_valid &= in_word[size - 1 :]
            yield np.concatenate(chunk_hashes).view(np.int64)


class FeatureWindow(NamedTuple):
    """The sparse feature vector of a window of words: indices in ``numbers`` and values in ``strengths``."""

    numbers: np.ndarray
    strengths: np.ndarray

    def evidence(self, weights: np.ndarray) -> float:
        return (weights[self.numbers] * self.strengths).sum()


class NGramVocabulary:
    """A fixed n-gram vocabulary, indexed in hash order."""

    def __init__(self, ngrams: NGramHasher, sorted_hashes: np.ndarray) -> None:
        self._ngrams, self._hashes = ngrams, sorted_hashes

    def by_window(self, texts: Iterable[str]) -> Iterator[list[FeatureWindow]]:
        """Yield the feature windows of each text. Every text has at least one."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._hashes >> 64 - _PREFILTER_BITS] = True

        def vectorize(words: list[str]) -> FeatureWindow:
            chunks = self._ngrams.hashes(" ".join(words))
            hashes, counts = _count_hashes(
                [chunk[prefilter[chunk >> 64 - _PREFILTER_BITS]] for chunk in chunks]
            )
            indices = np.searchsorted(self._hashes[:-1], hashes)
            in_vocabulary = self._hashes[indices] == hashes
            return FeatureWindow(
                indices[in_vocabulary], 1 + np.log(counts[in_vocabulary])
            )

        for words in map(str.split, texts):
            yield [
                vectorize(words[start : start + WINDOW_WORDS])
                for start in range(0, len(words) or 1, WINDOW_WORDS)
            ]


@dataclass(frozen=True)
class ToxicityModel:
    features: NGramVocabulary
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""
        vocabulary = self.features
        scaled_weights = self.ratios * self.weights
        bias = self.bias

        def pool_scores(windows: list[FeatureWindow]) -> float:
            return max(
                window.evidence(scaled_weights) for window in windows
            ) - LENGTH_DISCOUNT * np.log(len(windows))

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            text_windows = vocabulary.by_window(text.as_py() for text in texts)
            return pa.array(
                _sigmoid(np.fromiter(map(pool_scores, text_windows), float) + bias)
            )

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    ngrams: NGramHasher = NGramHasher(),
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    The model is fitted on a sample of at most ``max_examples`` labelled documents, without truncation. Spark counts all
    their n-grams and selects every one whose rate differs significantly between the classes, with no vocabulary size
    limit. Each document is represented by the window with the highest naive Bayes toxicity score. Spark fits the
    regression with an L2 ``penalty`` and balanced class weights.

    Labels that are null or neither 0 nor 1, or that have no id or no document, are skipped. Conflicting labels resolve
    to toxic, and rows are deduplicated by id (see :func:`deduplicate_by_key`). If no features are selected, such as
    when a class has no examples, a short text scores the smoothed toxic class prior, or 0.5 with no examples at all.
    """
    sample = _sample_labels(labels, max_examples)
    examples = deduplicate_by_key(select_texts(docs).join(broadcast(sample), "doc_id"))
    examples = stored(
        examples.repartition(
            min(get_fan_out_task_count(docs), max_examples // 1000 + 1)
        ),
        "examples",
    )
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    hashes, ratios = _select_features(examples, ngrams, class_counts)
    vocabulary = NGramVocabulary(ngrams, hashes)
    if not len(hashes):
        return ToxicityModel(
            vocabulary,
            ratios,
            np.empty(0),
            float(np.log((class_counts[1] + 1) / (class_counts[0] + 1))),
        )
    return ToxicityModel(
        vocabulary,
        ratios,
        *_fit_classifier(
            _build_feature_vectors(examples, vocabulary, ratios), class_counts, penalty
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` of its full text, from 0 to 1. Identical texts score the same.

    Null and empty texts have no features and get the model's base score. Null and duplicate ids pass through, texts may
    have any length, other columns are ignored, and empty input produces empty output.
    """
    return repartition_if_small(select_texts(docs)).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid = labels.select(col("doc_id").cast("long"), col("toxic").try_cast("int"))
    valid = (
        valid.filter("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = (
        valid.filter(uniform("doc_id") * valid.count() < limit)
        .orderBy(uniform("doc_id"))
        .limit(limit)
    )
    return labels.sparkSession.createDataFrame(sampled.toArrow())


def _select_features(
    examples: DataFrame, ngrams: NGramHasher, class_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the n-grams that pass the likelihood-ratio test."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(batch["toxic"].to_numpy() == label),
                    _SLICE_BYTES,
                ):
                    if doc_hashes := [
                        _count_hashes(list(ngrams.hashes(text.as_py())))[0]
                        for text in texts
                    ]:
                        hashes, counts = _count_hashes(doc_hashes)
                        yield pa.record_batch(
                            {
                                "hash": hashes,
                                "toxic": counts * label,
                                "clean": counts * (1 - label),
                            }
                        )

    if not all(class_counts.values()):
        return np.empty(0, np.int64), np.empty(0)
    partial_counts = examples.select("toxic", "text").mapInArrow(
        count_ngrams, "hash long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("hash").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    n_examples = class_counts[0] + class_counts[1]
    alt_log_likelihood = _log_likelihood(toxic, class_counts[1]) + _log_likelihood(
        clean, class_counts[0]
    )
    statistic = 2 * (alt_log_likelihood - _log_likelihood(toxic + clean, n_examples))
    # Smooth both classes by the same small rate so that rare n-grams are not biased towards the minority class.
    ratio = log(
        (toxic / class_counts[1] + 1 / n_examples)
        / (clean / class_counts[0] + 1 / n_examples)
    )
    selected = (
        counts.filter(statistic >= SIGNIFICANCE_THRESHOLD)
        .select("hash", ratio.alias("ratio"))
        .toArrow()
        .sort_by("hash")
    )
    return selected["hash"].to_numpy(), selected["ratio"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        count * zeroifnull(log(count / trials))
        for count in (successes, trials - successes)
    )


def _build_feature_vectors(
    examples: DataFrame, vocabulary: NGramVocabulary, ratios: np.ndarray
) -> DataFrame:
    @arrow_udf("struct<indices: array<int>, values: array<double>>")
    def vectorize_top_window(texts: pa.Array) -> pa.Array:
        text_windows = vocabulary.by_window(text.as_py() for text in texts)
        doc_indices, doc_values = zip(
            *(
                max(windows, key=lambda window: window.evidence(ratios))
                for windows in text_windows
            )
        )
        indices = np.concatenate(doc_indices).astype(np.int32)
        offsets = lengths_to_offsets(list(map(len, doc_indices)))
        columns = to_list_array(indices, offsets), to_list_array(
            ratios[indices] * np.concatenate(doc_values), offsets
        )
        return pa.StructArray.from_arrays(columns, ["indices", "values"])

    # Spark SQL has no constructor for sparse vectors, but can parse them from JSON.
    vector_json = expr(
        f"to_json(struct(struct(0 AS type, {len(ratios)} AS size, worst.indices, worst.values) AS vector))"
    )
    vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ].alias("features")
    return stored(
        examples.withColumn("worst", vectorize_top_window("text")).select(
            "toxic", vector
        ),
        "feature-vectors",
    )


def _fit_classifier(
    vectors: DataFrame, class_counts: dict[int, int], penalty: float
) -> tuple[np.ndarray, float]:
    n_majority = max(class_counts.values())
    weighted = vectors.withColumn(
        "weight",
        n_majority
        / when(col("toxic") == 1, class_counts[1]).otherwise(class_counts[0]),
    )
    # Standardizing the features would undo their scaling by the log-count ratios.
    params = {
        "regParam": penalty / (2 * n_majority),
        "standardization": False,
        "maxIter": 60,
        "family": "binomial",
    }
    model = LogisticRegression(labelCol="toxic", weightCol="weight", **params).fit(
        weighted
    )
    return model.coefficients.toArray(), model.intercept


def _count_hashes(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(hashes), return_counts=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
