"""Language identification with a byte-level convolutional network, trained on the corpus's own labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from waveframe.llm.batches import to_byte_buffer, concat_ranges
from waveframe.llm.byte_network import PADDING_ID, ByteConvNet, log_softmax
from waveframe.llm.corpus import uniform, sanitized_text

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 10_000

# Maximum training windows sampled per text, and number of windows per inference batch.
_WINDOWS_PER_TEXT = 4
_WINDOW_BATCH_SIZE = 32
# The most frequent byte bigrams that together cover this fraction of a language's sample count as known.
_KNOWN_BIGRAM_COVERAGE = 0.99


@dataclass(frozen=True)
class LanguageIdModel:
    languages: list[str]
    network: ByteConvNet
    window_bytes: int
    familiar_pairs: np.ndarray
    coverage: list[float]

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's byte bigrams that are common in any trained language.

        Texts without bigrams score 1. This detects out-of-distribution input, such as an unseen script or encoded
        data, for which the softmax still picks a language, often with high confidence.
        """
        bigrams_per_text = (
            _extract_byte_bigrams(text.as_py())
            for text in texts.cast(pa.large_binary())
        )
        return np.array(
            [
                self.familiar_pairs[bigrams].mean() if len(bigrams) else 1.0
                for bigrams in bigrams_per_text
            ]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the softmax of the length-weighted mean of its windows' log-probabilities.

        Windows cover the whole text and overlap according to the receptive field, so no pattern is lost at a boundary.
        """
        data, offsets = to_byte_buffer(texts)
        stride = self.window_bytes - self.network.reach + 1
        sizes = np.diff(offsets)
        window_counts = -(-sizes // stride)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_idx] + stride * concat_ranges(0, window_counts)
        ends = offsets[text_idx + 1]
        weights = np.minimum(ends - starts, stride) / sizes[text_idx]
        mean_log_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], ends[batch], self.window_bytes
            )
            np.add.at(
                mean_log_probs,
                text_idx[batch],
                weights[batch, None] * self.network.log_probabilities(windows),
            )
        return np.exp(log_softmax(mean_log_probs))


def train_language_model(
    labelled: DataFrame,
    max_windows: int = 40_000,
    window_bytes: int = 128,
    widths: Sequence[int] = (1, 2, 3, 5),
    filters: int = 16,
    embedding: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model to predict ``lang`` from ``text``, with ``filters`` filters per kernel width in ``widths``.

    The network is fitted on at most ``max_windows`` distinct windows, balanced across the languages that have enough
    data. Texts are sampled by content hash, so the model does not depend on row order. Rows with no label or no
    letters are skipped; if no rows remain, the model has no languages.
    """
    rows = labelled.select(col("lang").cast("string"), sanitized_text().alias("text"))
    sample = _sample_windows(
        rows.filter(col("lang").isNotNull() & has_letter()), max_windows, window_bytes
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteConvNet(len(languages), widths, filters, embedding, seed)
    if len(languages) > 1:
        data, offsets = to_byte_buffer(sample["window"].combine_chunks())
        network.fit(
            _extract_windows(data, offsets[:-1], offsets[1:], window_bytes),
            labels,
            steps,
        )
    return LanguageIdModel(
        languages.tolist(), network, window_bytes, *_find_known_bigrams(sample)
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return each row's ``doc_id``, the most likely language of its full text as ``lang_pred``, and its ``score``.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Null and duplicate ids pass through, texts may have any length, other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    return docs.select("doc_id", predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    min_familiarity: float = 0.6,
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. A row is also dropped if its :meth:`~LanguageIdModel.familiarity` is below
    ``min_familiarity`` times the estimated coverage of its language's sample, so small samples reject few rows. If the
    model has no languages, a row is dropped only if its text has no letters or ``languages`` is given.
    """
    if not model.languages and languages is None:
        return docs.filter(has_letter())

    @arrow_udf("double")
    def compute_familiarity(texts: pa.Array) -> pa.Array:
        return pa.array(model.familiarity(texts))

    prediction = predict_language(model)
    allowed_languages = model.languages if languages is None else list(languages)
    names = lit(model.languages).cast("array<string>")
    coverages = lit(model.coverage).cast("array<double>")
    coverage = try_element_at(
        map_from_arrays(names, coverages), prediction["lang_pred"]
    )
    is_confident = (prediction["score"] >= min_score) & (
        compute_familiarity(sanitized_text()) >= min_familiarity * coverage
    )
    return docs.filter(
        has_letter() & prediction["lang_pred"].isin(allowed_languages) & is_confident
    )


def predict_language(model: LanguageIdModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column."""

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        names = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [names, pa.array(probabilities.max(axis=1))], ["lang_pred", "score"]
        )

    undetermined = struct(
        lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), lit(0.0).alias("score")
    )
    return (
        when(has_letter(), predict(sanitized_text())).otherwise(undetermined)
        if model.languages
        else undetermined
    )


def has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _sample_windows(df: DataFrame, limit: int, window_bytes: int) -> pa.Table:
    counts = df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    texts_per_language = limit / (_WINDOWS_PER_TEXT * max(len(counts), 1))
    sampled = df.join(broadcast(df.sparkSession.createDataFrame(counts)), "lang")
    sampled = sampled.filter(uniform("text") * col("count") < texts_per_language)

    size = octet_length("text")
    stride = greatest(ceil(size / _WINDOWS_PER_TEXT).cast("int"), lit(window_bytes))
    with_offsets = sampled.withColumn(
        "begin", explode(sequence(lit(1), greatest(size, lit(1)), stride))
    )
    window = substring(col("text").cast("binary"), col("begin"), lit(window_bytes))
    windows = with_offsets.select("lang", window.alias("window")).distinct()
    return windows.orderBy(xxhash64("window", "lang")).limit(limit).toArrow()


def _find_known_bigrams(sample: pa.Table) -> tuple[np.ndarray, list[float]]:
    """Return a mask of known bigrams and the Good-Turing estimate of each language's sample coverage."""
    is_known, coverage = np.zeros(1 << 16, bool), []
    for windows in (
        sample.group_by("lang")
        .aggregate([("window", "list")])
        .sort_by("lang")["window_list"]
        .to_pylist()
    ):
        bigrams, counts = np.unique(
            np.concatenate(list(map(_extract_byte_bigrams, windows))),
            return_counts=True,
        )
        order = np.argsort(-counts, kind="stable")
        is_known[
            bigrams[
                order[
                    : np.searchsorted(
                        counts[order].cumsum(), _KNOWN_BIGRAM_COVERAGE * counts.sum()
                    )
                    + 1
                ]
            ]
        ] = True
        coverage.append(float(counts[counts > 1].sum() / max(counts.sum(), 1)))
    return is_known, coverage


def _extract_byte_bigrams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text.lower(), np.uint8).astype(np.uint16)
    return codes[:-1] << 8 | codes[1:]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts.astype(np.uint32) + np.arange(length, dtype=np.uint32)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING_ID)
    )
