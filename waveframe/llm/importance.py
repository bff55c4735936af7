"""Sample documents to match a target distribution, using importance resampling on hashed word n-grams.

Based on Xie et al., "Data selection for language models via importance resampling" (2023). A document's weight is the
log-likelihood ratio of its features under the target versus the corpus. Adding Gumbel noise and taking the top scores
samples without replacement in proportion to the likelihood ratio. All values are fixed-point integers (thousandths),
so their sums do not depend on row order.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from waveframe.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    iter_text_slices,
    lengths_to_offsets,
)
from waveframe.llm.corpus import repartition_if_small, stored, select_texts
from waveframe.llm.word_buckets import DICTIONARY_BYTES, WordNGramHasher
from waveframe.operators.ordering import with_sorted_row_number

_FIXED_POINT_SCALE = 1000


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    features: WordNGramHasher = WordNGramHasher(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each row's :func:`compute_importance_weights` columns, ``score`` and, if sampled, 1-based ``rank``.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down, breaking ties by the smaller id.
    The noise depends only on ``seed`` and ``doc_id``, so a row with a null id has no score and is not eligible.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    scored = compute_importance_weights(docs, target, features).withColumns(
        {
            "score": col("weight") + _gumbel_noise(seed),
            "eligible": col("doc_id").isNotNull() & (col("n_words") >= min_words),
            # A unique tiebreaker lets the sort split many identical rows across partitions.
            "row": monotonically_increasing_id(),
        }
    )
    scored = stored(scored, "scores")
    sample_size = Fraction(str(percent)) * scored.filter("eligible").count() // 100
    sort_order = [desc("score"), col("doc_id"), col("n_words"), col("row")]
    ranked = with_sorted_row_number(scored, ["eligible"], sort_order, "place")
    rank = when(col("eligible") & (col("place") < sample_size), col("place") + 1)
    return ranked.select(
        "doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank")
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: WordNGramHasher = WordNGramHasher()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of feature log ratios) for every row.

    ``target`` needs only a ``text`` column. Every row of both tables is counted in full, including duplicates and rows
    with a null id. Null and empty texts have no features and a weight of 0. An empty target is treated as the uniform
    distribution, other columns are ignored, and empty input gives empty output. The texts are scanned once; their hash
    buckets are materialized for the second pass.
    """
    hashed_docs = stored(
        _hash_features(repartition_if_small(select_texts(docs)), features), "buckets"
    )
    hashed_target = _hash_features(
        select_texts(target.select(lit(None).alias("doc_id"), "text")), features
    )
    log_ratios = compute_bucket_log_ratios(
        _count_buckets(hashed_docs, features), _count_buckets(hashed_target, features)
    )

    @arrow_udf("long")
    def sum_log_ratios(buckets: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(buckets)
        return pa.array(
            np.diff(
                lengths_to_offsets(log_ratios[data.view(features.dtype)])[
                    offsets // features.dtype.itemsize
                ]
            )
        )

    return hashed_docs.select(
        "doc_id", "n_words", "n_features", sum_log_ratios("buckets").alias("weight")
    )


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus frequency, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    return np.floor(
        _FIXED_POINT_SCALE * np.log(target * corpus.sum() / (corpus * target.sum()))
    ).astype(np.int64)


def _hash_features(texts: DataFrame, features: WordNGramHasher) -> DataFrame:
    def hash_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"]
            for text_slice in iter_text_slices(batch["text"], DICTIONARY_BYTES):
                n_words, buckets, offsets = features.of(text_slice)
                packed = to_binary_array(
                    buckets.view(np.uint8), offsets * buckets.itemsize
                )
                counts = {"n_words": n_words, "n_features": np.diff(offsets)}
                yield pa.record_batch(
                    {"doc_id": doc_ids[: len(text_slice)], **counts, "buckets": packed}
                )
                doc_ids = doc_ids[len(text_slice) :]

    return texts.mapInArrow(
        hash_partition, "doc_id long, n_words long, n_features long, buckets binary"
    )


def _count_buckets(hashed: DataFrame, features: WordNGramHasher) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                to_byte_buffer(batch["buckets"])[0].view(features.dtype),
                minlength=features.buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "size": counts[counts > 0]}
        )

    partial_counts = hashed.select("buckets").mapInArrow(
        count_partition, "bucket long, size long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("size").alias("size")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["size"].to_numpy(), features.buckets
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform_sample = (
        conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform_sample)))
