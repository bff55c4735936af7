"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``), ``labels.parquet`` (``doc_id,
toxic``), ``embeddings.parquet`` (``vec_id, embedding, label``) and ``benchmark.parquet`` (``text``). Vocabulary files
are loaded from ``TOKENIZER_DIR``. Queries that can be expressed in SQL have an equivalent DuckDB SQL constant next to
them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from waveframe.llm.bpe import build_lexicon, encode_documents
from waveframe.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    select_texts,
    resolve_tokenizer_path,
)
from waveframe.llm.exact import ascii_lower, find_exact_duplicates
from waveframe.llm.importance import resample_by_importance
from waveframe.llm.language import identify_languages, train_language_model
from waveframe.llm.lines import remove_duplicate_lines
from waveframe.llm.neighbours import build_index, search_index
from waveframe.llm.packing import pack_documents
from waveframe.llm.simhash import find_near_duplicates
from waveframe.llm.substrings import remove_duplicate_spans
from waveframe.llm.token_counts import count_tokens
from waveframe.llm.toxicity import score_toxicity, train_toxicity_model
from waveframe.llm.vector_dedup import find_near_duplicate_vectors
from waveframe.llm.word_buckets import WordNGramHasher
from waveframe.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, excluding the ``held_out`` third from training."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_if_small(docs), train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return remove_duplicate_lines(
        _read_table(spark, data_dir, "documents"), max_edits=1
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the context length. Starts with a cold cache."""
    docs = _read_table(spark, data_dir, "documents")
    cache_dir = create_scratch_folder(spark, "token-counts")
    counts = count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model"), cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, excluding self-matches.

    The search is exact. The recall lost with a larger factor depends on the data; measure it with ``recall``.
    """
    vectors = _read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of 100-byte substrings, returning per-document counts and a digest of what remains."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_duplicate_spans(
        _read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document, excluding the labels of the ``held_out`` third from training."""
    docs = _read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs,
        train_toxicity_model(
            docs, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
        ),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document from three-word shingles and cluster near-duplicates within Hamming distance 3."""
    clusters = find_near_duplicates(
        _read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning the token count and digests of both results."""
    docs = _read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    lexicon = build_lexicon(
        docs, tokenizer_path, create_scratch_folder(spark, "lexicon")
    )
    return encode_documents(docs, tokenizer_path, lexicon, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and return each document's canonical id and text digest."""
    docs = deduplicate_by_key(_read_table(spark, data_dir, "documents"))
    digests = repartition_if_small(select_texts(docs)).select(
        "doc_id", sha2(ascii_lower(col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_training_documents(
        _read_table(spark, data_dir, "documents")
    ).withColumn("ids_crc32", crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= 0.98, and flag one to keep per cluster."""
    clusters = find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.98, label="label"
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against the benchmark's unigram distribution, and rank the 10% that are sampled."""
    docs, target = (
        _read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    hasher = WordNGramHasher(shortest=1, longest=1, buckets=10_000)
    return resample_by_importance(
        docs, target, percent=10, features=hasher, min_words=20, seed=2024
    ).drop("n_words")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and sequence length."""
    return pack_documents(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=2048,
        by_word=True,
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
