"""Turn raw documents into packed training sequences: language filtering, deduplication and sequence packing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last preserve the columns of ``docs``. Stages return empty output for empty input, accept texts of any length and treat
null text as an empty string. From the second stage on, rows with a null id are dropped and rows are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from waveframe.llm.corpus import deduplicate_by_key, stored
from waveframe.llm.exact import find_exact_duplicates
from waveframe.llm.language import keep_languages, train_language_model
from waveframe.llm.queries import pack_training_documents
from waveframe.llm.simhash import find_near_duplicates
from waveframe.llm.substrings import deduplicate_substrings

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a language in the ``lang`` column.

    This also drops other scripts and encoded data, whose byte distributions match none of those languages.
    """
    return keep_languages(docs, train_language_model(docs), MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the smallest id in each connected component."""
    return _exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=3, radius=3).filter(
            "doc_id != component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of substrings of 100 or more bytes and update ``n_chars``. Drop fully duplicated documents."""
    deduplicated_df = deduplicate_substrings(docs, min_length=100)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 2048 tokens."""
    return pack_training_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids_df = stored(excluded_df.select("doc_id"), "dropped")
    docs = deduplicate_by_key(docs)
    return docs.join(
        excluded_ids_df, docs["doc_id"] == excluded_ids_df["doc_id"], "anti"
    )
