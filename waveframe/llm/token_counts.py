"""Token counting with a cache keyed by text digest, so that each distinct text is tokenized only once."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    octet_length,
    sha2,
    unhex,
)

from waveframe.llm.batches import iter_text_slices
from waveframe.llm.corpus import stored, select_texts
from waveframe.llm.encoders import (
    TOKEN_ID_BYTES,
    broadcast_encoder,
    get_tokenizer_version,
)
from waveframe.llm.joins import skewed_join
from waveframe.operators.joins import bloom_prefilter
from waveframe.sources.filesystem import Folder
from waveframe.sources.scratch import write_table

_SLICE_BYTES = 1 << 20


class TokenCountCache:
    """Append-only Parquet cache of ``digest, n_tokens`` rows under ``<folder>/tokenizer=<version digest>``.

    Each row is valid independently and each append uses its own subfolder, so concurrent or interrupted runs are safe.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str) -> None:
        self._spark = spark
        self._folder = Folder(
            spark, f"{folder}/tokenizer={get_tokenizer_version(tokenizer_path)}"
        )
        self._folder.create()

    def read(self) -> DataFrame:
        """Read the cached counts, which may include duplicates written by concurrent runs."""
        reader = self._spark.read.schema("digest binary, n_tokens long").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.uri)

    def append(self, counts: DataFrame) -> DataFrame:
        """Append ``counts`` to the cache and return only the new rows, read back from storage."""
        return write_table(
            counts.select("digest", "n_tokens"),
            f"{self._folder.uri}/{uuid.uuid4().hex}",
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the bytes and tokens of each row's normalized text, returning ``doc_id, n_bytes, n_tokens``.

    Normalization replaces nulls with empty strings, repairs malformed UTF-8 and then applies ``normalize``, if given.
    Counts are cached in ``cache_dir``, keyed by the SHA-256 of that text and the tokenizer's version digest. Each
    distinct uncached text is tokenized once and its count appended; a run without cache misses shuffles no text. The
    cache is scanned once, and :func:`bloom_prefilter` drops unrelated entries before any shuffle.

    Null and empty texts have zero tokens, and long texts are not truncated. Null and duplicate ids are preserved, with
    one output row per input row. Other columns are ignored, and empty input produces empty output.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer_path)
    texts = select_texts(docs)
    if normalize:
        texts = select_texts(texts.withColumn("text", normalize(col("text"))))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    digests = stored(
        texts.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
        ),
        "digests",
    )

    cached = bloom_prefilter(cache.read(), digests, "digest").distinct()
    lookups = stored(
        digests.groupBy("digest")
        .agg(count("*").alias("size"))
        .join(cached, "digest", "left"),
        "lookups",
    )
    counts = lookups.drop("size").dropna()
    misses = lookups.filter("n_tokens IS NULL").select("digest")
    if not misses.isEmpty():
        distinct_texts = (
            bloom_prefilter(texts, misses, "digest")
            .groupBy("digest")
            .agg(first("text").alias("text"))
        )
        n_tokens = _token_count_column(docs.sparkSession, tokenizer_path, col("text"))
        counts = counts.unionByName(
            cache.append(
                distinct_texts.join(misses, "digest").withColumn("n_tokens", n_tokens)
            )
        )
    doc_counts = skewed_join(digests, counts, ["digest"], ["doc_id"], sizes=lookups)
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _token_count_column(
    spark: SparkSession, tokenizer_path: str, text: Column
) -> Column:
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        encoded = (
            ids
            for batch in iter_text_slices(texts, _SLICE_BYTES)
            for ids in get_encoder().encode(batch)
        )
        return pa.array([len(ids) // TOKEN_ID_BYTES for ids in encoded], pa.int64())

    return count_tokens_udf(text)
