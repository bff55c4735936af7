"""Exact deduplication by progressive refinement: length, then a prefix hash, then a full-text hash."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    xxhash64,
)

from waveframe.llm.corpus import deduplicate_by_key, stored, select_texts
from waveframe.llm.joins import filter_duplicate_groups
from waveframe.operators.joins import bloom_prefilter


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    prefix_chars: int = 64,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per document, keeping the largest ``doc_id`` among duplicates.

    Texts are compared after ``normalize``, which must map them character by character and preserve their byte length.
    Each stage retains only groups with at least two members, and only the candidates left after the second stage are
    normalized and hashed in full. They are selected during the scan by :func:`bloom_prefilter`, which admits false
    positives as it saturates; hashing those is still cheaper than shuffling texts. Large groups are salted.
    Length and prefix are computed in one scan, since Parquet cannot read part of a value. Grouping by length shuffles
    only counts, and excludes documents with a unique length from all later shuffles.

    Null and empty texts are treated as equal. Rows with a null id are dropped, and rows that share an id count as one
    document (see :func:`deduplicate_by_key`). Texts may have any length, other columns are ignored, and empty input
    gives empty output.
    """
    texts = select_texts(deduplicate_by_key(docs))
    prefix_hash = xxhash64(normalize(substring("text", 1, prefix_chars)))
    fingerprints = stored(
        texts.select(
            "doc_id", octet_length("text").alias("length"), prefix_hash.alias("prefix")
        ),
        "outlines",
    )
    same_length = bloom_prefilter(
        fingerprints,
        fingerprints.groupBy("length").count().filter("count > 1"),
        "length",
    )
    same_prefix = stored(
        filter_duplicate_groups(same_length, ["length", "prefix"], ["doc_id"]).select(
            "doc_id"
        ),
        "survivors",
    )

    digest = unhex(sha2(normalize(col("text")), 256)).alias("digest")
    hashed = (
        bloom_prefilter(texts, same_prefix, "doc_id")
        .select("doc_id", digest)
        .join(same_prefix, "doc_id")
    )
    duplicates = filter_duplicate_groups(
        stored(hashed, "digests"),
        ["digest"],
        ["doc_id"],
        F.max("doc_id").alias("keep_id"),
    )

    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )
