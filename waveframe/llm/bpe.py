"""Byte-level BPE encoding and decoding of a corpus, with frequent words precompiled into a transducer.

Token IDs match the ``tokenizers`` library with no added special tokens, truncation or padding. The lexicon is only a
cache: missing words fall back to exact BPE merging, so a lexicon built from one corpus can be used with any other.
"""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, desc, floor, log2

from waveframe.llm.batches import (
    Batches,
    iter_text_slices,
    to_list_array,
    cache_per_worker,
)
from waveframe.llm.byte_bpe import ByteBpeTokenizer
from waveframe.llm.corpus import repartition_if_small, stored, select_texts
from waveframe.llm.lexicon import Lexicon, compile_transducer
from waveframe.sources.filesystem import Folder

# Longer words rarely repeat, so they fall back to BPE merging.
MAX_LEXICON_WORD_BYTES = 64

_SLICE_BYTES = 1 << 22


def build_lexicon(
    docs: DataFrame, tokenizer_path: str, folder: str, max_words: int = 1 << 17
) -> str:
    """Compile the ``max_words`` most frequent repeated words into a lexicon file in ``folder`` and return its path.

    Ties are broken by ascending word order. An empty corpus produces an empty lexicon. The file name contains hashes of
    the tokenizer and the lexicon, so :func:`encode_documents` can reject a lexicon built for a different tokenizer.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    words = _get_most_frequent_words(
        stored(count_words(docs, tokenizer_path).filter("count > 1"), "words"),
        max_words,
    )
    lexicon_bytes = compile_transducer(
        dict(
            zip(
                words.to_pylist(),
                ByteBpeTokenizer(tokenizer_bytes).merge(words).to_pylist(),
            )
        )
    )
    filename = (
        f"{_content_digest(tokenizer_bytes)}-{_content_digest(lexicon_bytes)}.lexicon"
    )
    output_dir = Folder(docs.sparkSession, folder)
    if filename not in output_dir.names():
        output_dir.write_bytes(filename, lexicon_bytes)
    return f"{output_dir.uri}/{filename}"


def count_words(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return corpus-wide ``word, count`` rows for pre-tokenized words of up to :data:`MAX_LEXICON_WORD_BYTES` bytes."""
    get_tokenizer = cache_per_worker(
        docs.sparkSession, ByteBpeTokenizer, Path(tokenizer_path).read_bytes()
    )

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = [
                get_tokenizer().split(texts).flatten()
                for texts in iter_text_slices(batch["text"], _SLICE_BYTES)
            ]
            counts = pa.RecordBatch.from_struct_array(
                pc.value_counts(pa.chunked_array(words))
            )
            is_short = pc.less_equal(
                pc.binary_length(counts["values"]), MAX_LEXICON_WORD_BYTES
            )
            yield counts.filter(is_short).rename_columns(["word", "count"])

    partial_counts = repartition_if_small(select_texts(docs).select("text")).mapInArrow(
        count_batches, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, lexicon_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and the token ``ids``. ``lexicon_path`` comes from :func:`build_lexicon`.

    The lexicon is distributed with ``addFile``, so it must remain at that path for executors that start later.
    ``decode`` adds the ``text`` column of :func:`decode_documents` in the same pass, avoiding a second Python worker
    per task.

    Null and empty texts produce no tokens, and long texts are never truncated. A special token's string within a text
    is encoded as that token. Null and duplicate ``doc_id`` values pass through, other columns are ignored, and empty
    input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    filename = lexicon_path.rpartition("/")[2]
    if not filename.startswith(_content_digest(tokenizer_bytes)):
        raise ValueError(f"{lexicon_path} was not built for {tokenizer_path}")
    if not any(path.endswith(filename) for path in sc.listFiles):
        sc.addFile(lexicon_path)
    get_tokenizer = cache_per_worker(
        docs.sparkSession, ByteBpeTokenizer, tokenizer_bytes
    )

    def encode_batches(batches: Batches) -> Batches:
        lexicon = Lexicon(SparkFiles.get(filename))
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids = encode_texts(texts, get_tokenizer(), lexicon)
                encoded = pa.record_batch(
                    {"doc_id": doc_ids[: len(texts)], "ids": token_ids}
                )
                yield (
                    encoded.append_column("text", get_tokenizer().decode(token_ids))
                    if decode
                    else encoded
                )
                doc_ids = doc_ids[len(texts) :]

    schema = "doc_id long, ids array<int>"
    return repartition_if_small(select_texts(docs)).mapInArrow(
        encode_batches, f"{schema}, text string" if decode else schema
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column, including special tokens.

    A null array decodes to an empty string. Null and unknown token IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_tokenizer = cache_per_worker(
        encoded.sparkSession, ByteBpeTokenizer, Path(tokenizer_path).read_bytes()
    )

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(token_ids)

    return encoded.withColumn(
        "text", decode(coalesce(col("ids").try_cast("array<int>"), array()))
    )


def encode_texts(
    texts: pa.Array, tokenizer: ByteBpeTokenizer, lexicon: Lexicon
) -> pa.ListArray:
    """Encode a batch of texts as token IDs. Each distinct word is looked up once, with BPE merging on a lexicon miss."""
    words_per_text = tokenizer.split(texts)
    words = words_per_text.flatten().dictionary_encode()
    cached_ids = lexicon.lookup(words.dictionary)
    misses = np.flatnonzero(cached_ids.value_lengths().to_numpy() == 0)
    encoding_idx = np.arange(len(cached_ids))
    encoding_idx[misses] = len(cached_ids) + np.arange(len(misses))
    encodings = pa.concat_arrays(
        [cached_ids, tokenizer.merge(words.dictionary.take(misses))]
    )
    token_ids = encodings.take(encoding_idx[words.indices.to_numpy()])
    return to_list_array(
        token_ids.values,
        token_ids.offsets.to_numpy()[words_per_text.offsets.to_numpy()],
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Array:
    """Collect the ``limit`` most frequent words, first pruning most candidates with a histogram of log counts."""
    bucket = floor(8 * log2("count")).alias("level")
    min_bucket, num_words = 0, 0
    for min_bucket, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        num_words += bucket_size
        if num_words >= limit:
            break
    top_words = (
        counts.filter(bucket >= min_bucket).orderBy(desc("count"), "word").limit(limit)
    )
    return top_words.toArrow()["word"].combine_chunks()


def _content_digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()[:16]
