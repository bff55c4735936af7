"""A common interface to third-party tokenizer libraries, for use inside Spark tasks.

``.model`` files are loaded with sentencepiece and all others with tokenizers. No special tokens are added, there is no
truncation or padding, and special token strings inside a text get the library's default handling.
"""

import hashlib
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from waveframe.llm.batches import to_binary_array, to_byte_buffer, cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize

# Size limit of each worker's cache of words and token ids, and the number of words per tokenizer call.
_WORD_CACHE_BYTES = 1 << 26
_WORD_BATCH_SIZE = 256


class SentencePieceEncoder:
    library = f"sentencepiece {sentencepiece.__version__}"

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each non-null text as the raw bytes of a :data:`TOKEN_ID_DTYPE` array."""
        return [
            np.array(self._processor.encode(text.as_py()), TOKEN_ID_DTYPE).tobytes()
            for text in texts
        ]


class TokenizersEncoder:
    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class CachingWordEncoder(TokenizersEncoder):
    """Tokenizes only uncached words. Frequent words tend to appear early, so the newest entries are evicted first."""

    def __init__(self, model: bytes) -> None:
        super().__init__(model)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(offsets[word_lists.offsets.to_numpy()])
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._words, self._ids = (
                column[: len(column) * 3 // 4] for column in (self._words, self._ids)
            )
        # Build the hash table over the batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        new_ids = (
            self._ask(new_words[start : start + _WORD_BATCH_SIZE].to_pylist())
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), TOKEN_ID_BYTES * offsets
        )


Encoder = SentencePieceEncoder | TokenizersEncoder


def broadcast_encoder(
    spark: SparkSession, path: str, by_word: bool = False
) -> Callable[[], Encoder]:
    """Return a function that gives tasks the encoder for a vocabulary file. Only the driver needs to read the file.

    ``by_word`` is several times faster. It produces the same ids if the tokenizer discards whitespace and never uses
    context across it, and must not be used otherwise.
    """
    encoder_cls = _get_encoder_class(path)
    if by_word and encoder_cls is not TokenizersEncoder:
        raise ValueError(
            "sentencepiece models keep white space and cannot be applied word by word"
        )
    return cache_per_worker(
        spark, CachingWordEncoder if by_word else encoder_cls, Path(path).read_bytes()
    )


def get_tokenizer_version(path: str) -> str:
    """Return a hash of everything that determines token ids: the vocabulary file, the library and its version."""
    return hashlib.sha256(
        f"{_get_encoder_class(path).library}\n".encode() + Path(path).read_bytes()
    ).hexdigest()


def _get_encoder_class(path: str) -> type[Encoder]:
    return SentencePieceEncoder if Path(path).suffix == ".model" else TokenizersEncoder
