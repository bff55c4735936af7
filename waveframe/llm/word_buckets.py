"""Hash word n-grams into buckets without materializing the n-gram strings.

The distinct words in a chunk of text form an Aho-Corasick dictionary. Each entry is bounded by delimiters and stores
its word's CRC-32 and length, so a word is hashed once and a scan emits one payload for each occurrence. The CRC of an
n-gram is computed from adjacent payloads, because appending bytes acts linearly on a CRC.
"""

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from waveframe.llm.batches import lengths_to_offsets

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
# Sentinel appended to each normalized text. Its payload is 0, which no word has.
_END_OF_TEXT = "\n"

# Bytes of text per dictionary, and the longest word stored without an alias. Both limit the automaton's size.
DICTIONARY_BYTES = 1 << 21
_MAX_ENTRY_LENGTH = 256
_LONG_WORD_PATTERN = re.compile(f"(?<= )[^ ]{{{_MAX_ENTRY_LENGTH + 1},}}")


@dataclass(frozen=True)
class WordNGramHasher:
    """Hashes each space-joined n-gram of ``shortest`` to ``longest`` words to its CRC-32 modulo ``buckets``."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.buckets <= 1 << 22):
            raise ValueError(
                "Runs need 1 <= shortest <= longest, and from 1 to 2^22 buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word counts, flattened n-gram buckets, and per-text offsets into them. Texts must be non-null."""
        payloads = compute_word_payloads(texts)
        crcs = payloads.astype(np.uint32)
        lengths = payloads >> 32
        is_word = lengths > 0
        ngram_crcs, is_valid = [crcs], [is_word]
        for shift in range(1, self.longest):
            prefix_crcs = crc32_combine(
                ngram_crcs[-1], zlib.crc32(b" "), np.ones_like(lengths)
            )
            ngram_crcs.append(
                crc32_combine(
                    prefix_crcs, np.roll(crcs, -shift), np.roll(lengths, -shift)
                )
            )
            is_valid.append(is_valid[-1] & np.roll(is_word, -shift))
        ngram_crcs, is_valid = (
            np.column_stack(columns[self.shortest - 1 :])
            for columns in (ngram_crcs, is_valid)
        )
        text_offsets = np.append(0, np.flatnonzero(~is_word) + 1)
        buckets = (ngram_crcs[is_valid] % self.buckets).astype(self.dtype)
        return (
            np.diff(text_offsets) - 1,
            buckets,
            lengths_to_offsets(is_valid.sum(axis=1))[text_offsets],
        )


def compute_word_payloads(texts: pa.Array) -> np.ndarray:
    """Return ``length << 32 | crc`` for every word in order, with a 0 sentinel after each text."""
    # Latin-1 decodes each byte to exactly one character.
    normalized = (
        text.translate(_BYTE_NORMALIZATION_TABLE).decode("latin-1")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    stream = "".join(f" {text} {_END_OF_TEXT}" for text in normalized) + " "
    return np.concatenate(
        [np.empty(0, np.int64), *map(_scan, _split_at_spaces(stream))]
    )


def crc32_combine(
    first: np.ndarray, second: np.ndarray | int, second_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each concatenated pair of strings from their CRCs and the length of the second."""
    # Bytewise lookup table that advances a CRC by one byte. Applying the table to itself doubles the step size.
    values = (value << shift for shift in range(0, 32, 8) for value in range(256))
    table = np.array(
        [zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0") for value in values], np.uint32
    ).reshape(4, 256)
    for bit in range(int(second_lengths.max(initial=0)).bit_length()):
        first = np.where(second_lengths >> bit & 1, _advance_crcs(table, first), first)
        table = _advance_crcs(table, table)
    return first ^ second


def _advance_crcs(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (
        table[0, crcs & 255]
        ^ table[1, crcs >> 8 & 255]
        ^ table[2, crcs >> 16 & 255]
        ^ table[3, crcs >> 24]
    )


def _split_at_spaces(stream: str) -> Iterator[str]:
    """Split a text that starts and ends with a space into chunks. Adjacent chunks share their boundary space."""
    start, last = 0, len(stream) - 1
    while start < last:
        end = stream.index(" ", min(start + DICTIONARY_BYTES, last))
        yield stream[start : end + 1]
        start = end


def _scan(stretch: str) -> np.ndarray:
    automaton, aliases = ahocorasick.Automaton(), {}
    automaton.add_word(_END_OF_TEXT, 0)
    for word in set(stretch.split(" ")) - {"", _END_OF_TEXT}:
        entry = (
            word
            if len(word) <= _MAX_ENTRY_LENGTH
            else aliases.setdefault(word, f"#{len(aliases)}")
        )
        automaton.add_word(
            f" {entry} ", len(word) << 32 | zlib.crc32(word.encode("latin-1"))
        )
    automaton.make_automaton()
    if aliases:
        stretch = _LONG_WORD_PATTERN.sub(lambda match: aliases[match[0]], stretch)
    return np.fromiter(map(itemgetter(1), automaton.iter(stretch)), np.int64)
