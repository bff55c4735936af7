"""Vectorized byte-level BPE: pre-tokenize, merge and decode whole batches."""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from waveframe.functions.arrow import run_bounds
from waveframe.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
# Contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class ByteBpeTokenizer:
    """Loads the tokenizers library's JSON format and rejects settings that it cannot reproduce exactly."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {idx: text for text, idx in self.special.items()}
        id_to_bytes |= {
            idx: bytes(map(char_to_byte.get, t))
            for t, idx in vocab.items()
            if idx not in id_to_bytes
        }
        # All unknown ids map to one extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[
            *zip(*{pair for token in id_to_bytes.values() for pair in pairwise(token)})
        ] = True
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).T
        creation_rank = np.full(len(self._spellings), -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(left)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(left))
        ).any():
            raise ValueError("A merge uses a token that a later merge makes")
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._no_merge = len(left)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into words, returned as bytes. Each special token is a separate word.

        A word is a contraction, a run of letters, numbers or other symbols with at most one leading space, or a run of
        whitespace, excluding its last character when more text follows.
        """
        data, offsets = to_byte_buffer(texts)
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans] = True
        categories = self._byte_kinds(data)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= categories[1:] != categories[:-1]

        after_space = (
            np.flatnonzero(
                (categories[:-1] == _SPACE)
                & (categories[1:] != _SPACE)
                & ~is_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation := data[last_space] >> 6 == 2).any():
            last_space -= is_continuation
        is_word_start[last_space] = True
        is_word_start[after_space[data[last_space] == ord(" ")]] = False

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for lookahead, byte in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + lookahead]]
                positions = positions[data[positions + lookahead] == byte]
            is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return to_list_array(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to non-empty words and return their token ids.

        No merge can join two bytes that are never adjacent in a token, so words are split there into independent
        segments, which keeps even very long words cheap. Each iteration applies every segment's lowest-ranked merge.
        """
        data, offsets = to_byte_buffer(words)
        ids = self._byte_ids[data]
        is_segment_start = ~self._joinable[np.roll(data, 1), data]
        is_segment_start[offsets[:-1]] = True
        for start, end in self._special_spans(data, offsets):
            ids[start], ids[start + 1 : end] = (
                self.special[data[start:end].tobytes()],
                -1,
            )
        # Each segment is identified by its start offset.
        segments = np.flatnonzero(is_segment_start)[np.cumsum(is_segment_start) - 1][
            ids >= 0
        ]
        ids = ids[ids >= 0]
        rank = self._rank(ids, segments, np.arange(len(ids)))
        finished = [(segments[:0], ids[:0])]
        while len(ids):
            bounds = run_bounds(segments)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, bounds[:-1]), np.diff(bounds)
            )
            drop_mask = min_rank == self._no_merge
            finished.append((segments[drop_mask], ids[drop_mask]))
            positions = _select_non_overlapping_merges(
                np.flatnonzero((rank == min_rank) & ~drop_mask)
            )
            ids[positions], rank[positions], drop_mask[positions + 1] = (
                self._merged[rank[positions]],
                -1,
                True,
            )
            remaining = np.flatnonzero(~drop_mask)
            ids = ids[remaining]
            segments = segments[remaining]
            rank = rank[remaining]
            changed = np.flatnonzero(rank < 0)
            changed = np.append(changed, np.maximum(changed - 1, 0))
            rank[changed] = self._rank(ids, segments, changed)
        segments, ids = map(np.concatenate, zip(*finished))
        order = np.argsort(segments, kind="stable")
        return to_list_array(
            ids[order].astype(np.int32), np.searchsorted(segments[order], offsets)
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of 32-bit ids to text, skipping unknown and null ids and replacing invalid UTF-8."""
        ids = encoded.flatten().fill_null(-1).to_numpy().view(np.uint32)
        unknown_id = len(self._spellings) - 1
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        token_arrays = (
            self._spellings.take(np.minimum(ids[start:end], unknown_id))
            for start, end in pairwise(offsets)
        )
        texts = (
            to_byte_buffer(tokens)[0].tobytes().decode(errors="replace")
            for tokens in token_arrays
        )
        return pa.array(texts, pa.string(), size=len(encoded))

    def _rank(
        self, ids: np.ndarray, segments: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the merge that joins the token at each position to the next, or ``_no_merge``."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions] << 32 | ids[next_positions]
        slot = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[slot] == pairs)
            & (segments[positions] == segments[next_positions])
            & (next_positions > positions)
        )
        return np.where(can_merge, self._ranks[slot], self._no_merge)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        spans = []
        if self.special and pattern.search(data):
            spans = [
                match.span()
                for bounds in pairwise(offsets.tolist())
                for match in pattern.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the category of the character that each byte belongs to."""
        categories = self._character_kinds(np.arange(256)).take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        categories[non_ascii] = self._character_kinds(codes)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return categories

    def _character_kinds(self, codes: np.ndarray) -> np.ndarray:
        """Categorize code points by probing the library once for each, since Unicode tables vary between releases."""
        pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for code in np.unique(codes[self._kinds[codes] == _UNKNOWN]).tolist():
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                category
                for category, text in probes.items()
                if len(pre_tokenizer.pre_tokenize_str(text + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _SPACE)
        return self._kinds[codes]


def _select_non_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position where merges overlap, as they do in a run of one repeated token."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 characters encode themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _validate_byte_level_config(config: dict) -> None:
    model, pre_tokenizer, decoder = (
        config[key] or {} for key in ("model", "pre_tokenizer", "decoder")
    )
    component_types = [
        component.get("type") for component in (model, pre_tokenizer, decoder)
    ]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if component_types != ["BPE", "ByteLevel", "ByteLevel"] or any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, word marks or dropout"
        )
