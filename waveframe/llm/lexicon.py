"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer in a memory-mapped file.

Ids are emitted as soon as the input prefix determines them, so words with a common suffix in both bytes and ids share
their trailing states. See Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers" (2000).

The file is a sequence of 64-bit integers: the start state, the arc count, the sorted arc keys, the arc targets, the
output offsets, and the outputs. An arc's key combines its source state and its label.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from waveframe.llm.batches import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

_INT_DTYPE = np.dtype("<i8")
# Labels are the 256 byte values plus an end-of-word marker, whose arcs all lead to state 0.
_END, _LABELS = 256, 257


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile ``entries`` into the contents of a lexicon file. Recursion depth is the length of the longest word."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[tuple], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(words, key=lambda entry: entry[0][depth]):
            group = list(group)
            prefix = commonprefix([ids for _, ids in group])
            arcs.append(
                (
                    label,
                    0 if label == _END else build_state(group, depth + 1, len(prefix)),
                    prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs])
    return np.fromiter(
        chain([start, len(keys)], keys, targets, offsets, *outputs), _INT_DTYPE
    ).tobytes()


class Lexicon:
    """A compiled, memory-mapped lexicon. Pages are loaded lazily and shared by all workers on a machine."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _INT_DTYPE, mode="r"))
        self._start, self.arcs = data[:2].tolist()
        sections = np.split(data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1])
        self._keys, self._targets, self._bounds, self._outputs = sections

    def lookup(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list if unknown. Vectorized across words, one byte per step."""
        data, offsets = to_byte_buffer(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        word_idx = np.arange(len(words) if self.arcs else 0)
        state = np.full(len(word_idx), self._start)
        position = offsets[word_idx] + word_idx
        accepted = np.zeros(len(words), bool)
        emissions = [(word_idx[:0], word_idx[:0])]
        while len(word_idx):
            key = state * _LABELS + labels[position]
            arc = np.minimum(np.searchsorted(self._keys, key), self.arcs - 1)
            state = np.where(self._keys[arc] == key, self._targets[arc], -1)
            emitting = np.flatnonzero(self._bounds[arc + 1] > self._bounds[arc])
            emissions.append((word_idx[emitting], arc[emitting]))
            accepted[word_idx[state == 0]] = True
            active = np.flatnonzero(state > 0)
            word_idx = word_idx[active]
            state = state[active]
            position = position[active] + 1

        word_idx, arc = map(np.concatenate, zip(*emissions))
        word_idx, arc = word_idx[accepted[word_idx]], arc[accepted[word_idx]]
        order = np.argsort(word_idx, kind="stable")
        starts = self._bounds[arc[order]]
        sizes = self._bounds[arc[order] + 1] - self._bounds[arc[order]]
        counts = np.bincount(word_idx[order], sizes, len(words)).astype(np.int64)
        return to_list_array(
            self._outputs[concat_ranges(starts, sizes)].astype(np.int32),
            lengths_to_offsets(counts),
        )
