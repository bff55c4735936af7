"""Binary codes for unit vectors using iterative quantisation (ITQ), with multi-index hash tables for Hamming search.

Based on Gong and Lazebnik, "Iterative quantization: a Procrustean approach to learning binary codes" (2011), and
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from typing import NamedTuple

import numpy as np

WORD_BITS = 64

_LEAST_WORDS, _MOST_WORDS = 2, 24
# Sample size and number of iterations used to fit each rotation.
_FITTED_VECTORS, _ITERATIONS = 2048, 20
# Number of synthetic pairs used to estimate the recall of the hash tables.
_NUM_PROBE_PAIRS = 4096


class BinaryCodes(NamedTuple):
    """A trained binary encoder and its hash table layout.

    Each code is a row of 64-bit words. Its key in table ``t`` is word ``words[t]`` masked with ``masks[t]``.
    """

    mean: np.ndarray
    projection: np.ndarray
    words: np.ndarray
    masks: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits((unit_vectors - self.mean) @ self.projection)

    def candidates(self, table: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in a bucket of ``table`` that are within the Hamming radius.

        Pairs that already collided in an earlier table are excluded.
        """
        distances = np.zeros((len(left), len(right)), np.uint16)
        is_new = np.ones((len(left), len(right)), bool)
        for word in range(left.shape[1]):
            diff_bits = left[:, word, None] ^ right[:, word]
            distances += np.bitwise_count(diff_bits.view(np.uint64))
            for mask in self.masks[:table][self.words[:table] == word]:
                is_new &= diff_bits & mask != 0
        return is_new & (distances <= self.radius)


def train_binary_codes(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float, seed: int = 0
) -> BinaryCodes:
    """Train binary codes on a ``sample`` of unit vectors to reach ``recall`` at cosine similarity ``threshold``.

    Recall is estimated on synthetic pairs at exactly the threshold, which is the worst case. Rotations and hash tables
    are added until the target is met. If it is unreachable on this data with ``key_bits``, the keys are shortened.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -WORD_BITS:]
    reduced = centred @ principal_axes
    probes = _generate_pairs_at_cosine(sample, threshold, rng) - mean

    def train_word_projection() -> np.ndarray:
        n_rotations = -(-WORD_BITS // principal_axes.shape[1])
        rotations = [
            train_itq_rotation(rng.choice(reduced, _FITTED_VECTORS), rng)
            for _ in range(n_rotations)
        ]
        return principal_axes @ np.hstack(rotations)[:, :WORD_BITS]

    projection = np.hstack([train_word_projection() for _ in range(_LEAST_WORDS)])
    while True:
        diff_bits = _pack_sign_bits(probes[0] @ projection) ^ _pack_sign_bits(
            probes[1] @ projection
        )
        words, masks = _build_substring_masks(diff_bits.shape[1], key_bits)
        meets_recall = (
            np.logical_or.accumulate(diff_bits[:, words] & masks == 0, axis=1).mean(
                axis=0
            )
            >= recall
        )
        if meets_recall.any():
            n_tables = meets_recall.argmax() + 1
            radius = np.bitwise_count(diff_bits.view(np.uint64)).sum(axis=1).max()
            return BinaryCodes(
                mean, projection, words[:n_tables], masks[:n_tables], int(radius)
            )
        if diff_bits.shape[1] < _MOST_WORDS:
            projection = np.hstack([projection, train_word_projection()])
        else:
            key_bits -= 1


def train_itq_rotation(
    centred: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Fit an ITQ rotation by alternating between sign quantisation and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vt
    return rotation


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. Zero vectors are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _pack_sign_bits(projected: np.ndarray) -> np.ndarray:
    return np.packbits(projected > 0, axis=1, bitorder="little").view(np.int64)


def _build_substring_masks(
    n_words: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    shifts = range(0, WORD_BITS - key_bits + 1, key_bits) if key_bits else [0]
    masks = np.array(
        [(1 << key_bits) - 1 << shift for shift in shifts], np.uint64
    ).view(np.int64)
    return np.arange(n_words).repeat(len(masks)), np.tile(masks, n_words)


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate vector pairs with the given cosine similarity.

    Each sampled vector is rotated towards another one, so that the perturbation follows the data distribution.
    """
    source, target = (rng.choice(sample, _NUM_PROBE_PAIRS) for _ in range(2))
    target = target + rng.normal(scale=1e-9, size=target.shape)
    orthogonal = l2_normalize(target - source * np.vecdot(source, target)[:, None])
    return np.stack(
        [source, l2_normalize(cosine * source + np.sqrt(1 - cosine**2) * orthogonal)]
    )
