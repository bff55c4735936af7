"""A convolutional classifier for fixed-length byte windows: embedding, multi-width filters, max pooling, softmax.

Based on Kim, "Convolutional neural networks for sentence classification" (2014).
"""

from collections.abc import Sequence

import numpy as np

from waveframe.llm.optimize import minimize_adam

# Token id that pads a window past the end of its text.
PADDING_ID = 256

_TRAINING_BATCH_SIZE = 96


class ByteConvNet:
    """A byte-level CNN with one window per input column. Narrow filters are zero-masked to the maximum width."""

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters: int,
        embedding: int,
        seed: int,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters) * embedding
        self._live = np.arange(self.reach * embedding)[:, None] < fan_in
        weights = [
            self._random.normal(size=(PADDING_ID + 1, embedding)) / 2,
            self._random.normal(size=self._live.shape) * self._live / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            self._random.normal(size=(len(fan_in), n_classes)) / np.sqrt(len(fan_in)),
            np.zeros(n_classes),
        ]
        self.weights = [weight.astype(np.float32) for weight in weights]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log probabilities with one row per window and one column per class."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.02
    ) -> None:
        """Train on random mini-batches, truncating about half of the windows so the model also learns short texts."""

        def compute_batch_gradients() -> list[np.ndarray]:
            indices = self._random.integers(len(labels), size=_TRAINING_BATCH_SIZE)
            lengths = self._random.integers(
                1, 2 * len(windows), size=_TRAINING_BATCH_SIZE
            )
            batch = np.where(
                np.arange(len(windows))[:, None] < lengths,
                windows[:, indices],
                PADDING_ID,
            )
            return self.gradients(batch, labels[indices])

        minimize_adam(self.weights, compute_batch_gradients, steps, rate)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each of :attr:`weights`. Only max-pooled positions contribute."""
        embedding, filters, _, output_weights, _ = self.weights
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(labels))[:, None]
        features, log_probabilities = self._classify(feature_maps.max(axis=0))

        grad_logits = (
            np.exp(log_probabilities)
            - (labels[:, None] == np.arange(output_weights.shape[1]))
        ) / len(labels)
        grad_pooled = (grad_logits @ output_weights.T) * (features > 0)
        grad_filters = (
            np.einsum("wft,wf->tf", patches[max_positions, window_idx], grad_pooled)
            * self._live
        )
        token_ids = windows[
            max_positions[..., None] + np.arange(self.reach), window_idx[..., None]
        ].ravel()
        grad_patches = (grad_pooled[..., None] * filters.T).reshape(len(token_ids), -1)
        grad_embedding = np.column_stack(
            [
                np.bincount(token_ids, column, len(embedding))
                for column in grad_patches.T
            ]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedding, filters = self.weights[:2]
        token_ids = np.lib.stride_tricks.sliding_window_view(
            windows, self.reach, axis=0
        )
        patches = embedding.take(token_ids, axis=0).reshape(
            *token_ids.shape[:2], len(filters)
        )
        return patches, (patches.reshape(-1, len(filters)) @ filters).reshape(
            *token_ids.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bias, output_weights, output_bias = self.weights[2:]
        features = np.maximum(pooled + bias, 0)
        return features, log_softmax(
            np.einsum("wf,fc->wc", features, output_weights) + output_bias
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
