"""A small CNN classifier over fixed-length byte windows (based on Kim, 2014), trained with Adam.

The network embeds the bytes, applies convolution filters of several widths, max-pools each filter over all
positions, and computes class probabilities with a softmax layer.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
PADDING_ID = 256
FILTER_WIDTHS = (2, 3, 4)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 128
_LEARNING_RATE = 0.02
_ADAM_DECAYS = 0.9, 0.99


class Network(NamedTuple):
    """Model weights. Filters are zero-padded to the maximum width so one matrix multiplication applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of ``windows``."""
        return self._classify(
            self._responses(_extract_byte_ngrams(windows)).max(axis=0)
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        ngrams = _extract_byte_ngrams(windows)
        rows = np.arange(len(windows))
        feature_maps = self._responses(ngrams)
        hidden, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)

        # Max pooling only propagates the gradient to each filter's argmax position.
        max_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        inputs = self.embedding.take(max_ngrams, axis=0).reshape(*d_pooled.shape, -1)
        d_filters = np.einsum("wfi,wf->if", inputs, d_pooled) * _filter_mask()
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [
                np.bincount(max_ngrams.ravel(), grad, PADDING_ID + 1)
                for grad in d_inputs.T
            ]
        )
        return Network(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> Network:
    """Train on random mini-batches, decaying the learning rate linearly to zero. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (PADDING_ID + 1, _EMBEDDING_SIZE)),
        rng.normal(0, mask.sum(axis=0) ** -0.5, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], n_classes)),
        np.zeros(n_classes),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=_BATCH_WINDOWS)
        gradients = network.gradients(windows[batch_idx], labels[batch_idx])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _extract_byte_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and then by window."""
    return sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0)


def _filter_mask() -> np.ndarray:
    """Return a boolean mask of the inputs that fall within each filter's width."""
    return np.arange(max(FILTER_WIDTHS)).repeat(_EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, _FILTERS_PER_WIDTH
    )
