"""A byte-level CNN classifier with multiple filter widths, max pooling and a softmax output."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keelgap.llm.training import Adam, Weights, softmax, sum_by_row

PADDING = 256

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_MIN_CROP_LENGTH = 16


@dataclass(frozen=True)
class Architecture:
    """CNN hyperparameters. ``window`` is in bytes and ``filters`` is the filter count per width."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 600


class ByteCnn:
    """Classifies byte windows. All filters share one matrix, with narrower ones zero-padded."""

    def __init__(
        self, shape: Architecture, n_classes: int, rng: np.random.Generator
    ) -> None:
        self.shape = shape
        self._span = max(shape.widths)
        widths = np.repeat(shape.widths, shape.filters)
        self._mask = np.arange(self._span).repeat(shape.embedding)[:, None] < widths
        initial_weights = {
            "embedding": rng.normal(0, 0.5, (PADDING + 1, shape.embedding)),
            "filters": rng.normal(0, 0.2, self._mask.shape) * self._mask,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.05, (len(widths), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a row of symbols per span of ``data``, padded so filters fit at every position."""
        positions = np.arange(self.shape.window + self._span - 1)
        symbols = data.take(starts[:, None] + positions, mode="clip").astype(np.intp)
        symbols[positions >= lengths[:, None]] = PADDING
        return symbols

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Backpropagate mean cross-entropy. Only n-grams selected by max pooling get a gradient."""
        weights = self.weights
        batch_indices = np.arange(len(windows))
        ngrams, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ weights["output"].T * (pooled > 0)

        max_ngrams = ngrams[feature_maps.argmax(axis=0), batch_indices[:, None]]
        patches = weights["embedding"][max_ngrams].reshape(*grad_pooled.shape, -1)
        grad_symbols = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            max_ngrams.size, -1
        )
        return {
            "embedding": sum_by_row(max_ngrams.ravel(), grad_symbols.T, PADDING + 1),
            "filters": np.einsum("nfk,nf->kf", patches, grad_pooled) * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train on random crops, including short ones, of the texts delimited by ``offsets``."""
        optimiser = Adam(self.weights)
        sizes = np.diff(offsets)
        window = self.shape.window
        for step in range(self.shape.steps):
            text_ids = rng.integers(len(labels), size=_BATCH_SIZE)
            target_lengths = rng.integers(
                min(_MIN_CROP_LENGTH, window), 2 * window, _BATCH_SIZE
            )
            lengths = np.minimum(target_lengths.clip(max=window), sizes[text_ids])
            starts = offsets[text_ids] + rng.integers(sizes[text_ids] - lengths + 1)
            grads = self.gradients(
                self.windows(data, starts, lengths), labels[text_ids]
            )
            optimiser.step(grads, _LEARNING_RATE * (1 - step / self.shape.steps))

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams and feature maps, both indexed by position and window."""
        ngrams = sliding_window_view(windows.T, self._span, axis=0)
        patches = (
            self.weights["embedding"].take(ngrams, axis=0).reshape(-1, len(self._mask))
        )
        return ngrams, (patches @ self.weights["filters"]).reshape(
            *ngrams.shape[:2], -1
        )

    def _classify(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.weights["filter_bias"], 0)
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        return pooled, softmax(logits, axis=1)
