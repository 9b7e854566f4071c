"""A convolutional neural network for classifying variable-length symbol sequences.

The architecture is an embedding layer, a 1D convolution, global max pooling and one hidden layer
(Kim, EMNLP 2014; for the character-level variant, see Zhang, Zhao and LeCun, NeurIPS 2015).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from swipelake.llm.common.arrays import (
    expand_indices,
    lengths_to_offsets,
    find_run_starts,
)
from swipelake.llm.common.learning import (
    Adam,
    add_embedding_gradient,
    sigmoid,
    split_weights,
)

KERNEL_SIZE = 5

_DIMENSIONS, _FILTERS, _HIDDEN = 12, 64, 32
_BATCH_SIZE = 64
_MAX_WINDOWS_PER_BATCH = 1 << 14


class ConvolutionalNetwork:
    """Binary classifier for sequences of at least `KERNEL_SIZE` IDs, each less than the vocabulary size `symbols`."""

    def __init__(self, symbols: int, seed: int = 0):
        layer_shapes = (
            (KERNEL_SIZE * _DIMENSIONS, _FILTERS),
            (_FILTERS, _HIDDEN),
            (_HIDDEN,),
            (_HIDDEN,),
            (1,),
        )
        self._shapes = (symbols, _DIMENSIONS), *layer_shapes
        self._random = np.random.default_rng(seed)
        self.weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, filters, w_hidden, _, w_output, _ = split_weights(
            self.weights, *self._shapes
        )
        embeddings[:] = self._random.normal(0, 0.1, embeddings.shape)
        for layer in (filters, w_hidden, w_output):
            layer[:] = self._random.normal(0, math.sqrt(1 / len(layer)), layer.shape)

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int = 500,
        rate: float = 0.02,
    ) -> ConvolutionalNetwork:
        """Train on boolean `labels` using shuffled mini-batches, rounding `steps` up to a whole number of epochs."""
        epochs = math.ceil(steps * _BATCH_SIZE / len(sequences))
        indices = np.concatenate(
            [self._random.permutation(len(sequences)) for _ in range(epochs)]
        )
        optimizer = Adam(self.weights, rate)
        for start in range(0, len(indices), _BATCH_SIZE):
            batch = indices[start : start + _BATCH_SIZE]
            optimizer.step(
                self.gradient([sequences[row] for row in batch], labels[batch]),
                1 - start / len(indices),
            )
        return self

    def margins(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of each sequence. Windows are batched to limit memory use on long sequences."""
        symbols, sequence_ids, window_starts = _windows(sequences)
        pooled = np.full((len(sequences), _FILTERS), -np.inf, np.float32)
        for start in range(0, len(window_starts), _MAX_WINDOWS_PER_BATCH):
            batch = slice(start, start + _MAX_WINDOWS_PER_BATCH)
            *_, feature_maps = self._convolve(symbols, window_starts[batch])
            offsets = find_run_starts(sequence_ids[batch])
            batch_ids = sequence_ids[batch][offsets]
            pooled[batch_ids] = np.maximum(
                pooled[batch_ids], np.maximum.reduceat(feature_maps, offsets, axis=1).T
            )
        return self._classify(pooled)[1]

    def gradient(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean logistic loss with respect to the weights."""
        _, filters, w_hidden, _, w_output, _ = split_weights(
            self.weights, *self._shapes
        )
        symbols, sequence_ids, window_starts = _windows(sequences)
        windows, inputs, feature_maps = self._convolve(symbols, window_starts)
        offsets = find_run_starts(sequence_ids)
        max_indices = offsets[:, None] + np.array(
            [x.argmax(axis=1) for x in np.split(feature_maps, offsets[1:], axis=1)]
        )
        pooled = feature_maps[np.arange(_FILTERS), max_indices]
        hidden, margins = self._classify(pooled)

        gradient = np.zeros_like(self.weights)
        d_embeddings, d_filters, d_w_hidden, d_b_hidden, d_w_output, d_b_output = (
            split_weights(gradient, *self._shapes)
        )
        d_margins = ((sigmoid(margins) - labels) / len(labels)).astype(np.float32)
        d_hidden = np.outer(d_margins, w_output) * (hidden > 0)
        d_w_output[:], d_b_output[:] = d_margins @ hidden, d_margins.sum()
        d_w_hidden[:], d_b_hidden[:] = pooled.T @ d_hidden, d_hidden.sum(axis=0)
        d_feature_maps = np.zeros_like(feature_maps)
        d_feature_maps[np.arange(_FILTERS), max_indices] = d_hidden @ w_hidden.T
        d_filters[:] = (d_feature_maps @ inputs).T
        add_embedding_gradient(d_embeddings, windows, filters @ d_feature_maps)
        return gradient

    def _convolve(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows at `window_starts`, their embeddings, and the feature maps (one row per filter)."""
        embeddings, filters, *_ = split_weights(self.weights, *self._shapes)
        windows = symbols[window_starts[:, None] + np.arange(KERNEL_SIZE)]
        inputs = embeddings.take(windows, axis=0).reshape(len(window_starts), -1)
        return windows, inputs, filters.T @ inputs.T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        *_, w_hidden, b_hidden, w_output, b_output = split_weights(
            self.weights, *self._shapes
        )
        hidden = np.maximum(pooled @ w_hidden + b_hidden, 0)
        return hidden, hidden @ w_output + b_output


def _windows(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated symbols, plus the sequence index and start offset of each window within a sequence."""
    lengths = np.array([len(sequence) for sequence in sequences])
    sequence_ids, positions = expand_indices(lengths - KERNEL_SIZE + 1)
    return (
        np.concatenate(sequences).astype(np.int32),
        sequence_ids,
        lengths_to_offsets(lengths)[sequence_ids] + positions,
    )
