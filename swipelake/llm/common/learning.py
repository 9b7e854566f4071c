"""Numerical utilities shared by the trained models."""

import math

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def split_weights(
    flat_weights: np.ndarray, *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    """Split a flat vector into views of the given shapes, so all weights can be updated and averaged as one array."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_weights, end_offsets[:-1]), shapes)
    ]


def add_embedding_gradient(
    gradient: np.ndarray, windows: np.ndarray, input_grads: np.ndarray
) -> None:
    """Accumulate into `gradient` the embedding gradients for the symbols in `windows` (one window per row).

    `input_grads` has shape (window size * embedding dimension, number of windows).
    """
    vocab_size, embedding_dim = gradient.shape
    for symbol_ids, position_grads in zip(
        windows.T, input_grads.reshape(-1, embedding_dim, len(windows))
    ):
        symbol_ids = symbol_ids.astype(np.intp)
        gradient += np.array(
            [
                np.bincount(symbol_ids, dim_grads, vocab_size)
                for dim_grads in position_grads
            ]
        ).T


class Adam:
    """Adam optimizer with per-weight adaptive learning rates (Kingma and Ba, 2015). Updates `weights` in place."""

    MOMENTUM, MEMORY = 0.9, 0.99

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, scale: float = 1.0) -> None:
        self._steps += 1
        # A small epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += (1 - self.MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self.MEMORY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.MEMORY**self._steps) / (
            1 - self.MOMENTUM**self._steps
        )
        self._weights -= (
            scale
            * self._rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
