"""A neural network that predicts a masked symbol from its left and right context.

The context window's embeddings feed one ReLU hidden layer. The output is a class-factored softmax (Goodman, 2001):
one softmax predicts the symbol's group and another predicts the symbol within that group. This is exact and costs
only the square root of a full softmax. For symbols with variants, a third softmax predicts the variant, and each
variant adds its own embedding to that of the base symbol.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from swipelake.llm.common.learning import add_embedding_gradient, split_weights


@dataclass(frozen=True)
class NetworkShape:
    """The dimensions of a network.

    Attributes:
        radius: the number of context symbols on each side.
        groups: the number of symbol groups, and also the number of symbols per group.
        split: the number of leading symbols that have `variants` variants each. The first variant is the symbol
            itself. IDs for the second variants follow the last symbol ID, then the third variants, and so on.
    """

    radius: int = 2
    dimensions: int = 8
    hidden: int = 32
    groups: int = 32
    split: int = 0
    variants: int = 1

    @property
    def symbols(self) -> int:
        return self.groups**2

    def parts(self) -> tuple[tuple[int, ...], ...]:
        """Return the shapes of the symbol and variant embeddings, hidden weights and bias, and three output layers."""
        embedding_shapes = (self.symbols, self.dimensions), (
            self.variants - 1,
            self.split,
            self.dimensions,
        )
        hidden_shapes = (self.hidden, 2 * self.radius * self.dimensions), (
            self.hidden,
            1,
        )
        output_dims = (
            (self.groups,),
            (self.groups, self.groups),
            (self.split, self.variants),
        )
        return (
            *embedding_shapes,
            *hidden_shapes,
            *((*dims, self.hidden + 1) for dims in output_dims),
        )

    def symbols_and_variants(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode each token ID into its base symbol and variant index."""
        variant_offsets, symbols = np.divmod(
            token_ids - self.symbols, max(self.split, 1)
        )
        return np.where(variant_offsets < 0, token_ids, symbols), np.maximum(
            variant_offsets + 1, 0
        )


@dataclass(frozen=True)
class WindowNetwork:
    """A network defined by a `NetworkShape` and a flat weight vector."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, symbol_counts: np.ndarray, seed: int = 0
    ) -> WindowNetwork:
        """Initialize a network that ignores context and predicts the unigram distribution of symbols and variants."""
        weights = np.zeros(sum(map(math.prod, shape.parts())), np.float32)
        embeddings, _, w_hidden, _, w_group, w_member, w_variant = split_weights(
            weights, *shape.parts()
        )
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(0, math.sqrt(2 / w_hidden.shape[1]), w_hidden.shape)
        variant_counts = np.zeros((shape.symbols, shape.variants))
        variant_counts[shape.symbols_and_variants(np.arange(len(symbol_counts)))] = (
            symbol_counts + 1e-3
        )
        w_variant[:, :, -1] = np.log(variant_counts[: shape.split])
        counts = variant_counts.sum(axis=1).reshape(shape.groups, shape.groups)
        w_group[:, -1], w_member[:, :, -1] = np.log(counts.sum(axis=1)), np.log(counts)
        return cls(shape, weights)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each masked target given its context, the corresponding row of `windows`."""
        forward = _ForwardPass(self, windows, targets)
        log_probs = np.empty(len(targets), np.float32)
        log_probs[forward.order] = forward.log_probabilities
        return log_probs

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to the weights."""
        return _ForwardPass(self, windows, targets).backward()


class _ForwardPass:
    """Activations for one batch, with one column per example, sorted so each target symbol is a contiguous slice."""

    def __init__(
        self, network: WindowNetwork, windows: np.ndarray, targets: np.ndarray
    ):
        shape, self._network = network.shape, network
        embeddings, variant_embeddings, w_hidden, bias, w_group, w_member, w_variant = (
            self._parts(network.weights)
        )
        symbols, variants = shape.symbols_and_variants(targets)
        self.order = symbols.astype(np.min_scalar_type(shape.symbols)).argsort(
            kind="stable"
        )
        self._windows, symbols = windows.take(self.order, axis=0), symbols[self.order]
        self._choices = groups, members = np.divmod(symbols, shape.groups)
        self._slices = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(groups, range(shape.groups + 1)).tolist()
            )
        ]
        starts = np.searchsorted(symbols, np.arange(shape.split + 1)).tolist()
        self._split = [
            (symbol, slice(*bounds))
            for symbol, bounds in enumerate(pairwise(starts))
            if bounds[0] < bounds[1]
        ]
        self._variants = variants[self.order[: starts[-1]]]

        embeddings = np.concatenate(
            [embeddings, *(embeddings[: shape.split] + variant_embeddings)]
        )
        self._inputs = embeddings.take(self._windows, axis=0).reshape(len(targets), -1)
        # The last hidden unit is fixed at 1 and serves as the bias input to the output layers.
        self._hidden = np.ones((shape.hidden + 1, len(targets)), np.float32)
        hidden = np.matmul(w_hidden, self._inputs.T, out=self._hidden[:-1])
        hidden += bias
        self._active = (hidden > 0).astype(np.float32)
        hidden *= self._active

        self._outputs = group_logits, member_logits = np.empty(
            (2, shape.groups, len(targets)), np.float32
        )
        np.matmul(w_group, self._hidden, out=group_logits)
        for layer, group_slice in zip(w_member, self._slices):
            np.matmul(
                layer, self._hidden[:, group_slice], out=member_logits[:, group_slice]
            )
        self.log_probabilities = _softmax(group_logits, groups) + _softmax(
            member_logits, members
        )

        self._by_variant = np.empty((shape.variants, starts[-1]), np.float32)
        for symbol, symbol_slice in self._split:
            np.matmul(
                w_variant[symbol],
                self._hidden[:, symbol_slice],
                out=self._by_variant[:, symbol_slice],
            )
        self.log_probabilities[: starts[-1]] += _softmax(
            self._by_variant, self._variants
        )

    def _parts(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        return split_weights(flat_weights, *self._network.shape.parts())

    def backward(self) -> np.ndarray:
        shape = self._network.shape
        example_indices = np.arange(len(self.order))
        gradient = np.zeros_like(self._network.weights)
        _, _, w_hidden, _, w_group, w_member, w_variant = self._parts(
            self._network.weights
        )
        (
            d_embeddings,
            d_variant_embeddings,
            d_w_hidden,
            d_bias,
            d_w_group,
            d_w_member,
            d_w_variant,
        ) = self._parts(gradient)

        d_group_logits, d_member_logits = self._outputs
        for d_logits, targets in zip(self._outputs, self._choices):
            d_logits[targets, example_indices] -= 1
        d_w_group[:] = d_group_logits @ self._hidden.T
        d_hidden = w_group[:, :-1].T @ d_group_logits
        for layer, d_layer, group_slice in zip(w_member, d_w_member, self._slices):
            d_layer[:] = (
                d_member_logits[:, group_slice] @ self._hidden[:, group_slice].T
            )
            d_hidden[:, group_slice] += (
                layer[:, :-1].T @ d_member_logits[:, group_slice]
            )

        d_variant_logits = self._by_variant
        d_variant_logits[self._variants, example_indices[: len(self._variants)]] -= 1
        for symbol, symbol_slice in self._split:
            d_w_variant[symbol] = (
                d_variant_logits[:, symbol_slice] @ self._hidden[:, symbol_slice].T
            )
            d_hidden[:, symbol_slice] += (
                w_variant[symbol, :, :-1].T @ d_variant_logits[:, symbol_slice]
            )

        d_hidden *= self._active
        d_w_hidden[:] = d_hidden @ self._inputs
        d_bias[:] = d_hidden.sum(axis=1, keepdims=True)
        d_all_embeddings = gradient[
            : d_embeddings.size + d_variant_embeddings.size
        ].reshape(-1, shape.dimensions)
        add_embedding_gradient(d_all_embeddings, self._windows, w_hidden.T @ d_hidden)
        d_embeddings[: shape.split] += d_variant_embeddings.sum(axis=0)
        return gradient / len(example_indices)


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax in place to each column of `logits` and return the log-probability of its target row."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    return target_logits - np.log(exp_sums)
