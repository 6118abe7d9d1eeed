"""A small byte-level CNN text classifier implemented in NumPy.

    text -> overlapping chunks -> conv -> max pool per chunk -> hidden layer -> mean and max pool over chunks -> logit

Each filter has one weight per byte value and kernel position, so the convolution is a sum of table lookups. The
hidden layer can respond to missing patterns, as in a chunk that only repeats one word. Mean pooling over chunks
measures how much of a text is affected, while max pooling detects a single bad span.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from driftline.functions.ragged import list_parent_indices
from driftline.llm.batches import as_bytes, concatenated_ranges, lengths_to_offsets

CHUNK_BYTES = 128
OVERLAP_BYTES = 8
FILTER_BYTES = 4
N_FILTERS = 32
N_HIDDEN = 16

TEXTS_PER_STEP = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05

_PADDING = 256
_CHUNKS_PER_PASS = 1024
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1


class Chunks:
    """Overlapping chunks of each text. The last is end-aligned, so only texts shorter than a chunk are padded."""

    def __init__(self, texts: pa.Array) -> None:
        offsets, data = as_bytes(texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        self.counts = -(-last_starts // stride) + 1
        self.firsts, self.text_of = lengths_to_offsets(self.counts)[
            :-1
        ], list_parent_indices(lengths_to_offsets(self.counts))
        relative_starts = stride * concatenated_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self._starts = offsets[self.text_of] + np.minimum(
            relative_starts, last_starts[self.text_of]
        )
        self._ends = offsets[self.text_of + 1]
        self._data = np.append(data, np.int16(_PADDING))

    def in_passes(self) -> Iterator[np.ndarray]:
        """Yield batches of chunks as matrices of symbols (byte values or padding), with one column per chunk."""
        for batch_start in range(0, len(self._starts), _CHUNKS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_PASS)
            byte_indices = self._starts[batch_slice] + np.arange(CHUNK_BYTES)[:, None]
            yield self._data[
                np.where(byte_indices < self._ends[batch_slice], byte_indices, -1)
            ].astype(np.intp)


class Network(NamedTuple):
    """Network parameters, or arrays with the same shapes, such as their gradients."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability for each text."""
        chunks = Chunks(texts)
        return self._head(
            chunks,
            np.concatenate([self._peaks(symbols) for symbols in chunks.in_passes()]),
        )[-1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean logistic loss by backpropagation."""
        chunks = Chunks(texts)
        batch_outputs = [
            self._peaks_and_windows(symbols) for symbols in chunks.in_passes()
        ]
        max_activations, windows = (
            np.concatenate(parts, axis=-2) for parts in zip(*batch_outputs)
        )
        hidden, pooled, probs = self._head(chunks, max_activations)

        d_logit = (probs - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logit, self.output_weights), 2, axis=1)
        is_max = hidden == pooled[chunks.text_of, N_HIDDEN:]
        d_max = d_max / np.add.reduceat(is_max, chunks.firsts, dtype=np.int64)
        d_hidden = (hidden > 0) * (
            (d_mean / chunks.counts[:, None])[chunks.text_of]
            + is_max * d_max[chunks.text_of]
        )
        d_max_activations = (d_hidden @ self.hidden_weights.T).ravel()
        # Max pooling propagates the gradient only to each filter's argmax window.
        flat_indices = (windows * N_FILTERS + np.arange(N_FILTERS)).reshape(
            FILTER_BYTES, -1
        )
        d_filters = np.array(
            [
                np.bincount(indices, d_max_activations, self.filters[0].size)
                for indices in flat_indices
            ]
        )
        return Network(
            d_filters.reshape(self.filters.shape),
            max_activations.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logit @ pooled,
            d_logit.sum(keepdims=True),
        )

    def _responses(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield filter activations for all chunks, one position at a time so they fit in the CPU cache."""
        for position in range(_POSITIONS):
            activation = self.filters[0].take(symbols[position], axis=0)
            for offset in range(1, FILTER_BYTES):
                activation += self.filters[offset].take(
                    symbols[position + offset], axis=0
                )
            yield activation

    def _peaks(self, symbols: np.ndarray) -> np.ndarray:
        activations = self._responses(symbols)
        max_activations = next(activations)
        for activation in activations:
            np.maximum(max_activations, activation, out=max_activations)
        return max_activations

    def _peaks_and_windows(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations and the input window at each filter's first argmax position."""
        activations = self._responses(symbols)
        max_activations = next(activations)
        argmax = np.zeros(max_activations.shape, np.uint8)
        for position, activation in enumerate(activations, 1):
            np.maximum(
                argmax,
                (activation > max_activations).view(np.uint8) * np.uint8(position),
                out=argmax,
            )
            np.maximum(max_activations, activation, out=max_activations)
        return (
            max_activations,
            symbols[
                argmax + np.arange(FILTER_BYTES)[:, None, None],
                np.arange(len(max_activations))[:, None],
            ],
        )

    def _head(
        self, chunks: Chunks, max_activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.maximum(max_activations @ self.hidden_weights + self.hidden_bias, 0)
        mean_pooled = np.add.reduceat(hidden, chunks.firsts) / chunks.counts[:, None]
        pooled = np.hstack((mean_pooled, np.maximum.reduceat(hidden, chunks.firsts)))
        return (
            hidden,
            pooled,
            (1 + np.tanh((pooled @ self.output_weights + self.output_bias) / 2)) / 2,
        )


def init_network(positive_rate: float, seed: int = 0) -> Network:
    """Initialize a network with random filters and an output layer that predicts `positive_rate` for every text."""
    rng = np.random.default_rng(seed)
    return Network(
        rng.normal(0, 0.2, (FILTER_BYTES, _PADDING + 1, N_FILTERS)).astype(np.float32),
        rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        np.full(N_HIDDEN, 0.5),
        np.zeros(2 * N_HIDDEN),
        np.array([np.log(positive_rate / (1 - positive_rate))]),
    )


def train(
    network: Network, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int = 0
) -> None:
    """Train the network in place with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.choice(
            len(labels), min(TEXTS_PER_STEP, len(labels)), replace=False
        )
        grads = network.gradient(texts.take(batch_indices), labels[batch_indices])
        learning_rate = LEARNING_RATE * (1 - (step - 1) / n_steps)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
