"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk's bytes are embedded, convolved and
max-pooled, and a hidden layer maps the pooled features to a logit. The mean logit over all chunks
gives the text's probability. Pooling per chunk lets the network detect missing features, as in text
that only repeats one word.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 128
FILTER_BYTES = 6
# Chunks overlap just enough for every window of `FILTER_BYTES` bytes to fit within one chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
EMBEDDING_SIZE = 8
N_FILTERS = 32
HIDDEN_UNITS = 32

# Padding token for texts shorter than one chunk.
_PAD_TOKEN_ID = 256
# Score chunks in batches so that memory use does not depend on text length.
_CHUNK_BATCH_SIZE = 32

_TEXTS_PER_CLASS = 24
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01
# Fraction of examples to truncate at random, since short texts are too rare to learn from.
_TRUNCATION_RATE = 0.15


class Texts(NamedTuple):
    """A batch of texts packed into one byte array, with start and end offsets for each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Texts":
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths)
        return cls(
            np.frombuffer(b"".join([*texts, b"\0"]), np.uint8), ends - lengths, ends
        )

    def slack(self) -> np.ndarray:
        """Return the maximum chunk start offset for each text."""
        return np.maximum(self.ends - self.starts - CHUNK_BYTES, 0)

    def covering_chunks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's text index and offset. A text's last chunk is aligned to its end."""
        max_offsets = self.slack()
        counts = -(-max_offsets // STRIDE) + 1
        text_indices = np.repeat(np.arange(len(counts)), counts)
        chunk_indices = (
            np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
        )
        return text_indices, np.minimum(
            chunk_indices * STRIDE, max_offsets[text_indices]
        )

    def symbols(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of token ids per chunk, padded to `CHUNK_BYTES`."""
        positions = (self.starts[text_indices] + offsets)[:, None] + np.arange(
            CHUNK_BYTES
        )
        tokens = self.data.take(positions, mode="clip").astype(np.intp)
        return np.where(
            positions < self.ends[text_indices, None], tokens, _PAD_TOKEN_ID
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    pool_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(size=(_PAD_TOKEN_ID + 1, EMBEDDING_SIZE)),
            rng.normal(size=(fan_in, N_FILTERS)) / np.sqrt(fan_in),
            # The maximum of a chunk's standard normal filter responses is about 2.
            np.full(N_FILTERS, -2.0),
            rng.normal(size=(N_FILTERS, HIDDEN_UNITS)) / np.sqrt(N_FILTERS),
            np.zeros(HIDDEN_UNITS),
            rng.normal(size=HIDDEN_UNITS) / np.sqrt(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _convolve(self, tokens: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape (chunks, filters, positions)."""
        embedded = self.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        responses = (
            self.filters.T
            @ np.ascontiguousarray(patches).reshape(-1, len(self.filters)).T
        )
        return responses.reshape(N_FILTERS, len(tokens), STRIDE).swapaxes(0, 1)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum((pooled + self.pool_bias) @ self.hidden + self.hidden_bias, 0)

    def log_odds(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the logit of each chunk."""
        return (
            self._activate(self._convolve(tokens).max(axis=2)) @ self.output
            + self.output_bias
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        text_indices, offsets = texts.covering_chunks()
        logits = np.empty(len(text_indices))
        for start in range(0, len(text_indices), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            logits[batch] = self.log_odds(
                texts.symbols(text_indices[batch], offsets[batch])
            )
        return _sigmoid(np.bincount(text_indices, logits) / np.bincount(text_indices))

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean log loss gradient. All texts must have equally many rows in `tokens`."""
        responses = self._convolve(tokens)
        pooled = responses.max(axis=2)
        activations = self._activate(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(len(labels), -1)
        errors = (_sigmoid(logits.mean(axis=1)) - labels) / logits.size

        grad_output = np.repeat(errors, logits.shape[1]).astype(activations.dtype)
        grad_hidden = np.outer(grad_output, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only to the bytes in each filter's argmax window.
        positions = responses.argmax(axis=2)[:, :, None] + np.arange(FILTER_BYTES)
        argmax_tokens = tokens[np.arange(len(tokens))[:, None, None], positions]
        n_taps = N_FILTERS * FILTER_BYTES
        bins = argmax_tokens.reshape(len(tokens), n_taps) * n_taps + np.arange(n_taps)
        weights = np.repeat(grad_pooled.ravel(), FILTER_BYTES)
        grad_taps = np.bincount(
            bins.ravel(), weights, (_PAD_TOKEN_ID + 1) * n_taps
        ).reshape(-1, n_taps)
        return ByteNetwork(
            embedding=grad_taps @ self.filters.T.reshape(n_taps, EMBEDDING_SIZE),
            filters=(grad_taps.T @ self.embedding).reshape(N_FILTERS, -1).T,
            pool_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.pool_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_output,
            output_bias=grad_output.sum(keepdims=True),
        )


def _sample_chunks(
    texts: Texts, batch: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample token chunks at random offsets in each text in `batch`, with random truncation."""
    text_indices = np.repeat(batch, _CHUNKS_PER_TEXT)
    tokens = texts.symbols(text_indices, rng.integers(texts.slack()[text_indices] + 1))
    lengths = np.repeat(rng.random(len(batch)), _CHUNKS_PER_TEXT) * CHUNK_BYTES
    return np.where(
        np.arange(CHUNK_BYTES) < lengths[:, None] / _TRUNCATION_RATE,
        tokens,
        _PAD_TOKEN_ID,
    )


def train(texts: Texts, labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Train the network with Adam. `labels` must contain both classes, 0 and 1.

    Each step samples a class-balanced batch. The output bias is corrected for the true class prior
    after training.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(_sample_chunks(texts, batch, rng), labels[batch])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    network.output_bias[0] += np.log(len(class_indices[1]) / len(class_indices[0]))
    return network
