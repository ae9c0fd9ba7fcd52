"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce a logit. The text's logit is the mean of its chunk logits.

The filters are too narrow to detect repeated words, so each byte has one extra input channel
alongside its embedding: a flag for whether it repeats a recent byte sequence.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
EMBEDDING_SIZE = 7
CHANNELS = EMBEDDING_SIZE + 1
ECHO_REACH = 32
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN_UNITS = 24
CHUNK_BYTES = 128
# The overlap exceeds the filter width, so every convolution window fits entirely in some chunk.
CHUNK_STRIDE = 120
CHUNKS_AT_ONCE = 64

TEXTS_PER_CLASS_AND_STEP = 16
CHUNKS_PER_TEXT_AND_STEP = 6
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Model parameters, in forward-pass order."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict_probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each full text. An empty text is one padding chunk."""
    chunks = [split_into_chunks(text) for text in texts]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, chunks)))
    chunks = np.concatenate(chunks)
    max_activations = [
        _conv_activations(
            network, _windows(network, chunks[start : start + CHUNKS_AT_ONCE])
        ).max(axis=0)
        for start in range(0, len(chunks), CHUNKS_AT_ONCE)
    ]
    _, _, logits = _head(network, np.concatenate(max_activations))
    return _sigmoid(np.bincount(text_indices, logits * _chunk_weights(text_indices)))


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into evenly spaced, overlapping chunks that cover it, padding short texts."""
    max_start = max(len(text) - CHUNK_BYTES, 0)
    num_strides = -(-max_start // CHUNK_STRIDE)
    return _chunks_at(
        text, np.arange(num_strides + 1) * max_start // max(num_strides, 1)
    )


def train(
    texts: Sequence[bytes], labels: Sequence[int], prior: float, steps: int, seed: int
) -> Network:
    """Train with Adam. If either class has no examples, the network always predicts the prior.

    Each step samples a class-balanced batch of texts and takes chunks at random offsets. The loss
    is class-weighted by `prior`, the fraction of the corpus with label 1, so that the predicted
    probabilities are calibrated to the corpus.
    """
    rng = np.random.default_rng(seed)
    network = init_network(prior, rng)
    class_indices = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    targets = np.repeat([0, 1], TEXTS_PER_CLASS_AND_STEP)
    importance = np.where(targets, prior, 1 - prior) / TEXTS_PER_CLASS_AND_STEP
    text_indices = np.repeat(np.arange(len(targets)), CHUNKS_PER_TEXT_AND_STEP)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, TEXTS_PER_CLASS_AND_STEP) for indices in class_indices]
        )
        chunks = np.concatenate([_random_chunks(texts[index], rng) for index in batch])
        grads = compute_gradients(network, chunks, text_indices, targets, importance)
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def init_network(prior: float, rng: np.random.Generator) -> Network:
    """Initialize a random network with zero output weights, so it starts by predicting `prior`."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    weights = Network(
        embedding=rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)),
        filters=init_layer(FILTER_WIDTH * CHANNELS, FILTERS),
        filter_bias=np.zeros(FILTERS),
        hidden=init_layer(FILTERS, HIDDEN_UNITS),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([prior / (1 - prior)]),
    )
    return Network(*(param.astype(np.float32) for param in weights))


def compute_gradients(
    network: Network,
    chunks: np.ndarray,
    text_indices: np.ndarray,
    targets: np.ndarray,
    importance: np.ndarray,
) -> Network:
    """Return the gradients of the weighted cross-entropy; `text_indices` maps chunks to texts."""
    windows = _windows(network, chunks)
    activations = _conv_activations(network, windows)
    max_positions = activations.argmax(axis=0)
    rows = np.arange(len(chunks))[:, None]
    pooled, hidden, logits = _head(
        network, activations[max_positions, rows, np.arange(FILTERS)]
    )
    chunk_weights = _chunk_weights(text_indices)
    errors = (
        _sigmoid(np.bincount(text_indices, logits * chunk_weights)) - targets
    ) * importance

    grad_logits = (errors[text_indices] * chunk_weights).astype(hidden.dtype)
    grad_hidden = np.outer(grad_logits, network.output) * (hidden > 0)
    grad_pooled = grad_hidden @ network.hidden.T * (pooled > 0)
    # Max pooling backpropagates each filter's gradient only to its highest-activation window.
    grad_input = (grad_pooled[:, :, None] * network.filters.T).reshape(-1, CHANNELS)[
        :, :-1
    ]
    window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        rows, max_positions
    ].ravel()
    return Network(
        embedding=np.stack(
            [np.bincount(window_bytes, grad, PADDING + 1) for grad in grad_input.T],
            axis=1,
        ),
        filters=np.einsum("cfw,cf->wf", windows[max_positions, rows], grad_pooled),
        filter_bias=grad_pooled.sum(axis=0),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ hidden,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _chunks_at(text: bytes, starts: np.ndarray) -> np.ndarray:
    chunks = np.full((len(starts), CHUNK_BYTES), PADDING, np.uint16)
    width = min(len(text), CHUNK_BYTES)
    chunks[:, :width] = np.frombuffer(text, np.uint8)[
        starts[:, None] + np.arange(width)
    ]
    return chunks


def _random_chunks(text: bytes, rng: np.random.Generator) -> np.ndarray:
    max_start = max(len(text) - CHUNK_BYTES, 0)
    return _chunks_at(text, rng.integers(max_start + 1, size=CHUNKS_PER_TEXT_AND_STEP))


def _windows(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the flattened input channels of each convolution window, by position and chunk."""
    flags = np.repeat(np.float32([0, 2]), PADDING + 1)
    channels = np.column_stack([np.tile(network.embedding, (2, 1)), flags])
    tokens = np.ascontiguousarray(chunks.T, np.uint32)
    tokens += _repeat_flags(tokens) * np.uint32(PADDING + 1)
    token_windows = sliding_window_view(tokens, FILTER_WIDTH, axis=0)
    return channels.take(token_windows, axis=0).reshape(*token_windows.shape[:2], -1)


def _repeat_flags(tokens: np.ndarray) -> np.ndarray:
    """Flag positions that end a 4-gram also seen up to `ECHO_REACH` bytes earlier in the chunk."""
    ngrams = tokens[:-3] << 24 | tokens[1:-2] << 16 | tokens[2:-1] << 8 | tokens[3:]
    is_repeat = np.zeros(tokens.shape, bool)
    for lag in range(1, ECHO_REACH + 1):
        is_repeat[3 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return is_repeat & (tokens != PADDING)


def _conv_activations(network: Network, windows: np.ndarray) -> np.ndarray:
    flat = windows.reshape(-1, windows.shape[2]) @ network.filters
    return flat.reshape(*windows.shape[:2], FILTERS)


def _head(
    network: Network, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pooled = np.maximum(max_activations + network.filter_bias, 0)
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return pooled, hidden, hidden @ network.output + network.output_bias


def _chunk_weights(text_indices: np.ndarray) -> np.ndarray:
    """Return each chunk's averaging weight: 1 / the number of chunks in its text."""
    return 1 / np.bincount(text_indices)[text_indices]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
