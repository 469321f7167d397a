"""A small convolutional network over hashed word embeddings, trained in NumPy.

Filters of several widths are convolved with a text's embeddings, max-pooled and fed to a logistic
output layer (Kim, "Convolutional Neural Networks for Sentence Classification").
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedworks.llm.hashing import word_hashes
from feedworks.llm.training import prior_logit, sigmoid

# A word vector concatenates three embedding rows: two indexed by the word's hash, so that a single
# collision does not conflate two words, and one by its prefix, which its inflected forms share.
_ROWS_PER_WORD = 3
_STEM_CHARS = 5
_PADDING_INDEX = 0
# Matrix products this small run single-threaded, so concurrent tasks do not compete for cores.
_WINDOWS_PER_BATCH = 768
# Weights are quantized to multiples of 1 / _GRID, so sums of their products are exact in any order.
# A text's score is then bitwise identical regardless of its position in a batch.
_GRID = 256


@dataclass(frozen=True)
class CnnConfig:
    """Network dimensions and training hyperparameters. Smaller datasets train for more epochs."""

    buckets: int = 1 << 20
    row_size: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    epochs: tuple[int, int] = (3, 60)
    batch_size: int = 32
    learning_rate: float = 0.05
    seed: int = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the embedding indices of each text, padded so that a window starts at every word."""
        words = word_hashes(texts)
        stems = word_hashes(texts, _STEM_CHARS)
        hashes = np.stack(
            [words.values, words.values >> 21, stems.values >> 42], axis=1
        )
        indices = (hashes % (self.buckets - 1) + 1).astype(np.int32)
        padding = np.full((max(self.widths), _ROWS_PER_WORD), _PADDING_INDEX, np.int32)
        return [
            np.concatenate([indices[start:end], padding])
            for start, end in pairwise(words.offsets)
        ]


@dataclass(frozen=True)
class TextCnn:
    """CNN weights. ``filters`` has axes (tap, filter, input); narrower filters are zero-padded."""

    shape: CnnConfig
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, encoded: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of label 1 for each encoded text."""
        pooled, _ = self.pool(encoded)
        features = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return features @ self.output + self.output_bias

    def pool(self, encoded: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activation and its window start for each text and filter."""
        num_taps, num_filters, _ = self.filters.shape
        pooled = np.full((len(encoded), num_filters), -np.inf, np.float32)
        positions = np.zeros((len(encoded), num_filters), np.intp)
        filter_indices = np.arange(num_filters)
        for text, text_max, text_argmax in zip(encoded, pooled, positions):
            for start in range(0, len(text) - num_taps + 1, _WINDOWS_PER_BATCH):
                activations = self._responses(
                    text[start : start + _WINDOWS_PER_BATCH + num_taps - 1]
                )
                batch_argmax = activations.argmax(axis=1)
                batch_max = activations[filter_indices, batch_argmax]
                np.copyto(text_argmax, batch_argmax + start, where=batch_max > text_max)
                np.maximum(text_max, batch_max, out=text_max)
        return pooled, positions

    def _responses(self, indices: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(indices, axis=0).reshape(len(indices), -1)
        num_windows = len(indices) - len(self.filters) + 1
        activations = self.filters[0] @ vectors[:num_windows].T
        for tap in range(1, len(self.filters)):
            activations += self.filters[tap] @ vectors[tap : tap + num_windows].T
        return activations


def train_cnn(
    encoded: Sequence[np.ndarray], labels: np.ndarray, config: CnnConfig
) -> TextCnn:
    """Minimize log loss with Adagrad. Deterministic for the same examples in the same order."""
    rng = np.random.default_rng(config.seed)
    network = _init_network(encoded, labels, config, rng)
    dense_weights = (
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    dense_accums = [np.full_like(weights, 1e-4) for weights in dense_weights]
    row_accums = np.full((config.buckets, 1), 1e-2, np.float32)
    tap_mask = network.filters.any(axis=2, keepdims=True)

    num_batches = -(-len(encoded) // config.batch_size)
    for _ in range(
        np.clip(config.steps // num_batches, *config.epochs) if num_batches else 0
    ):
        for batch in np.array_split(rng.permutation(len(encoded)), num_batches):
            texts = [encoded[i] for i in batch]
            rows, row_grads, *dense_grads = compute_gradients(
                network, texts, labels[batch]
            )
            dense_grads[0] *= tap_mask
            for weights, gradient, accum in zip(
                dense_weights, dense_grads, dense_accums
            ):
                accum += gradient**2
                weights -= config.learning_rate * gradient / np.sqrt(accum)
            row_accums[rows] += (row_grads**2).sum(axis=1, keepdims=True)
            network.embeddings[rows] -= (
                config.learning_rate * row_grads / np.sqrt(row_accums[rows])
            )
            network.embeddings[_PADDING_INDEX] = 0
    for weights in (network.embeddings, *dense_weights):
        weights[...] = np.round(weights * _GRID) / _GRID
    return network


def compute_gradients(
    network: TextCnn, encoded: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the embedding rows used and the mean loss gradients for them and the four dense weights.

    Only the window selected by max pooling affects the loss, so the cost of the backward pass does
    not depend on text length.
    """
    pooled, positions = network.pool(encoded)
    features = np.maximum(pooled + network.filter_bias, 0)
    logit_grads = (
        sigmoid(features @ network.output + network.output_bias) - labels
    ) / len(labels)
    pooled_grads = logit_grads[:, None] * network.output * (features > 0)

    taps = np.arange(len(network.filters))
    windows = np.stack(
        [text[starts + taps[:, None]] for text, starts in zip(encoded, positions)]
    )
    vectors = network.embeddings[windows].reshape(len(encoded), *network.filters.shape)
    window_grads = pooled_grads[:, None, :, None]
    rows, inverse = np.unique(windows.ravel(), return_inverse=True)
    row_grads = np.zeros((len(rows), network.shape.row_size))
    np.add.at(
        row_grads, inverse, (window_grads * network.filters).reshape(len(inverse), -1)
    )
    filter_grads = (window_grads * vectors).sum(axis=0)
    return (
        rows,
        row_grads,
        filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ features,
        logit_grads.sum(),
    )


def _init_network(
    encoded: Sequence[np.ndarray],
    labels: np.ndarray,
    config: CnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize a network whose filters respond to words associated with label 1.

    Max pooling only propagates gradients to the words it selects, so a random initialization would
    rarely find the few informative ones. The first dimension of each embedding row is therefore
    initialized to that row's log-odds ratio.
    """
    embeddings = np.zeros((config.buckets, config.row_size), np.float32)
    embeddings[:, 0] = _log_odds_ratios(encoded, labels, config.buckets)
    widths = np.repeat(config.widths, config.filters_per_width)
    num_taps = max(config.widths)
    filters = rng.normal(
        0, 0.1, (num_taps, len(widths), _ROWS_PER_WORD, config.row_size)
    )
    filters[..., 0] = rng.uniform(0.05, 0.6, filters.shape[:-1])
    filters[np.arange(num_taps)[:, None] >= widths] = 0
    return TextCnn(
        config,
        embeddings,
        filters.reshape(*filters.shape[:2], -1).astype(np.float32),
        filter_bias=rng.uniform(-0.5, 0.1, len(widths)).astype(np.float32),
        output=np.full(len(widths), 2 / len(widths), np.float32),
        output_bias=np.array([prior_logit(labels) - 1], np.float32),
    )


def _log_odds_ratios(
    encoded: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return each bucket's log-odds ratio for label 1, minus two standard errors and floored at 0."""
    doc_counts = np.zeros((2, num_buckets), np.float32)
    for text, label in zip(encoded, labels):
        doc_counts[label, text.ravel()] += 1
    class_counts = np.bincount(labels, minlength=2).astype(np.float32)[:, None]
    prior = 2 * (class_counts + 0.5) / (class_counts.sum() + 1)
    log_odds = np.log((doc_counts + prior) / (class_counts - doc_counts + prior))
    std_error = np.sqrt(1 / (doc_counts[1] + prior[1]))
    ratios = np.maximum(log_odds[1] - log_odds[0] - 2 * std_error, 0)
    ratios[_PADDING_INDEX] = 0
    return ratios
