"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A convolution over byte embeddings, max pooling and a
hidden layer produce one logit per chunk. The text's probability comes from the mean logit, so
length alone does not affect it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticketloom.llm.word_cache import lengths_to_offsets

# Token that pads a text shorter than one chunk.
PADDING_ID = 256

# Filters are too narrow to detect repetition, so a byte is replaced with REPEAT_ID if the 4-gram
# ending at it also occurs at most _REPEAT_WINDOW positions earlier in the chunk.
REPEAT_ID = 257
_REPEAT_WINDOW = 24

_VOCAB_SIZE = 258

# Small enough for a batch's filter activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 64

# Sample sizes for each training step. Chunks are sampled at random offsets.
_CHUNKS_PER_TEXT = 3
_TEXTS_PER_CLASS = 16

# Fraction of training texts to truncate, so the model does not equate short with low quality.
_TRUNCATED_FRACTION = 0.2


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    chunk_bytes: int = 128
    overlap_bytes: int = 16
    embedding_size: int = 6
    filters: int = 32
    filter_bytes: int = 4
    hidden_units: int = 16
    steps: int = 600
    learning_rate: float = 0.02
    weight_decay: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.filter_bytes - 1 <= self.overlap_bytes < self.chunk_bytes:
            raise ValueError(
                "Chunks must advance, and overlap so that filters miss no place."
            )


class _TextBuffer:
    """A contiguous buffer of concatenated texts from which chunks are sliced."""

    def __init__(self, texts: Sequence[bytes], chunk_bytes: int):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = lengths_to_offsets(self.lengths)
        buffer = np.frombuffer(b"".join([*texts, bytes(chunk_bytes)]), np.uint8)
        self._windows = sliding_window_view(buffer, chunk_bytes)

    def chunks(
        self, text_idx: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        tokens = self._windows[self._starts[text_idx] + offsets].T.astype(
            np.uint32, order="C"
        )
        four_grams = (
            tokens[:-3] << 24 | tokens[1:-2] << 16 | tokens[2:-1] << 8 | tokens[3:]
        )
        is_repeat = np.zeros(four_grams.shape, bool)
        for lag in range(1, _REPEAT_WINDOW + 1):
            is_repeat[lag:] |= four_grams[lag:] == four_grams[:-lag]
        tokens[3:][is_repeat] = REPEAT_ID
        tokens[np.arange(len(tokens))[:, None] >= lengths] = PADDING_ID
        return tokens.astype(np.intp).T


class ByteNetwork:
    """A byte-level CNN classifier. Predicts a probability of 0.5 for every text until fitted."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        fan_in = settings.filter_bytes * settings.embedding_size
        hidden_shape = (settings.filters, settings.hidden_units)
        weights = {
            "embedding": rng.normal(0, 0.3, (_VOCAB_SIZE, settings.embedding_size)),
            "filters": rng.normal(0, fan_in**-0.5, (fan_in, settings.filters)),
            "hidden": rng.normal(0, settings.filters**-0.5, hidden_shape),
            "hidden_bias": np.zeros(settings.hidden_units),
            "output": np.zeros(settings.hidden_units),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the positive-class probability of each text, using all of its bytes."""
        chunk_size = self.settings.chunk_bytes
        stride = chunk_size - self.settings.overlap_bytes
        buffer = _TextBuffer(texts, chunk_size)
        last_offsets = np.maximum(buffer.lengths - chunk_size, 0)
        chunk_counts = -(-last_offsets // stride) + 1
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(chunk_counts)[text_idx]
        )
        offsets = np.minimum(chunk_idx * stride, last_offsets[text_idx])

        logits = np.empty(len(text_idx))
        for start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            chunks = buffer.chunks(
                text_idx[batch], offsets[batch], buffer.lengths[text_idx[batch]]
            )
            logits[batch] = self._dense_layers(self._responses(chunks).max(axis=0))[1]
        return _sigmoid(np.bincount(text_idx, logits, len(texts)) / chunk_counts)

    def fit(
        self, positive: Sequence[bytes], negative: Sequence[bytes], prior_odds: float
    ) -> None:
        """Train with Adam on class-balanced batches, then adjust the output bias for `prior_odds`.

        If either class is empty, training is skipped and only the prior is applied.
        """
        if positive and negative:
            self._train(positive, negative)
        self.weights["output_bias"] += np.log(prior_odds)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Return the mean log loss and gradients, given equally many consecutive chunks per text."""
        weights = self.weights
        kernel_size = self.settings.filter_bytes
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden, logits = self._dense_layers(pooled)
        text_logits = logits.reshape(len(labels), -1).mean(axis=1)
        loss = np.mean(np.logaddexp(0, text_logits) - labels * text_logits)

        d_logits = np.repeat(
            _sigmoid(text_logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        d_hidden = np.outer(d_logits, weights["output"]) * (1 - hidden**2)
        d_pooled = (d_hidden @ weights["hidden"].T)[:, :, None]
        # Max pooling propagates the gradient only to each filter's argmax position.
        positions = (activations == pooled).argmax(axis=0)[:, :, None] + np.arange(
            kernel_size
        )
        tokens = chunks[np.arange(len(chunks))[:, None, None], positions].ravel()
        windows = weights["embedding"].take(tokens, axis=0).reshape(*pooled.shape, -1)
        d_embeddings = (d_pooled * weights["filters"].T).reshape(len(tokens), -1)
        return loss, {
            "embedding": np.stack(
                [np.bincount(tokens, d, _VOCAB_SIZE) for d in d_embeddings.T], 1
            ),
            "filters": (windows * d_pooled).sum(axis=0).T,
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (positions, chunks, filters)."""
        tokens = sliding_window_view(chunks.T, self.settings.filter_bytes, axis=0)
        filters = self.weights["filters"]
        windows = (
            self.weights["embedding"].take(tokens, axis=0).reshape(-1, len(filters))
        )
        return (windows @ filters).reshape(len(tokens), len(chunks), -1)

    def _dense_layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def _train(self, positive: Sequence[bytes], negative: Sequence[bytes]) -> None:
        settings = self.settings
        chunk_size = self.settings.chunk_bytes
        rng = np.random.default_rng(settings.seed)
        buffer = _TextBuffer([*positive, *negative], chunk_size)
        labels = np.repeat(np.float32([1, 0]), _TEXTS_PER_CLASS)
        class_starts = np.where(labels, 0, len(positive))
        class_sizes = np.where(labels, len(positive), len(negative))
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)

        for step in range(1, settings.steps + 1):
            sample_idx = class_starts + rng.integers(class_sizes)
            is_truncated = rng.random(len(sample_idx)) < _TRUNCATED_FRACTION
            max_lengths = np.where(
                is_truncated, rng.integers(1, chunk_size, len(sample_idx)), chunk_size
            )
            text_idx = np.repeat(sample_idx, _CHUNKS_PER_TEXT)
            lengths = np.minimum(
                buffer.lengths[text_idx], np.repeat(max_lengths, _CHUNKS_PER_TEXT)
            )
            offsets = rng.integers(buffer.lengths[text_idx] - lengths + 1)
            _, gradients = self.gradients(
                buffer.chunks(text_idx, offsets, lengths), labels
            )

            lr = settings.learning_rate * min(1, 2 * (1 - step / (settings.steps + 1)))
            for name, gradient in gradients.items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                scale = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = exp_avg[name] / (1 - 0.9**step) / scale
                self.weights[name] -= lr * (
                    update + settings.weight_decay * self.weights[name]
                )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
