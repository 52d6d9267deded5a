"""A small convolutional text classifier in numpy (Kim, 2014).

Each word is hashed to two rows of an embedding table, so two words rarely collide on both. Filters
of several widths are convolved with the embedded text, followed by global max pooling and a
logistic output layer. A single offensive phrase therefore affects the score at any text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from uptake.llm.arrays import SPLIT_AT_PUNCTUATION, split_words

TABLE_ROWS = 2**20
ROWS_PER_WORD = 2
DIMENSIONS = 4
FILTER_WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 6
WIDEST = max(FILTER_WIDTHS)
WORD_SIZE = ROWS_PER_WORD * DIMENSIONS
WORDS_PER_BATCH = 2**13

STEPS, TEXTS_PER_STEP = 500, 32
LEARNING_RATE, EMBEDDING_RATE = 0.02, 0.1
# Smooth each word's initial log-count ratio as if it had also occurred in this many average texts.
PRIOR_TEXTS = 8


def to_embedding_indices(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the embedding indices of the words in each text. Index 0 is reserved for padding."""
    words = split_words(texts, SPLIT_AT_PUNCTUATION)
    hash_halves = words.hashes().view(np.uint32).reshape(-1, ROWS_PER_WORD)
    return np.split(
        hash_halves % np.uint32(TABLE_ROWS - 1) + np.uint32(1), words.offsets[1:-1]
    )


@dataclass
class TextCNN:
    """Fixed-size model parameters. Narrow filters are right-padded with zeros to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability of each text, given as embedding indices."""
        inputs = np.stack(
            [self.strongest_windows(word_indices)[1] for word_indices in texts]
        )
        return self.forward(inputs)[1]

    def strongest_windows(
        self, word_indices: np.ndarray, correction: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool, returning the indices and embeddings of each filter's best window."""
        padded = np.zeros(
            (len(word_indices) + 2 * (WIDEST - 1), ROWS_PER_WORD), np.intp
        )
        padded[WIDEST - 1 : len(word_indices) + WIDEST - 1] = word_indices

        def embed(indices: np.ndarray) -> np.ndarray:
            embedded = self.embeddings.take(indices, axis=0)
            if correction is not None:
                embedded[..., 0] -= correction[indices]
            return embedded.reshape(len(indices), -1)

        filter_idx = np.arange(len(self.filters))
        max_responses = np.full(len(filter_idx), -np.inf)
        positions = np.zeros_like(filter_idx)
        for start in range(0, len(padded) - WIDEST + 1, WORDS_PER_BATCH):
            words = embed(padded[start : start + WORDS_PER_BATCH + WIDEST - 1])
            shape = len(words) - WIDEST + 1, WIDEST * WORD_SIZE
            windows = np.ndarray(
                shape, words.dtype, words, strides=words.strides
            ).copy()
            responses = self.filters @ windows.T
            peak = responses.argmax(axis=1)
            positions = np.where(
                responses[filter_idx, peak] > max_responses, start + peak, positions
            )
            max_responses = np.maximum(max_responses, responses[filter_idx, peak])
        best_windows = padded[positions[:, None] + np.arange(WIDEST)]
        return best_windows, embed(best_windows)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the pooled activations and probabilities from each text's max-response windows."""
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.biases, 0)
        logits = (pooled * self.weights).sum(axis=1, dtype=np.float64) + self.intercept
        return pooled, 0.5 + 0.5 * np.tanh(logits / 2)


def fit(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCNN:
    """Train on embedding indices with 0/1 labels. If a class is missing, all texts score the same.

    Max pooling propagates gradients to only a few words, so the first embedding dimension is
    initialized to each word's log-count ratio (Li et al., 2017). During training, a text's own
    contribution to those counts is subtracted (leave-one-out), so that it resembles unseen text.
    """
    rng = np.random.default_rng(seed)
    counts = np.zeros((2, TABLE_ROWS), np.float32)
    for word_indices, label in zip(texts, labels):
        counts[label, word_indices.ravel()] += 1
    positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)

    def compute_log_ratio(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        log_positive = np.log1p(
            positive.clip(min=0) / np.float32(PRIOR_TEXTS * positive_rate)
        )
        return log_positive - np.log1p(
            negative.clip(min=0) / np.float32(PRIOR_TEXTS * (1 - positive_rate))
        )

    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    filter_mask = np.arange(WIDEST * WORD_SIZE) < widths * WORD_SIZE
    filters = rng.normal(0, 0.1, filter_mask.shape)
    filters[:, ::DIMENSIONS] += 0.5 / np.sqrt(widths)
    model = TextCNN(
        embeddings=np.zeros((TABLE_ROWS, DIMENSIONS), np.float32),
        filters=(filters * filter_mask).astype(np.float32),
        biases=rng.uniform(-1, 0, len(widths)).astype(np.float32),
        weights=np.zeros(len(widths), np.float32),
        intercept=np.array([np.log(positive_rate / (1 - positive_rate))], np.float32),
    )
    if 0 < labels.sum() < len(labels):
        model.embeddings[:, 0] = ratios = compute_log_ratio(*counts)
        corrections = ratios - compute_log_ratio(
            counts[0] - 1, counts[1]
        ), ratios - compute_log_ratio(counts[0], counts[1] - 1)
        _run_gradient_descent(model, texts, labels, corrections, filter_mask, rng)
    return model


def _run_gradient_descent(
    model: TextCNN,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    corrections: Sequence[np.ndarray],
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize the log loss, using Adam for the dense parameters and SGD for the embeddings."""
    dense_params = model.filters, model.biases, model.weights, model.intercept
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(texts), size=TEXTS_PER_STEP)
        windows = (
            model.strongest_windows(texts[i], corrections[labels[i]]) for i in batch
        )
        word_indices, inputs = map(np.stack, zip(*windows))
        pooled, probabilities = model.forward(inputs)
        errors = (probabilities - labels[batch]) / TEXTS_PER_STEP
        conv_grad = (errors[:, None] * model.weights * (pooled > 0))[:, :, None]
        gradients = (
            (conv_grad * inputs).sum(0) * filter_mask,
            conv_grad.sum((0, 2)),
            errors @ pooled,
            errors.sum(),
        )
        decay = 1 - (step - 1) / STEPS
        embedding_updates = (
            EMBEDDING_RATE * decay * conv_grad * model.filters
        ).reshape(-1, DIMENSIONS)
        np.subtract.at(
            model.embeddings, word_indices.ravel(), embedding_updates.astype(np.float32)
        )
        model.embeddings[0] = 0
        for param, gradient, m, v in zip(
            dense_params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= LEARNING_RATE * decay * m / (1 - 0.9**step) / scale
