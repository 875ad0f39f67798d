"""The E-step of latent Dirichlet allocation (LDA), vectorized over a batch of documents.

Implements the variational update of Blei, Ng and Jordan (2003).
"""

from __future__ import annotations

import numpy as np

from ticketloom.functions.vectors import SparseRows

# A document has converged once the mean absolute change in its topic counts is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1_000

# With very many topics, all weights of an unseen term would otherwise underflow to zero.
_MIN_TERM_WEIGHT = 1e-100


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to about six digits with four recurrence steps and an asymptotic series."""
    shifted = x + 4
    inverse = 1 / shifted
    series = np.log(shifted) - inverse * (
        1 / 2 + inverse * (1 / 12 - inverse * inverse / 120)
    )
    return series - 1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3)


def compute_term_weights(term_counts: np.ndarray) -> np.ndarray:
    """Compute each term's weight per topic from smoothed counts of shape (terms, topics)."""
    return (
        np.exp(digamma(term_counts) - digamma(term_counts.sum(axis=0)))
        + _MIN_TERM_WEIGHT
    )


def infer_topic_mixtures(
    docs: SparseRows, odds: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's topic mixture and each sparse entry's expected count per topic.

    `docs` holds bag-of-words vectors, none of which may be empty. Each document is updated until it
    converges, independently of the rest of the batch.
    """
    entry_weights = odds[docs.columns]
    expected_counts = entry_weights * (docs.values / entry_weights.sum(axis=1))[:, None]
    lengths = np.bincount(docs.rows)
    topic_counts = prior + np.add.reduceat(
        expected_counts, np.cumsum(lengths) - lengths
    )

    rows = np.arange(docs.height)
    entries = np.arange(len(docs.rows))
    counts = topic_counts
    for iteration in range(1, _MAX_ITERATIONS + 1):
        entry_counts = np.repeat(np.exp(digamma(counts)), lengths, axis=0)
        entry_counts *= entry_weights
        entry_counts *= (docs.values[entries] / entry_counts.sum(axis=1))[:, None]
        counts, prev_counts = (
            prior + np.add.reduceat(entry_counts, np.cumsum(lengths) - lengths),
            counts,
        )
        is_active = (
            np.abs(counts - prev_counts).mean(axis=1) > _CONVERGENCE_TOLERANCE
        ) & (iteration < _MAX_ITERATIONS)
        if is_active.all():
            continue
        is_active_entry = np.repeat(is_active, lengths)
        topic_counts[rows[~is_active]] = counts[~is_active]
        expected_counts[entries[~is_active_entry]] = entry_counts[~is_active_entry]
        if not is_active.any():
            break
        rows = rows[is_active]
        counts = counts[is_active]
        lengths = lengths[is_active]
        entries = entries[is_active_entry]
        entry_weights = entry_weights[is_active_entry]
    return topic_counts / topic_counts.sum(axis=1, keepdims=True), expected_counts
