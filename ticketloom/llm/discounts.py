"""Good-Turing discounts for Katz backoff (Katz, 1987)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Counts above this threshold are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Discounts are integer multiples of 1 / FIXED_POINT_SCALE, so sums for backoff weights are exact.
FIXED_POINT_SCALE = 2**16

# Applied even where Good-Turing gives no discount, so every context can back off.
MIN_DISCOUNT = FIXED_POINT_SCALE // 256

# One bin per count from 0 to MAX_DISCOUNTED_COUNT + 1, plus an overflow bin for higher counts.
HISTOGRAM_SIZE = MAX_DISCOUNTED_COUNT + 3


def count_histogram(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with each count."""
    return np.bincount(np.minimum(counts, HISTOGRAM_SIZE - 1), minlength=HISTOGRAM_SIZE)


def good_turing_discounts(counts_of_counts: Sequence[float]) -> list[int]:
    """Return the fixed-point Katz discount to subtract from each count, indexed by count.

    The last entry applies to all higher counts. `counts_of_counts[r]` is the number of n-grams seen
    r times. Falls back to MIN_DISCOUNT where the data is too sparse for a ratio between 0 and 1.
    """
    n = counts_of_counts
    discounts = [0] + [MIN_DISCOUNT] * (MAX_DISCOUNTED_COUNT + 1)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1]
    for r in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[r] and n[1] > cutoff_mass:
            discount = round(
                FIXED_POINT_SCALE
                * (r - (r + 1) * n[r + 1] / n[r])
                / (1 - cutoff_mass / n[1])
            )
            if MIN_DISCOUNT < discount < r * FIXED_POINT_SCALE:
                discounts[r] = discount
    return discounts
