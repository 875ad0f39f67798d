"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates on a grid of 2**bits cells per axis.

    Cells with consecutive indices are adjacent, so a contiguous index range covers a compact region.
    """
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)

    # Interleave the bits of the axes and decode the resulting Gray code to get the index.
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
