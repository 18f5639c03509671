"""Hilbert curve indexing using Skilling's algorithm (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index, given one row of ``bits``-bit coordinates per dimension.

    Cells with consecutive indices are adjacent. Supports up to 63 bits across all dimensions.
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip_mask ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    axes ^= flip_mask

    keys = np.zeros_like(flip_mask)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
