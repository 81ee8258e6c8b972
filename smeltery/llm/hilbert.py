"""Hilbert curve indexing (Skilling, 2004)."""

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `points`, using `bits` bits per coordinate.

    Consecutive indices map to adjacent cells. The coordinates must fit into 63 bits in total.
    """
    axes = np.array(points.T, np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError("the keys would not fit into 63 bits")
    # From coarse to fine, reflect or swap the lower bits to match their subcube's orientation.
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflect_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
