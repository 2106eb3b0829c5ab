"""Multidimensional Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve"."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in [0, 2^bits). Requires dimensions * bits <= 63."""
    axes = coords.T.astype(np.int64, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            should_invert = axis & bit_mask != 0
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(should_invert, bit_mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit_mask in bit_masks:
        axes ^= np.where(last_axis & bit_mask, bit_mask - 1, 0)

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
