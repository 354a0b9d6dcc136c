"""Hilbert curve sort keys for shifted random projections of unit vectors."""

from __future__ import annotations

import numpy as np

AXES = 16
BITS = 8
# Grid half-width and maximum shift, in standard deviations of a projected unit vector.
# A small shift keeps the curve's top-level splits, which matter most, near the center of the data.
_GRID_EXTENT = 4.0
_SHIFT = 0.25


def compute_curve_keys(
    unit_vectors: np.ndarray, n_curves: int, seed: int
) -> np.ndarray:
    """Return each unit vector's Hilbert index on each curve, as bytes that sort in curve order."""
    n_dims = unit_vectors.shape[1]
    rng = np.random.default_rng([seed, n_dims])
    bases = rng.standard_normal((n_curves, max(n_dims, AXES), AXES))
    projection = np.concatenate(np.linalg.qr(bases)[0][:, :n_dims], axis=1)
    projection *= np.sqrt(n_dims) / np.linalg.norm(projection, axis=0)
    shifted = unit_vectors @ projection + rng.uniform(-_SHIFT, _SHIFT, n_curves * AXES)
    cells = np.clip(
        (shifted / _GRID_EXTENT + 1) * 2 ** (BITS - 1), 0, 2**BITS - 1
    ).astype(np.uint8)
    return hilbert_index(cells.reshape(-1, AXES), BITS).reshape(
        len(unit_vectors), n_curves, -1
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the big-endian index of each grid cell (row) on the Hilbert curve of order `bits`.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004): undo each level's
    reflections and axis swaps, then decode the interleaved bits as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
