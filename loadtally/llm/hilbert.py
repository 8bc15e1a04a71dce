"""Sort keys for unit vectors, computed from shifted Hilbert curves over random projections."""

import numpy as np

AXES, BITS = 15, 4

# With this slope the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702
# Measured in standard deviations of a projected coordinate.
_MAX_SHIFT = 0.25


def curve_keys(unit_vectors: np.ndarray, curve_id: int) -> np.ndarray:
    """Return the Hilbert index of each vector. ``curve_id`` seeds the random projection and shift."""
    dims = unit_vectors.shape[1]
    rng = np.random.default_rng([curve_id, dims])
    projection = np.linalg.qr(rng.standard_normal((dims, min(dims, AXES))))[
        0
    ] * np.sqrt(dims)
    shifted = unit_vectors @ projection + rng.uniform(
        -_MAX_SHIFT, _MAX_SHIFT, projection.shape[1]
    )
    # Coordinates are approximately normal, so this spreads them almost uniformly over the cells of each axis.
    cells = (1 + np.tanh(_LOGISTIC_SLOPE * shifted / 2)) * (1 << BITS - 1)
    return hilbert_index(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Orient the lower bits to this cell: invert them on the first axis, or swap them with this axis.
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
