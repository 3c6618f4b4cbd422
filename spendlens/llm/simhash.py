"""SimHash: one fixed-width fingerprint per text, near for texts that share most of their terms."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def set_votes(hashes: np.ndarray, rows: np.ndarray, n_rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """For each row, the summed weight of the hashes that have each of the 64 bits set.

    Hashes are counted by the value of each of their eight bytes; the counts of
    a byte's 256 values then give those of its eight bits.
    """
    votes = np.empty((n_rows, 64))
    slots = rows.astype(np.int64) * 256
    for k in range(8):
        value = ((hashes >> np.uint64(8 * k)) & np.uint64(255)).astype(np.int64)
        counts = np.bincount(slots + value, weights, n_rows * 256).reshape(n_rows, 256)
        votes[:, 8 * k : 8 * k + 8] = counts @ _BITS
    return votes


def majority(votes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fingerprints whose bits are set where over half of the total weight voted for them."""
    return np.packbits(votes * 2 > totals[:, None], axis=1, bitorder="little").view(np.uint64)
