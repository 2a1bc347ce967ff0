"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose counters saturate at two."""

from typing import NamedTuple

import numpy as np

REPEAT_THRESHOLD = 2
ENTRY_DTYPE = np.dtype("u4")


class CountMin(NamedTuple):
    """Sketch dimensions: ``depth`` rows of ``width`` counters. Sketches with the same dimensions can be merged."""

    depth: int = 3
    width: int = 2**21

    def empty(self) -> np.ndarray:
        return np.zeros(self.depth * self.width, np.uint8)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        columns = ((hashes >> 40) + rows * (hashes >> 16 | 1)) % np.uint64(self.width)
        return (rows * np.uint64(self.width) + columns).astype(ENTRY_DTYPE)

    def sketch(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a sparse sketch with one entry per row and hash, packing its cell index and increment (1 or 2)."""
        return self._cells(hashes) << 1 | (counts >= REPEAT_THRESHOLD)

    def merge(self, counters: np.ndarray, entries: np.ndarray) -> None:
        """Add sparse sketch entries to dense counters in place."""
        cells, counts = np.unique(
            np.repeat(entries >> 1, (entries & 1) + 1), return_counts=True
        )
        counters[cells] = np.minimum(counters[cells] + counts, REPEAT_THRESHOLD)

    def estimate(self, counters: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Estimate each hash's count, capped at two. May overestimate the capped count but never underestimates it."""
        return counters[self._cells(hashes)].min(axis=0)
