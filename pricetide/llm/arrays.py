"""NumPy helpers for hashing and index ranges."""

import numpy as np

_HASH_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_B = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with a bijective mixing function."""
    hashes = values.astype(np.uint64) + np.uint64(
        (seed + 1) * int(_HASH_MULTIPLIER_A) % 2**64
    )
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER_B
    hashes ^= hashes >> 32
    return hashes


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _HASH_MULTIPLIER_A
    hashes ^= hashes >> 29
    hashes += right
    return hashes


def window_hashes(symbols: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    return _reduce_windows(mix64(symbols, seed), width, _combine_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(values, width, np.minimum)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand ``[start, stop)`` ranges into one concatenated array of indices."""
    sizes = stops - starts
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``, which must span the whole array."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return sums


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    if not len(starts):
        return starts, stops
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.r_[True, has_gap]], max_stops[np.r_[has_gap, True]]
