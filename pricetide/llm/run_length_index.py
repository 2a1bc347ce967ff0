"""Run-length Burrows-Wheeler transform (BWT) index for one tile of text (Gagie, Navarro and Prezza, JACM 2020).

The suffix array is sampled only at the start and end of each BWT run. This is sufficient for matching
statistics: adjacent suffixes within a run are preceded by the same symbol, so when extended one position to
the left they stay adjacent and their longest common prefix (LCP) grows by one. Suffix pairings therefore
change only at sampled positions, and the index of a repetitive text is much smaller than the text itself.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricetide.llm.arrays import merge_ranges, flag_run_starts
from pricetide.llm.text import Sequences

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_STREAM_STEP = 2**16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique zero sentinel."""
    size = len(text)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A tile holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size)
    ranks = text.astype(np.int64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = keys & (2**position_bits - 1)
        is_run_start = flag_run_starts(keys >> position_bits)
        if is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start) - 1
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, doubling the comparison window at each step."""
    padded = np.concatenate([text, np.zeros(len(text) + 8, text.dtype)])
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    step = 8
    while len(active_pairs):
        windows = sliding_window_view(padded, step)
        mismatches = (
            windows[left[active_pairs] + offset]
            != windows[right[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active_pairs] = offset + first_mismatch
        active_pairs = active_pairs[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + step
        step = 2 * step
    return lengths


class RunLengthIndex(NamedTuple):
    """Run-length encoded BWT, storing each run's symbol, length, and first and last suffix.

    ``overlaps`` holds the LCP length of each run's first suffix and the previous run's last suffix.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    overlaps: np.ndarray

    def matching_statistics(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text positions and the length of the longest repeated substring starting at each."""
        size = int(self.lengths.sum())
        boundary_samples = []
        for samples, lengths in (self.first_suffixes, self.overlaps), (
            self.last_suffixes,
            np.r_[self.overlaps[1:], 0],
        ):
            packed_matches = np.sort(samples << 32 | samples + lengths)
            boundary_samples.append(
                (np.r_[packed_matches >> 32, size], packed_matches % 2**32)
            )
        for start in range(0, size, _STREAM_STEP):
            stop = min(start + _STREAM_STEP, size)
            ends = []
            for samples, match_ends in boundary_samples:
                first, last = np.searchsorted(samples, [start, stop - 1], "right")
                positions_per_sample = np.diff(
                    samples[first - 1 : last + 1].clip(start, stop)
                )
                ends.append(
                    np.repeat(match_ends[first - 1 : last], positions_per_sample)
                )
            positions = np.arange(start, stop)
            yield positions, np.maximum(*ends) - positions


def build_index(text: np.ndarray) -> RunLengthIndex:
    """Build the run-length index. ``text`` must end with a unique zero sentinel."""
    suffix_array = build_suffix_array(text)
    bwt = text[suffix_array - 1]
    starts = np.flatnonzero(flag_run_starts(bwt))
    stops = np.r_[starts[1:], len(text)]
    first_suffixes = suffix_array[starts]
    last_suffixes = suffix_array[stops - 1]
    lcp_lengths = np.r_[
        0, _common_prefix_lengths(text, last_suffixes[:-1], first_suffixes[1:])
    ]
    return RunLengthIndex(
        bwt[starts], stops - starts, first_suffixes, last_suffixes, lcp_lengths
    )


def find_long_matches(
    passages: Sequences, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the start positions of ``min_length``-byte substrings that occur more than once in ``passages``.

    Consecutive positions are merged into ranges and returned as arrays of row, start and stop.
    """
    delimited = np.insert(
        passages.symbols.astype(np.uint16) + _FIRST_BYTE,
        passages.bounds[1:],
        _SEPARATOR,
    )
    text = Sequences(
        np.append(delimited, np.uint16(_END)),
        passages.bounds + np.arange(len(passages.bounds)),
    )
    match_starts = []
    for positions, lengths in build_index(text.symbols).matching_statistics():
        positions = positions[lengths >= min_length]
        match_starts.append(
            positions[positions + min_length < text.bounds[text.rows_of(positions) + 1]]
        )
    positions = np.concatenate(match_starts)
    starts, stops = merge_ranges(positions, positions + 1)
    rows = text.rows_of(starts)
    return rows, starts - text.bounds[rows], stops - text.bounds[rows]
