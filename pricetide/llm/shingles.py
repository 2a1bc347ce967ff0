"""Word shingling and MinHash signatures."""

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import sizes_to_offsets, mix64, flag_run_starts
from pricetide.llm.text import Sequences, split_words, to_utf8_bytes


def shingle_sets(column: pa.Array, width: int) -> Sequences:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has no shingles.
    """
    data, bounds = to_utf8_bytes(column)
    words = split_words(
        Sequences(np.frombuffer(data.tobytes().lower(), np.uint8), bounds)
    ).hashed()
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.symbols, np.repeat(words.bounds[1:], pad_sizes), 0)
    shingles = Sequences(padded, sizes_to_offsets(words.sizes + pad_sizes)).windows(
        width
    )
    for row in range(len(column)):
        shingles.row(row).sort()
    is_first = flag_run_starts(shingles.symbols)
    is_first[shingles.bounds[:-1][shingles.sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return Sequences(
        shingles.symbols[distinct_indices],
        np.searchsorted(distinct_indices, shingles.bounds),
    )


def minhash_signatures(sets: Sequences, n_permutations: int) -> np.ndarray:
    """Return a MinHash signature of ``n_permutations`` 16-bit values for each set.

    The probability that two signatures match at a given position is at least the sets' Jaccard similarity.
    """
    hashes = (mix64(sets.symbols) >> 32).astype(np.uint32)
    is_nonempty = sets.sizes > 0
    starts = sets.bounds[:-1][is_nonempty]
    min_hashes = np.zeros((len(is_nonempty), n_permutations), np.uint32)
    for i, multiplier in enumerate(
        mix64(np.arange(n_permutations)).astype(np.uint32) | 1
    ):
        min_hashes[is_nonempty, i] = np.minimum.reduceat(hashes * multiplier, starts)
    return mix64(min_hashes).astype(np.uint16)
