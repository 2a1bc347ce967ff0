"""Flat array representations of text blocks, for vectorised NumPy processing of many documents at once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetide.llm.arrays import (
    sizes_to_offsets,
    mix64,
    flag_run_starts,
    spread,
    window_hashes,
)

BLOCK_SIZE = 2**19
_ROW_OVERHEAD = 64
_LONG_WORD_BYTES = 48


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``BLOCK_SIZE`` bytes or elements of ``column``.

    Rows are never split, so a block's last row may take it over that size.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = sizes_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD
        )
        starts = np.flatnonzero(flag_run_starts(offsets[:-1] // BLOCK_SIZE)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


class Sequences(NamedTuple):
    """A ragged array of symbols: row ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.symbols[self.bounds[index] : self.bounds[index + 1]]

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def windows(self, width: int) -> "Sequences":
        """Hash every sliding window of ``width`` symbols within each row."""
        counts = np.maximum(self.sizes - width + 1, 0)
        window_starts = spread(self.bounds[:-1], self.bounds[:-1] + counts)
        return Sequences(
            window_hashes(self.symbols, width)[window_starts], sizes_to_offsets(counts)
        )


def to_utf8_bytes(column: pa.Array) -> Sequences:
    """Return the bytes of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return Sequences(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def strings(column: pa.Array) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def as_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a byte array as an Arrow binary column split at ``bounds``, without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Words(NamedTuple):
    """Start and stop byte offsets of the words in ``texts``. The words of row ``i`` begin at index ``bounds[i]``."""

    texts: Sequences
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashed(self, seed: int = 0) -> Sequences:
        """Return each text as a sequence of 64-bit word hashes, computed eight bytes at a time."""
        data = np.concatenate([self.texts.symbols, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        sizes = self.stops - self.starts

        def read_lane(word_indices, offset: int) -> np.ndarray:
            unused_bits = 8 * np.maximum(offset + 8 - sizes[word_indices], 0)
            return lanes[self.starts[word_indices] + offset] << unused_bits.astype(
                np.uint64
            )

        hashes = mix64(sizes, seed) ^ read_lane(slice(None), 0)
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending_indices] = mix64(hashes[pending_indices], seed) ^ read_lane(
                pending_indices, offset
            )
            pending_indices = pending_indices[sizes[pending_indices] > offset + 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.stops[index]], seed
            )
        return Sequences(hashes, self.bounds)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces, returning a binary column."""
        offsets = np.append(
            np.column_stack([self.starts, self.stops]), len(self.texts.symbols)
        )
        keep_indices = np.flatnonzero(keep_mask)
        words = as_binary(self.texts.symbols, offsets).take(2 * keep_indices)
        word_lists = pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, self.bounds), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def split_words(texts: Sequences) -> Words:
    """Split texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""
    is_word_byte = (texts.symbols != 32) & (texts.symbols - np.uint8(9) > 4)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        texts,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )
