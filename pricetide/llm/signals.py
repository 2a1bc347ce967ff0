"""Text quality signals: counts and ratios that are independent of language and topic."""

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import (
    merge_ranges,
    mix64,
    flag_run_starts,
    spread,
    sum_segments,
)
from pricetide.llm.text import Sequences, split_words, to_utf8_bytes

REPEAT_WINDOW = 8
_LONG_WORD_BYTES = 30
_SHORT_LINE_BYTES = 30

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_separators": b"|",
    "n_exclamations": b"!?",
    "n_digits": bytes(range(ord("0"), ord("9") + 1)),
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
}
# Treat all non-ASCII characters as letters.
_LETTERS = (
    _CHARACTER_CLASSES["n_capitals"]
    + _CHARACTER_CLASSES["n_capitals"].lower()
    + bytes(range(0x80, 0x100))
)

# Ratio name -> (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "separators_per_word": ("n_separators", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "clause_end_share": ("n_clause_ends", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "short_line_share": ("n_short_lines", "n_lines"),
}
FEATURES = ("n_words", "n_lines", *_RATIOS)


def _byte_mask(data: np.ndarray, charset: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in charset for byte in range(256))), bool
    )


def _count_per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _salt_hashes_by_row(sequences: Sequences) -> np.ndarray:
    """Salt each hash with its row index so that equal values only match within a row."""
    return sequences.symbols ^ np.repeat(
        mix64(np.arange(len(sequences.sizes))), sequences.sizes
    )


def _count_distinct_words(words: Sequences) -> np.ndarray:
    hashes = _salt_hashes_by_row(words)
    order = np.argsort(hashes)
    return np.diff(
        np.searchsorted(np.sort(order[flag_run_starts(hashes[order])]), words.bounds)
    )


def _count_repeated_words(words: Sequences) -> np.ndarray:
    """Count the words covered by windows that occur more than once in the same text."""
    windows = words.windows(REPEAT_WINDOW)
    hashes = _salt_hashes_by_row(windows)
    order = np.argsort(hashes)
    is_first = flag_run_starts(hashes[order])
    starts = spread(words.bounds[:-1], words.bounds[:-1] + windows.sizes)[
        np.sort(order[~(is_first & np.roll(is_first, -1))])
    ]
    return np.diff(
        np.searchsorted(
            spread(*merge_ranges(starts, starts + REPEAT_WINDOW)), words.bounds
        )
    )


def _line_counts(text: np.ndarray) -> tuple[int, int, int]:
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(len(line) < _SHORT_LINE_BYTES for line in lines),
    )


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute document-level counts and ratios for each text. All are 0 for a text with no words.

    Blank lines are ignored. A plain word starts with a letter and ends with a letter or one of ``.,;:``.
    ``n_echoes`` counts the words that are identical to the preceding word.
    """
    texts = to_utf8_bytes(column)
    words = split_words(texts)
    word_hashes = words.hashed()
    sizes = words.stops - words.starts
    last_bytes = texts.symbols[words.stops - 1]
    ends_clause = _byte_mask(last_bytes, b".,;:")
    is_plain = _byte_mask(texts.symbols[words.starts], _LETTERS) & (
        ends_clause | _byte_mask(last_bytes, _LETTERS)
    )
    word_flags = {
        "n_plain_words": is_plain,
        "n_clause_ends": ends_clause,
        "n_short_words": is_plain & (sizes <= 3),
        "n_long_words": sizes > _LONG_WORD_BYTES,
        "n_echoes": ~flag_run_starts(_salt_hashes_by_row(word_hashes)),
    }
    line_counts = np.array(
        [_line_counts(texts.row(row)) for row in range(len(column))], np.int64
    ).reshape(-1, 3)
    counts = {
        "n_words": word_hashes.sizes,
        "word_chars": sum_segments(sizes, words.bounds)
        - _count_per_row(texts.symbols >> 6 == 0b10, texts.bounds),
        "n_distinct_words": _count_distinct_words(word_hashes),
        "n_repeat_words": _count_repeated_words(word_hashes),
        **dict(zip(("n_lines", "n_dup_lines", "n_short_lines"), line_counts.T)),
        **{
            name: _count_per_row(flags, words.bounds)
            for name, flags in word_flags.items()
        },
        **{
            name: _count_per_row(_byte_mask(texts.symbols, charset), texts.bounds)
            for name, charset in _CHARACTER_CLASSES.items()
        },
    }
    return counts | {
        name: counts[numer] / np.maximum(counts[denom], 1)
        for name, (numer, denom) in _RATIOS.items()
    }
