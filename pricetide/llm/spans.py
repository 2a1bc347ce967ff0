"""Document span utilities, anchor selection by winnowing, and exact detection of duplicate windows."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from pricetide.llm.arrays import (
    merge_ranges,
    mix64,
    flag_run_starts,
    window_hashes,
    window_minima,
)
from pricetide.llm.corpus import KEY_COLUMNS
from pricetide.llm.packing import (
    PACKED,
    to_record_batch,
    for_each_shard,
    coalesce_arrays,
    pack,
    build_records,
    shard_count,
    unpack,
)
from pricetide.llm.text import Sequences, blocks

SPAN_DTYPE = np.dtype([("id", "i8"), ("digest", "i8"), ("start", "i4"), ("stop", "i4")])
SPAN_SCHEMA = "id long, digest long, start int, stop int"
SPAN_LIST_TYPE = "array<struct<start: int, stop: int>>"

_WINDOW_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("start", "i4"), ("id", "i8"), ("digest", "i8")]
)
_KNOWN_DUPLICATE = -1
_OPEN_WINDOWS, _FOUND_SPANS = range(2)
_SLICE_SIZE = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)


def take_keys(block: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, np.ndarray]:
    """Return the block's key column values at ``row_indices``."""
    return {name: block[name].to_numpy()[row_indices] for name in KEY_COLUMNS}


def sort_for_determinism(df: DataFrame) -> DataFrame:
    """Sort each partition by key, for tasks whose output depends on how rows are batched.

    A task that is recomputed after executor loss then sends the same records to each shard.
    """
    return df.sortWithinPartitions(KEY_COLUMNS)


def with_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each document's sorted, distinct spans, or null if it has none."""
    span = struct(*(name for name in spans_df.columns if name not in KEY_COLUMNS))
    return df.join(
        spans_df.groupBy(KEY_COLUMNS).agg(sort_array(collect_set(span)).alias("spans")),
        KEY_COLUMNS,
        "left",
    )


def flatten_spans(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten a block's ``spans`` column into an array of row indices and one array per span field."""
    row_indices = np.repeat(
        np.arange(len(block)),
        pc.list_value_length(block["spans"]).fill_null(0).to_numpy(),
    )
    return row_indices, *(
        field.to_numpy().astype(np.int64)
        for field in block["spans"].flatten().flatten()
    )


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. The input must be sorted."""
    starts, stops = merge_ranges(
        (row_indices << 32) + starts, (row_indices << 32) + stops
    )
    return starts >> 32, starts % 2**32, stops % 2**32


def covered_spans(block: pa.RecordBatch, width: int) -> list[list[tuple[int, int]]]:
    """Return, for each row, the maximal ranges covered by the windows that start within its spans."""
    row_indices, starts, stops = flatten_spans(block)
    covered = [[] for _ in range(len(block))]
    for row, start, stop in zip(
        *(
            values.tolist()
            for values in merge_spans(row_indices, starts, stops + width - 1)
        )
    ):
        covered[row].append((start, stop))
    return covered


def gaps(spans: list[tuple[int, int]]) -> Iterator[slice]:
    """Return the slices before, between and after the given sorted spans."""
    return map(
        slice, [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), None]
    )


def merge_span_records(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per document. Records must include the ``SPAN_DTYPE`` fields."""
    spans = spans.take(np.lexsort((spans["start"], spans["digest"], spans["id"])))
    is_first = flag_run_starts(spans["id"], spans["digest"])
    doc_indices, starts, stops = merge_spans(
        np.cumsum(is_first) - 1, spans["start"], spans["stop"]
    )
    return build_records(
        SPAN_DTYPE,
        start=starts,
        stop=stops,
        **{name: spans[name][is_first][doc_indices] for name in KEY_COLUMNS},
    )


class Anchors(NamedTuple):
    """Run-length encoded anchors: ``copies`` consecutive occurrences for the windows starting in ``[start, stop)``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    copies: np.ndarray
    hash: np.ndarray


def find_anchors(sequences: Sequences, width: int, anchor_width: int) -> Anchors:
    """Select each window's minimum-hash n-gram as its anchor (winnowing; Schleimer et al., SIGMOD 2003).

    Identical windows have the same anchor at the same offset, so an anchor occurs at least as often as any
    of its windows. Adjacent windows usually share an anchor, so there are far fewer anchors than windows.
    """
    symbols, bounds = sequences
    n_windows = len(symbols) - width + 1
    if n_windows <= 0:
        return Anchors(*np.zeros((4, 0), np.int64), np.zeros(0, np.uint64))
    chunks = []
    for offset in range(0, n_windows, _SLICE_SIZE):
        hashes = window_hashes(
            symbols[offset : offset + _SLICE_SIZE + width - 1], anchor_width
        )
        minima = window_minima(
            hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64),
            width - anchor_width + 1,
        )
        starts = np.flatnonzero(flag_run_starts(minima))
        positions = (minima[starts] & _LOW_32_MASK).astype(np.int64)
        chunks.append((starts + offset, positions + offset, mix64(hashes[positions])))
    starts, positions, hashes = map(np.concatenate, zip(*chunks))
    is_new_anchor = flag_run_starts(positions)
    starts, row_indices, hashes = (
        starts[is_new_anchor],
        sequences.rows_of(positions[is_new_anchor]),
        hashes[is_new_anchor],
    )
    stops = (
        np.minimum(np.r_[starts[1:], n_windows], bounds[row_indices + 1] - width + 1)
        - bounds[row_indices]
    )
    starts = np.maximum(starts - bounds[row_indices], 0)
    row_indices, starts, stops, hashes = (
        values[starts < stops] for values in (row_indices, starts, stops, hashes)
    )
    # Text with a short period repeats the same anchor every period, so collapse runs of equal anchors.
    is_first = flag_run_starts(row_indices, hashes)
    run_starts = np.flatnonzero(is_first)
    run_ends = np.flatnonzero(np.roll(is_first, -1))
    return Anchors(
        row_indices[run_starts],
        starts[run_starts],
        stops[run_ends],
        run_ends - run_starts + 1,
        hashes[run_starts],
    )


def fingerprint_windows(
    block: pa.RecordBatch,
    hash_fn: Callable[[int], Sequences],
    positions: np.ndarray,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield 128-bit fingerprint records for the windows at ``positions``. ``hash_fn`` maps a seed to hashed sequences."""
    high_hashes, low_hashes = hash_fn(0), hash_fn(1)
    for offset in range(0, len(positions), _SLICE_SIZE):
        starts = positions[offset : offset + _SLICE_SIZE]
        row_indices = high_hashes.rows_of(starts)
        symbol_slice = slice(starts[0], starts[-1] + width)
        yield build_records(
            _WINDOW_DTYPE,
            high=window_hashes(high_hashes.symbols[symbol_slice], width, 0)[
                starts - starts[0]
            ],
            low=window_hashes(low_hashes.symbols[symbol_slice], width, 1)[
                starts - starts[0]
            ],
            start=starts - high_hashes.bounds[row_indices],
            **take_keys(block, row_indices),
        )


def _group_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate windows by fingerprint, returning the distinct records and the spans where duplicates start.

    The record kept for a repeated fingerprint is marked ``_KNOWN_DUPLICATE`` so it is not reported again.
    """
    windows = windows.take(np.lexsort((windows["low"], windows["high"])))
    is_first = flag_run_starts(windows["high"], windows["low"])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    new_dups = windows[is_duplicate & (windows["start"] != _KNOWN_DUPLICATE)]
    for name in ("start", *KEY_COLUMNS):
        windows[name][is_duplicate] = _KNOWN_DUPLICATE
    spans = build_records(
        SPAN_DTYPE,
        id=new_dups["id"],
        digest=new_dups["digest"],
        start=new_dups["start"],
        stop=new_dups["start"] + 1,
    )
    return windows[is_first], merge_span_records(spans)


def find_repeated_windows(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    n_windows: int,
) -> DataFrame:
    """Group the ``fingerprint_windows`` records of all blocks and return the spans where repeated windows start.

    Duplicates within a task are combined map-side into one record, so a frequent window cannot skew a shard.
    """
    n_shards = shard_count(df.sparkSession, n_windows)

    def shard_by_document(spans: np.ndarray) -> pa.RecordBatch:
        return pack(
            spans, mix64(spans["id"] ^ spans["digest"]) % n_shards, _FOUND_SPANS
        )

    def combine_and_shard(batches):
        for chunk in coalesce_arrays(
            records for block in blocks(batches) for records in fingerprint_fn(block)
        ):
            distinct, spans = _group_windows(chunk)
            distinct = distinct.take(
                np.argsort(distinct["id"])
            )  # Keys compress better when sorted by document.
            yield pack(distinct, distinct["low"] % n_shards, _OPEN_WINDOWS)
            yield shard_by_document(spans)

    def find_shard_duplicates(batches):
        windows = [np.zeros(0, _WINDOW_DTYPE)]
        for batch in batches:
            windows.append(unpack(batch, _WINDOW_DTYPE, _OPEN_WINDOWS))
            yield shard_by_document(unpack(batch, SPAN_DTYPE, _FOUND_SPANS))
        yield shard_by_document(_group_windows(np.concatenate(windows))[1])

    def merge_shard_spans(batches):
        spans = [unpack(batch, SPAN_DTYPE, _FOUND_SPANS) for batch in batches]
        if spans:
            yield to_record_batch(merge_span_records(np.concatenate(spans)))

    duplicates_df = for_each_shard(
        sort_for_determinism(df).mapInArrow(combine_and_shard, PACKED),
        find_shard_duplicates,
        PACKED,
    )
    return for_each_shard(duplicates_df, merge_shard_spans, SPAN_SCHEMA)
