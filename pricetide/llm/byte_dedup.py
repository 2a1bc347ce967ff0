"""Remove long duplicate byte sequences using run-length indexes over tiles of related passages.

1. Every window has an anchor, and identical windows share the same anchor. A window with a unique
   anchor cannot be a duplicate. Every other window is assigned a bucket (the ``home`` column): the
   document segment where its anchor first occurs.
2. Consecutive windows in the same bucket form a passage. All copies of a window therefore fall in one
   bucket, whose passages are highly repetitive and well suited to a run-length index.
3. Each bucket's passages are indexed, and their matching statistics identify the long matches.
4. A bucket too large for one index is split into tiles, and cross-tile matches are found by
   grouping window fingerprints, so a passage may occur in any fraction of the documents.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pricetide.llm import spans
from pricetide.llm.arrays import flag_run_starts, spread
from pricetide.llm.corpus import (
    KEY_COLUMNS,
    to_keyed_rows,
    restore_columns,
    with_computed_columns,
)
from pricetide.llm.packing import to_record_batch, build_records, task_count
from pricetide.llm.run_length_index import find_long_matches
from pricetide.llm.steps import SaveFn, save_result, total, working_tables
from pricetide.llm.text import blocks, to_utf8_bytes

_ANCHOR_DTYPE = np.dtype([*spans.SPAN_DTYPE.descr, ("anchor", "i8"), ("copies", "i4")])
_BUCKET_BYTES = 4096
_PASSAGE_WINDOWS = 8192
_MIN_INDEX_BYTES = 2**16


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, tile_bytes: int = _MIN_INDEX_BYTES
) -> DataFrame:
    """Remove all occurrences, including the first, of duplicate sequences of at least ``min_length`` UTF-8 bytes.

    Adds ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``removed`` (the maximal removed byte ranges). ``text``
    is decoded from the kept bytes, dropping partial characters. Matches never cross document boundaries and may
    overlap themselves. Null text becomes empty, and duplicate rows match each other. ``tile_bytes`` (at most
    1 MiB) is the size above which a bucket is split into tiles; it does not affect the result.
    """
    keyed_docs = to_keyed_rows(docs)
    with working_tables(docs.sparkSession) as save:
        bucketed_spans = save(
            _assign_anchor_buckets(keyed_docs.drop("rest"), min_length, save)
        )
        passages = save(
            _extract_passages(keyed_docs.drop("rest"), bucketed_spans, min_length)
        )
        tiles = save(_assign_tiles(passages, tile_bytes, save))
        matches = save(
            _match_within_tiles(tiles, min_length).unionByName(
                _match_across_tiles(tiles, min_length)
            )
        )
        matched_passages = passages.drop("text").join(matches, KEY_COLUMNS)
        duplicate_spans = save_result(
            matched_passages.selectExpr(
                "document.*", "offset + start AS start", "offset + stop AS stop"
            )
        )

    def remove_spans(block: pa.RecordBatch) -> dict:
        texts = to_utf8_bytes(block["text"])
        removed_spans = spans.covered_spans(block, min_length)
        kept_bytes = [
            b"".join(texts.row(row)[gap] for gap in spans.gaps(row_spans))
            for row, row_spans in enumerate(removed_spans)
        ]
        return {
            "text": [row_bytes.decode(errors="ignore") for row_bytes in kept_bytes],
            "kept_bytes": kept_bytes,
            "n_bytes": texts.sizes,
            "n_removed": texts.sizes - list(map(len, kept_bytes)),
            "removed": removed_spans,
        }

    schema = f"text string, kept_bytes binary, n_bytes long, n_removed long, removed {spans.SPAN_LIST_TYPE}"
    result = with_computed_columns(
        spans.with_spans(keyed_docs, duplicate_spans), remove_spans, schema, ["rest"]
    )
    return restore_columns(
        result, docs, "kept_bytes", "n_bytes", "n_removed", "removed"
    )


def _assign_anchor_buckets(
    keyed_docs: DataFrame, width: int, save: SaveFn
) -> DataFrame:
    """Return the spans of windows whose anchor occurs more than once, each with its bucket in ``home``."""

    def extract_anchors(batches):
        for block in blocks(batches):
            block_anchors = spans.find_anchors(
                to_utf8_bytes(block["text"]), width, (width + 1) // 2
            )
            fields = {
                "start": block_anchors.start,
                "stop": block_anchors.stop,
                "anchor": block_anchors.hash,
                "copies": block_anchors.copies,
            }
            yield to_record_batch(
                build_records(
                    _ANCHOR_DTYPE, **fields, **spans.take_keys(block, block_anchors.row)
                )
            )

    anchors = save(
        keyed_docs.mapInArrow(
            extract_anchors, f"{spans.SPAN_SCHEMA}, anchor long, copies int"
        )
    )
    # Order documents by hash; segments of the same document get consecutive bucket ids.
    bucket_id = shiftright(xxhash64(*KEY_COLUMNS), 1) + floor(
        col("start") / _BUCKET_BYTES
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min(bucket_id).alias("home")
    )
    return anchors.join(save(anchor_counts.filter("n > 1").drop("n")), "anchor").drop(
        "anchor", "copies"
    )


def _extract_passages(
    keyed_docs: DataFrame, bucketed_spans: DataFrame, width: int
) -> DataFrame:
    """Extract passages, keyed by content hash. Each bucketed window belongs to exactly one passage."""

    def slice_passages(batches):
        for block in blocks(batches):
            texts = to_utf8_bytes(block["text"])
            row_indices, starts, stops, bucket_ids = spans.flatten_spans(block)
            is_run_start = flag_run_starts(row_indices, bucket_ids) | (
                starts != np.roll(stops, 1)
            )
            chunks = [
                (
                    span,
                    start,
                    texts.row(row_indices[span])[
                        start : min(start + _PASSAGE_WINDOWS, stop) + width - 1
                    ],
                )
                for span, stop in zip(
                    np.flatnonzero(is_run_start), stops[np.roll(is_run_start, -1)]
                )
                for start in range(starts[span], stop, _PASSAGE_WINDOWS)
            ]
            span_indices, offsets, passages = map(list, zip(*chunks))
            yield pa.record_batch(
                {
                    **spans.take_keys(block, row_indices[span_indices]),
                    "offset": pa.array(offsets, pa.int32()),
                    "home": bucket_ids[span_indices],
                    "text": [passage.tobytes() for passage in passages],
                }
            )

    docs_with_spans = spans.with_spans(keyed_docs, bucketed_spans).filter(
        col("spans").isNotNull()
    )
    return docs_with_spans.mapInArrow(
        slice_passages, "id long, digest long, offset int, home long, text binary"
    ).select(
        struct(*KEY_COLUMNS).alias("document"),
        "offset",
        "home",
        "text",
        xxhash64("text").alias("id"),
        xxhash64("home", "text").alias("digest"),
    )


def _assign_tiles(passages: DataFrame, tile_bytes: int, save: SaveFn) -> DataFrame:
    """Deduplicate passages and assign each a ``tile``. ``copies`` is capped at two, enough to detect a match."""
    distinct = save(
        passages.groupBy(*KEY_COLUMNS, "home", "text").agg(
            least(count("*"), lit(2)).alias("copies")
        )
    )
    n_tiles = ceil(F.sum((length("text") + 1) * col("copies")) / tile_bytes)
    oversized_buckets = save(
        distinct.groupBy("home").agg(n_tiles.alias("n_tiles")).filter("n_tiles > 1")
    )
    tile_id = xxhash64("home", pmod("id", "n_tiles"))
    return distinct.join(oversized_buckets, "home", "left").select(
        *KEY_COLUMNS, "text", "copies", "n_tiles", tile_id.alias("tile")
    )


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile, coalescing small tiles and repeating each passage ``copies`` times."""
    rows = (row for block in blocks(batches) for row in block.to_pylist())
    buffer, buffered_bytes = [], 0
    for _, tile_rows in groupby(rows, lambda row: row["tile"]):
        for row in tile_rows:
            buffer += [row] * row["copies"]
            buffered_bytes += len(row["text"]) * row["copies"]
        if buffered_bytes >= _MIN_INDEX_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _match_within_tiles(tiles: DataFrame, width: int) -> DataFrame:
    def find_matches(batches):
        for tile in _batch_by_tile(batches):
            row_indices, starts, stops = find_long_matches(
                to_utf8_bytes(tile["text"]), width
            )
            matches = build_records(
                spans.SPAN_DTYPE,
                start=starts,
                stop=stops,
                **spans.take_keys(tile, row_indices),
            )
            yield to_record_batch(spans.merge_span_records(matches))

    # Indexing is expensive per byte, so set the partition count explicitly to stop AQE coalescing by size.
    repartitioned = tiles.drop("n_tiles").repartition(
        task_count(tiles.sparkSession), "tile"
    )
    return repartitioned.sortWithinPartitions("tile").mapInArrow(
        find_matches, spans.SPAN_SCHEMA
    )


def _match_across_tiles(tiles: DataFrame, width: int) -> DataFrame:
    def fingerprint_block(block: pa.RecordBatch) -> Iterator[np.ndarray]:
        texts = to_utf8_bytes(block["text"])
        positions = spread(texts.bounds[:-1], texts.bounds[1:] - width + 1)
        return spans.fingerprint_windows(block, lambda seed: texts, positions, width)

    candidates = tiles.filter("n_tiles > 1").select(*KEY_COLUMNS, "text", "tile")
    return spans.find_repeated_windows(
        candidates.repartition("tile"),
        fingerprint_block,
        total(candidates, length("text") - width + 1),
    )
