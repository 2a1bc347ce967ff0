"""Remove repeated word sequences, using a count-min sketch to filter out most windows before the shuffle.

The first pass sketches each partition. Windows are counted by their anchor, which about a dozen adjacent
windows share, so the sketch is about a dozen times smaller and still never underestimates.
The merged sketch grows with the corpus, so it is sharded by hash and each shard is queried locally.
The second pass fingerprints only the candidate duplicates and groups them exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from pricetide.llm import spans
from pricetide.llm.arrays import mix64, spread, sum_segments
from pricetide.llm.corpus import to_keyed_rows, restore_columns, with_computed_columns
from pricetide.llm.count_min import ENTRY_DTYPE, REPEAT_THRESHOLD, CountMin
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
from pricetide.llm.steps import save_result, total, working_tables
from pricetide.llm.text import blocks, split_words, strings, to_utf8_bytes

_PROBE_DTYPE = np.dtype([*spans.SPAN_DTYPE.descr, ("hash", "u8"), ("repeats", "?")])
_SKETCHES, _PROBES, _SUSPECTS = range(3)


def remove_repeated_windows(
    docs: DataFrame, width: int = 35, sketch: CountMin = CountMin()
) -> DataFrame:
    """Remove every occurrence, including the first, of any ``width``-word window that appears more than once.

    Replaces ``text`` with the remaining words joined by spaces. Adds ``n_words``, ``n_removed`` and ``removed``,
    the maximal ranges of removed word indices. Null texts become empty, texts with fewer than ``width`` words
    keep all of them, and duplicate rows count as separate occurrences. The sketch dimensions do not affect the result.
    """
    keyed_df = to_keyed_rows(docs)
    with working_tables(docs.sparkSession) as save:
        candidates_df = save(
            find_candidate_windows(keyed_df.drop("rest"), width, sketch)
        )
        duplicates_df = save_result(
            _verify_candidates(keyed_df.drop("rest"), candidates_df, width)
        )

    def remove_spans(block: pa.RecordBatch) -> dict:
        words = split_words(to_utf8_bytes(block["text"]))
        removed_spans = spans.covered_spans(block, width)
        keep_mask = np.ones(len(words.starts), bool)
        for row_offset, row_spans in zip(words.bounds, removed_spans):
            for start, stop in row_spans:
                keep_mask[row_offset + start : row_offset + stop] = False
        return {
            "text": strings(words.joined(keep_mask)),
            "n_words": np.diff(words.bounds),
            "n_removed": sum_segments(~keep_mask, words.bounds),
            "removed": removed_spans,
        }

    schema = (
        f"text string, n_words long, n_removed long, removed {spans.SPAN_LIST_TYPE}"
    )
    result_df = with_computed_columns(
        spans.with_spans(keyed_df, duplicates_df), remove_spans, schema, ["rest"]
    )
    return restore_columns(result_df, docs, "n_words", "n_removed", "removed")


def find_candidate_windows(
    keyed_df: DataFrame, width: int, sketch: CountMin
) -> DataFrame:
    """Return the spans of start positions for windows that the merged sketch estimates to occur at least twice."""
    anchor_width = (width + 2) // 3
    # A word takes at least two bytes, and an anchor is selected by about half of the windows that contain it.
    n_anchors = total(keyed_df, octet_length("text")) / (width - anchor_width + 2)
    n_shards = shard_count(keyed_df.sparkSession, n_anchors)

    def build_probes(block: pa.RecordBatch) -> np.ndarray:
        anchors = spans.find_anchors(
            split_words(to_utf8_bytes(block["text"])).hashed(), width, anchor_width
        )
        keys = spans.take_keys(block, anchors.row)
        return build_records(
            _PROBE_DTYPE,
            start=anchors.start,
            stop=anchors.stop,
            hash=anchors.hash,
            repeats=anchors.copies > 1,
            **keys,
        )

    def sketch_partition(batches):
        for probes in coalesce_arrays(map(build_probes, blocks(batches))):
            hashes, inverse = np.unique(probes["hash"], return_inverse=True)
            counts = np.bincount(inverse, 1 + probes["repeats"])
            shards = mix64(hashes) % n_shards
            yield pack(
                sketch.sketch(hashes, counts).ravel(),
                np.tile(shards, sketch.depth),
                _SKETCHES,
            )
            # Anchors that already repeat locally skip the sketch lookup, so common passages do not skew their shard.
            needs_lookup = counts[inverse] < REPEAT_THRESHOLD
            yield pack(probes[needs_lookup], shards[inverse][needs_lookup], _PROBES)
            candidates = spans.merge_span_records(probes[~needs_lookup])
            yield pack(
                candidates,
                mix64(candidates["id"] ^ candidates["digest"]) % n_shards,
                _SUSPECTS,
            )

    def merge_and_query_sketch(batches):
        counters = sketch.empty()
        for batch in batches:
            sketch.merge(counters, unpack(batch, ENTRY_DTYPE, _SKETCHES))
            probes = unpack(batch, _PROBE_DTYPE, _PROBES)
            yield to_record_batch(
                spans.merge_span_records(
                    probes[
                        sketch.estimate(counters, probes["hash"]) >= REPEAT_THRESHOLD
                    ]
                )
            )
            yield to_record_batch(unpack(batch, spans.SPAN_DTYPE, _SUSPECTS))

    sketches_df = spans.sort_for_determinism(keyed_df).mapInArrow(
        sketch_partition, PACKED
    )
    return for_each_shard(sketches_df, merge_and_query_sketch, spans.SPAN_SCHEMA)


def _verify_candidates(
    keyed_df: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    def fingerprint_block(block: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = split_words(to_utf8_bytes(block["text"]))
        row_indices, starts, stops = spans.merge_spans(*spans.flatten_spans(block))
        positions = spread(
            words.bounds[row_indices] + starts, words.bounds[row_indices] + stops
        )
        return spans.fingerprint_windows(block, words.hashed, positions, width)

    candidate_docs = spans.with_spans(keyed_df, candidates_df).filter(
        col("spans").isNotNull()
    )
    return spans.find_repeated_windows(
        candidate_docs,
        fingerprint_block,
        total(candidates_df, col("stop") - col("start")),
    )
