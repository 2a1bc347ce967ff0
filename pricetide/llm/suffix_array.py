"""A distributed suffix array for finding repeated substrings in integer sequences.

Each input row holds a document key, a ``start`` position and a ``symbol``. A gap in positions ends a
sequence. Suffixes are sorted by their first ``depth`` symbols, which bounds the number of prefix-doubling
rounds; a longer match is reported as overlapping matches of that length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lead,
    monotonically_increasing_id,
    struct,
    when,
)

from pricetide.llm.corpus import KEY_COLUMNS
from pricetide.llm.steps import SaveFn

_POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
_MATCH_SCHEMA = (
    "id long, digest long, start int, rank long, ahead array<long>, length int"
)


def rank_suffixes(symbols_df: DataFrame, depth: int, save: SaveFn) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers).

    Returns each suffix with its sort ``rank`` and up to ``depth`` leading symbols in ``ahead``. Each round
    sorts only the distinct (rank, rank one stride later) pairs, so a prefix is sorted once however often it occurs.
    """
    doc_window = Window.partitionBy(KEY_COLUMNS).orderBy("start")
    suffixes_df = symbols_df.withColumn("rank", col("symbol"))
    n_ranks = None
    stride = 1
    while stride < depth:
        is_contiguous = lead("start", stride).over(doc_window) == col("start") + stride
        next_rank = when(
            is_contiguous, lead("rank", stride).over(doc_window)
        ).otherwise(-1)
        pairs_df = save(
            suffixes_df.select(
                *_POSITION_COLUMNS,
                "symbol",
                col("rank").alias("head"),
                next_rank.alias("tail")
            )
        )
        sorted_pairs_df = (
            pairs_df.select("head", "tail").distinct().orderBy("head", "tail")
        )
        ranks_df = save(
            sorted_pairs_df.withColumn("rank", monotonically_increasing_id())
        )
        suffixes_df = pairs_df.join(ranks_df, ["head", "tail"])
        prev_n_ranks = n_ranks
        n_ranks = ranks_df.count()
        stride = 2 * stride
        if n_ranks == prev_n_ranks:
            break
    lookahead = collect_list(struct("start", "symbol")).over(
        doc_window.rowsBetween(0, depth - 1)
    )
    prefix = F.filter(
        "nearby", lambda entry, offset: entry["start"] == col("start") + offset
    )["symbol"]
    return suffixes_df.withColumn("nearby", lookahead).select(
        *_POSITION_COLUMNS, "rank", prefix.alias("ahead")
    )


def find_earlier_matches(suffixes_df: DataFrame, save: SaveFn) -> DataFrame:
    """Return spans that also occur at an earlier position, including the longest match starting at each position.

    Suffixes that share a prefix form an interval of the suffix array, and all but the earliest occurrence
    are duplicates. An interval may cross range partitions, so a second pass compares the earliest members
    of the intervals that touch a partition boundary. There are at most ``2 * depth`` of them per partition.
    """
    order_by = "rank", *_POSITION_COLUMNS
    scanned_df = save(
        suffixes_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(_scan_suffixes, _MATCH_SCHEMA)
    )
    boundary_df = (
        scanned_df.filter("ahead IS NOT NULL")
        .drop("length")
        .repartition(col("ahead")[0])
    )
    matches_df = scanned_df.unionByName(
        boundary_df.sortWithinPartitions(*order_by).mapInArrow(
            _scan_suffixes, _MATCH_SCHEMA
        )
    )
    return matches_df.filter("length > 0").selectExpr(
        *_POSITION_COLUMNS, "start + length AS stop"
    )


def _scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted suffixes, yielding matches with their ``length``, then the earliest member of each boundary interval."""
    carryover = []
    for batch in batches:
        suffixes = pa.concat_batches([*carryover, batch])
        lengths, is_boundary = _match_lengths(suffixes)
        carryover = [suffixes.filter(is_boundary)]
        yield _with_columns(
            suffixes, ahead=pa.nulls(len(suffixes), batch["ahead"].type), length=lengths
        ).filter(lengths > 0)
    for boundary_batch in carryover:
        yield _with_columns(
            boundary_batch, length=np.zeros(len(boundary_batch), np.int32)
        )


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _match_lengths(suffixes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(suffixes["ahead"]).to_numpy()
    has_symbol = np.arange(sizes.max()) < sizes[:, None]
    symbols = np.full(has_symbol.shape, -1)
    symbols[has_symbol] = suffixes["ahead"].flatten().to_numpy()
    lcp_lengths = np.r_[
        0, ((symbols[1:] == symbols[:-1]) & has_symbol[1:]).cumprod(axis=1).sum(axis=1)
    ]

    position_order = np.lexsort(
        [suffixes[name].to_numpy() for name in reversed(_POSITION_COLUMNS)]
    )
    position_ranks = np.argsort(position_order)
    lengths = np.zeros(len(suffixes), np.int32)
    is_boundary = np.zeros(len(suffixes), bool)
    for length in range(1, sizes.max() + 1):
        is_interval_start = lcp_lengths < length
        earliest = np.minimum.reduceat(
            position_ranks, np.flatnonzero(is_interval_start)
        )
        lengths[position_ranks != earliest[np.cumsum(is_interval_start) - 1]] = length
        is_boundary[position_order[earliest[[0, -1]]]] = True
    return lengths, is_boundary
