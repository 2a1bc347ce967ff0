"""Exact Jaccard similarity joins over sets stored as rows of ``node``, ``members`` and a ``parities`` bitmap."""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricetide.llm.packing import groups, task_count
from pricetide.llm.steps import SaveFn
from pricetide.operators.components import connected_components

_LINKS_PER_TASK = 1_000_000
# Minimum and maximum tile size in members, with a fixed overhead added for each set.
_MIN_TILE_SIZE = 2**14
_TILE_SIZE = 2**21
_SET_OVERHEAD = 64
_WORDS_PER_STEP = 2**18
_TRAITS = ("node", "root", "is_main", "size", "left")


def parities(members: np.ndarray) -> np.ndarray:
    """Build a parity bitmap with at least four bits per member.

    Members are bucketed modulo the bitmap size, and a bit is set if its bucket has an odd count. The Hamming
    distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., Information Systems 2020).
    """
    n_bits = max(1 << (4 * len(members)).bit_length(), 64)
    return np.packbits(
        np.bincount((members % n_bits).astype(np.int64), minlength=n_bits) % 2 == 1
    ).view(np.int64)


def verify_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the distinct node pairs ``a``, ``b`` with exact Jaccard similarity of at least ``threshold_pct`` percent."""
    pairs = (
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"members AS of_{side}"), side
        )
    intersection_size = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return pairs.filter(
        (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
    ).select("a", "b")


def find_cross_component_candidates(
    sets: DataFrame, threshold_pct: int, save: SaveFn
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` that include every similar pair of sets with different ``root`` values.

    Sets are blocked on the members from ``_select_prefix_members``. Members with the same minimum and maximum
    node usually occur in the same sets, so they share one blocking key (``point``). Within a block, the largest
    component is never compared with itself. The remaining comparisons in a large block are split into tiles,
    which emit only the pairs that pass the bitmap filter.
    """
    prefixes_df = save(_select_prefix_members(sets, threshold_pct, save))
    blocking_key = when(
        F.min("root") < F.max("root"), xxhash64(F.min("node"), F.max("node"))
    ).alias("point")
    keyed_df = prefixes_df.join(
        save(prefixes_df.groupBy("member").agg(blocking_key).dropna()), "member"
    )
    entries_df = save(
        keyed_df.groupBy("point", "node", "root", "size").agg(
            F.max("left").alias("left")
        )
    )

    n_tasks = task_count(sets.sparkSession)
    component_sizes_df = entries_df.groupBy("point", "root").agg(
        F.sum(col("size") + _SET_OVERHEAD).alias("n")
    )
    block_stats_df = component_sizes_df.groupBy("point").agg(
        F.max(struct("n", "root"))["root"].alias("main_root"),
        _tile_count(F.sum("n") - F.max("n"), n_tasks).alias("tiles_a"),
        _tile_count(F.sum("n"), n_tasks).alias("tiles_b"),
    )
    entries_df = entries_df.join(save(block_stats_df), "point").join(
        sets.select("node", "parities"), "node"
    )
    entries_df = save(entries_df.withColumn("is_main", col("root") == col("main_root")))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.withColumn(f"tile_{side}", pmod(xxhash64("node"), f"tiles_{side}"))
            .withColumn(
                f"tile_{other_side}",
                explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)),
            )
            .withColumns(
                {
                    "cell": xxhash64("point", "tile_a", "tile_b"),
                    "is_a": lit(side == "a"),
                }
            )
            .select("cell", "is_a", "parities", *_TRAITS)
        )

    def prefilter_cells(batches):
        for cell in groups(batches, "cell"):
            yield from _prefilter_pairs(pa.concat_batches(cell), threshold_pct)

    cells_df = assign_tiles(entries_df.filter("NOT is_main"), "a", "b").unionByName(
        assign_tiles(entries_df, "b", "a")
    )
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(prefilter_cells, "a long, b long")
    )


def _tile_count(size: Column, n_tasks: int) -> Column:
    """Return the number of tiles needed for tile pairs to occupy all tasks, subject to the tile size limits."""
    preferred_count = least(ceil(size / _MIN_TILE_SIZE), lit(math.isqrt(n_tasks) + 1))
    return greatest(ceil(size / _TILE_SIZE), preferred_count)


def _prefilter_pairs(
    cell: pa.RecordBatch, threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs across a cell's two tiles that pass the bitmap and positional filters."""
    nodes, roots, is_main, sizes, suffix_sizes = (
        cell[name].to_numpy(zero_copy_only=False) for name in _TRAITS
    )
    is_a = cell["is_a"].to_numpy(zero_copy_only=False)
    bitmap_words = cell["parities"].values.to_numpy().view(np.uint64)
    offsets = cell["parities"].offsets.to_numpy()
    widths = np.diff(offsets)

    def fold_bitmaps(rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold equal-width bitmaps to ``width`` words to match a smaller set's, returning one column per row."""
        bitmaps = bitmap_words[offsets[rows] + np.arange(widths[rows[0]])[:, None]]
        return np.bitwise_xor.reduce(bitmaps.reshape(-1, width, len(rows)))

    for width_a, width_b in product(set(widths[is_a]), set(widths[~is_a])):
        side_a, side_b = np.flatnonzero(is_a & (widths == width_a)), np.flatnonzero(
            ~is_a & (widths == width_b)
        )
        bitmaps_a, bitmaps_b = (
            fold_bitmaps(side, min(width_a, width_b)) for side in (side_a, side_b)
        )
        step = max(_WORDS_PER_STEP // bitmaps_b.size, 1)
        for start in range(0, len(side_a), step):
            batch_a = side_a[start : start + step]
            hamming_distances = np.bitwise_count(
                bitmaps_a[:, start : start + step, None] ^ bitmaps_b[:, None]
            ).sum(axis=0, dtype=int)
            max_distances = (
                (100 - threshold_pct)
                * (sizes[batch_a, None] + sizes[side_b])
                // (100 + threshold_pct)
            )
            rows, columns = np.nonzero(hamming_distances <= max_distances)
            a, b = batch_a[rows], side_b[columns]
            can_reach_threshold = (100 + threshold_pct) * np.minimum(
                suffix_sizes[a], suffix_sizes[b]
            ) >= threshold_pct * (sizes[a] + sizes[b])
            if (
                is_candidate := can_reach_threshold
                & (is_main[b] | (roots[a] < roots[b]))
            ).any():
                yield pa.record_batch(
                    {"a": nodes[a[is_candidate]], "b": nodes[b[is_candidate]]}
                )


def _select_prefix_members(
    sets: DataFrame, threshold_pct: int, save: SaveFn
) -> DataFrame:
    """Return each ``member`` that could be the first a set shares with a similar set in another component.

    Uses prefix filtering (Xiao et al., WWW 2008): with members sorted by ascending frequency, similar sets must
    overlap in their prefixes, because the suffix starting at their first common member (of length ``left``)
    must contain their entire intersection.
    """
    size = col("size")
    overlap_budget = (100 + threshold_pct) * col("left") - threshold_pct * col("size")
    members_df = sets.selectExpr(
        "node", "root", "bigint(size(members)) AS size", "explode(members) AS member"
    )
    frequencies_df = members_df.groupBy("member").agg(
        count("*").alias("uses"), (F.min("root") < F.max("root")).alias("bridges")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "member")
    prefixes_df = save(
        members_df.join(save(frequencies_df.filter("uses > 1")), "member")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(col("bridges") & (100 * col("left") >= threshold_pct * size))
        .drop("uses", "bridges")
    )
    # The smaller set of a pair must be able to reach the threshold against a set of its own size.
    # Such sets bound the size and suffix length of any set they can match.
    smaller_sets_by_member = prefixes_df.filter(
        overlap_budget >= threshold_pct * size
    ).groupBy("member")
    bounds_df = save(
        smaller_sets_by_member.agg(
            F.min(size).alias("least_size"), F.max(overlap_budget).alias("most_room")
        )
    )
    within_bounds = (overlap_budget >= threshold_pct * col("least_size")) & (
        col("most_room") >= threshold_pct * size
    )
    return (
        prefixes_df.join(bounds_df, "member")
        .filter(within_bounds)
        .select(prefixes_df.columns)
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` should already be materialised. Each partition's edges are first contracted to star graphs, which
    leaves little work for the distributed connected components step.
    """

    def contract_partition(batches):
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
            yield pa.record_batch(
                {"a": nodes, "b": nodes[_find_local_roots(len(nodes), a, b)]}
            )

    partitioned_df = edges.repartition(
        max(math.ceil(edges.count() / _LINKS_PER_TASK), 1)
    )
    return connected_components(
        partitioned_df.mapInArrow(contract_partition, "a long, b long")
    )


def _find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
