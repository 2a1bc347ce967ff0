"""Generate candidate pairs with an LSH forest over MinHash signatures (Bawa et al., WWW 2005).

Each tree sorts the signatures by a different digit order. The leading digits identify an LSH bucket
(``region``), and the following digits order the signatures within it. A set's candidate is the neighbour
with the longest common prefix in any tree, so denser buckets are searched to a greater depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pricetide.llm.arrays import mix64
from pricetide.llm.steps import SaveFn
from pricetide.llm.text import blocks, to_utf8_bytes

_BRANCH_DIGITS = 8


@dataclass(frozen=True)
class LshForest:
    """LSH forest in which sets of similarity ``s`` share no bucket with probability ``(1 - s**region_digits) ** trees``.

    With the defaults, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    """

    trees: int = 32
    region_digits: int = 5

    @property
    def signature_length(self) -> int:
        return self.trees * self.region_digits

    def shared_regions(self, signatures: DataFrame, save: SaveFn) -> DataFrame:
        """Return a row per ``node`` and non-singleton bucket (``region``), with its ``branch`` and the bucket ``size``."""

        def build_leaves(batches):
            for batch in blocks(batches, "signature"):
                digits = (
                    to_utf8_bytes(batch["signature"])
                    .symbols.view(np.uint16)
                    .reshape(len(batch), -1)
                )
                tree_offsets = np.arange(self.trees) * self.region_digits
                digit_indices = tree_offsets[:, None] + np.arange(
                    self.region_digits + _BRANCH_DIGITS
                )
                labels = digits[:, digit_indices % self.signature_length]
                buckets = mix64(np.arange(self.trees))
                for position in range(self.region_digits):
                    buckets = mix64(buckets ^ labels[:, :, position])
                branches = (
                    labels[:, :, self.region_digits :]
                    .astype(np.uint8, order="C")
                    .view(">i8")
                )
                nodes = np.repeat(batch["node"].to_numpy(), self.trees)
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "region": buckets.ravel().view("i8"),
                        "branch": branches.ravel().astype("i8"),
                    }
                )

        leaves = signatures.select("node", "signature").mapInArrow(
            build_leaves, "node long, region long, branch long"
        )
        bucket_sizes = save(
            leaves.groupBy("region").agg(count("*").alias("size")).filter("size > 1")
        )
        return leaves.join(bucket_sizes, "region")


def longest_prefix_neighbours(leaves: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the adjacent node ``b`` that has the longest common prefix in any tree.

    Leaves are range-partitioned for sorting, so large buckets can be split across partitions.
    """
    sort_keys = "region", "branch", "node"
    sorted_leaves = (
        leaves.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    adjacent_pairs = sorted_leaves.mapInArrow(
        _find_candidate_pairs, "a long, b long, depth long"
    )
    return adjacent_pairs.groupBy("a").agg(F.max(struct("depth", "b"))["b"].alias("b"))


def _find_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each sorted leaf with the adjacent leaf in its bucket that has the longer common prefix."""
    for batch in batches:
        buckets, branches, nodes = (
            batch[name].to_numpy() for name in ("region", "branch", "node")
        )
        digits = branches.astype(">i8").view(np.uint8).reshape(-1, _BRANCH_DIGITS)
        prefix_lengths = np.where(
            buckets[1:] == buckets[:-1],
            (digits[1:] == digits[:-1]).cumprod(axis=1).sum(axis=1),
            -1,
        )
        previous_lengths = np.r_[-1, prefix_lengths]
        next_lengths = np.r_[prefix_lengths, -1]
        neighbours = np.where(
            previous_lengths >= next_lengths, np.roll(nodes, 1), np.roll(nodes, -1)
        )
        depths = np.maximum(previous_lengths, next_lengths)
        yield pa.record_batch({"a": nodes, "b": neighbours, "depth": depths}).filter(
            depths >= 0
        )


def region_centres(leaves: DataFrame, save: SaveFn) -> DataFrame:
    """Pair each node ``a`` with the centre ``b`` of each of its buckets: the member with the largest total bucket size.

    In a cluster of edited copies, the centre is the least edited one and so the most likely to match the others.
    """
    scored_leaves = leaves.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    centres = save(
        scored_leaves.groupBy("region").agg(
            F.max(struct("company", "node"))["node"].alias("b")
        )
    )
    return leaves.join(centres, "region").select(col("node").alias("a"), "b")
