"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa et al., WWW 2005).

Each tree hashes every vector to the signs of its random projections and sorts the resulting bit strings.
A query descends each tree to its longest matching prefix, then ascends all trees one level at a time.
It stops once a vector as similar as its current k-th best would have been found with the target probability
(Aumüller et al., ESA 2019), so recall does not depend on the data distribution.

Rows are hash-partitioned into shards regardless of similarity. Every query block searches every shard's forest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pricetide.llm.arrays import spread

_HASH_BITS = 48
# With fewer queries than this, building the forest takes longer than searching it.
_MIN_BLOCK_ROWS = 200
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH Forest search settings.

    ``recall`` is the minimum probability of finding each true neighbour. Shard and block sizes limit task memory.
    """

    recall: float = 0.98
    trees: int = 128
    shard_rows: int = 32_768
    block_rows: int = 16_384
    seed: int = 0


class PrefixForest:
    """LSH Forest index for one shard, stored as a single sorted array of hashes prefixed by tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self.norms = np.linalg.norm(vectors, axis=1)
        self.directions = np.random.default_rng(settings.seed).normal(
            size=(settings.trees, vectors.shape[1], _HASH_BITS)
        )
        hashes = self.hash_strings(vectors)
        self.rows = hashes.argsort(axis=1).astype(np.int32).ravel()
        hashes.sort(axis=1)
        self.strings = hashes.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the LSH hashes, with one row per tree and one column per vector."""
        hashes = np.empty((self.settings.trees, len(vectors)), np.int64)
        for tree, directions in enumerate(self.directions):
            hashes[tree] = (
                (vectors @ directions > 0) @ 2.0 ** np.arange(_HASH_BITS)
            ).astype(np.int64) | tree << _HASH_BITS
        return hashes

    def nearest(
        self, query_id: int, vector: np.ndarray, hashes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` candidates, most similar first."""
        low = high = np.searchsorted(self.strings, hashes)
        adjacent_hashes = self.strings[
            np.clip([low - 1, low], 0, len(self.strings) - 1)
        ]
        max_depth = _HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()
        visited = self.ids == query_id
        norm = np.linalg.norm(vector)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = 2 ** (_HASH_BITS - depth) - 1
            bounds = np.searchsorted(
                self.strings, [hashes & ~suffix_mask, (hashes | suffix_mask) + 1]
            )
            prev_visited = visited.copy()
            visited[
                self.rows[spread(np.r_[bounds[0], high], np.r_[low, bounds[1]])]
            ] = True
            low, high = bounds
            new_rows = np.flatnonzero(visited & ~prev_visited)
            cosines = np.einsum("ij,j->i", self.vectors[new_rows], vector) / (
                self.norms[new_rows] * norm
            )
            is_candidate = cosines >= (scores[-1] if len(scores) == k else -np.inf)
            ids, scores = _top_k(
                np.r_[ids, self.ids[new_rows[is_candidate]]],
                np.r_[scores, cosines[is_candidate]],
                k,
            )
            if (
                len(scores) == k
                and self._chance_of_meeting(scores[-1], depth) >= self.settings.recall
            ):
                break
        return ids, scores

    def _chance_of_meeting(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self.settings.trees


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumn("dimensions", size("embedding"))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as a matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and keeps squared values within floating-point range.
    """
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity ``score``. Both inputs need
    ``vec_id`` and ``embedding``. Rows are ignored if the id is null, or if the vector is null, all zeros or
    contains a null or non-finite value. A query never matches its own id or vectors of a different dimension.
    Ties go to the smaller id, and duplicate ids are collapsed to their highest score.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(math.ceil(vectors.count() / settings.shard_rows), 1)
    n_queries = queries.count()
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // n_shards
    n_blocks = max(
        math.ceil(n_queries / settings.block_rows),
        min(cores_per_shard, n_queries // _MIN_BLOCK_ROWS),
        1,
    )

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        forest = PrefixForest(
            shard["vec_id"].to_numpy(), _to_scaled_matrix(shard), settings
        )
        query_ids = block["vec_id"].to_numpy()
        query_vectors = _to_scaled_matrix(block)
        hashed_queries = zip(
            query_ids, query_vectors, forest.hash_strings(query_vectors).T
        )
        ids, scores = zip(*(forest.nearest(*query, k) for query in hashed_queries))
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=_NEIGHBOUR_SCHEMA)

    group_keys = "dimensions", "shard", "block"
    shards_df = (
        vectors.distinct()
        .withColumn("shard", hash_bucket(n_shards))
        .withColumn("block", explode_buckets(n_blocks))
    )
    blocks_df = (
        queries.distinct()
        .withColumn("block", hash_bucket(n_blocks))
        .withColumn("shard", explode_buckets(n_shards))
    )
    cogrouped = shards_df.groupBy(*group_keys).cogroup(blocks_df.groupBy(*group_keys))
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
