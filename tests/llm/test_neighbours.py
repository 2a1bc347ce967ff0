import math

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.arrays import spread
from pricetide.llm.neighbours import ForestSettings, PrefixForest, nearest_neighbours
from tests.llm.corpora import read_rows

SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list, vectors: np.ndarray, k: int = 5) -> float:
    """Compute recall@k against brute-force search and assert that every score is exact. IDs must be row indices."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in range(0, len(vectors), 50):
        similarities = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -2,
            unit_vectors @ unit_vectors[query_id],
        )
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        exact_scores = sorted(
            similarities[[row.vec_id for row in neighbours]], reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-12
        )
        hits += sum(
            row.score >= np.sort(similarities)[-k] - 1e-12 for row in neighbours
        )
    return hits / len(results)


def test_query_recall_is_at_least_90_percent(spark, tables):
    rows = sorted(
        read_rows(tables / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    results = queries.embedding_neighbours(spark, str(tables / "sf0.1")).collect()
    assert recall(results, np.array([row["embedding"] for row in rows])) >= 0.9


def test_recall_holds_across_shards_and_blocks_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = ForestSettings(trees=32, shard_rows=700, block_rows=25)
    results = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), settings=settings
    ).collect()
    assert recall(results, vectors) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_search_scans_few_candidates_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 32)), 10, axis=0) + rng.normal(
        scale=0.1, size=(2000, 32)
    )
    forest = PrefixForest(np.arange(2000), vectors, ForestSettings())
    visited = set()

    def spy_on_spread(*ranges):
        visited.update(forest.rows[spread(*ranges)])
        return spread(*ranges)

    monkeypatch.setattr("pricetide.llm.neighbours.spread", spy_on_spread)
    ids, _ = forest.nearest(0, vectors[0], forest.hash_strings(vectors[:1])[:, 0], 5)
    assert set(ids) < set(range(1, 10)) and 5 <= len(visited) < 50


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (7, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (5, [-1e-300, 0.0]),
        (9, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
    )
    df = df.selectExpr("*", "'x' AS shard", "'x' AS score")
    results = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 9 OR vec_id IS NULL")
    )
    assert sorted(results.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -1.0),
    ]
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []
