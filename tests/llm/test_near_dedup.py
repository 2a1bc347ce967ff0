import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import near_dedup, queries, queries_sql, set_similarity
from pricetide.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from pricetide.llm.set_similarity import parities, find_cross_component_candidates
from pricetide.llm.shingles import shingle_sets, minhash_signatures
from pricetide.llm.steps import working_tables
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_prose,
    rows_of,
)


def brute_force_near_dedup(rows: list[tuple], width: int = 5) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = tuple((text or "").encode().lower().split())
        return {
            words[pos : pos + width]
            for pos in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [build_shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            groups[a] != groups[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    return sort_rows(
        (row[0], len(shingles), min(ids_by_group[group], default=None))
        for row, shingles, group in zip(rows, sets, groups)
    )


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Generate dense clusters straddling the threshold, a near-duplicate chain, exact duplicates and edge cases."""
    rng = random.Random(1)
    original = generate_prose(rng, 150)
    passage = generate_prose(rng, 80)
    chain_words = generate_prose(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(150)]
    texts += [passage + generate_prose(rng, rng.randrange(5, 25)) for _ in range(80)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [generate_prose(rng, 40)] * 150 + [
        ["Two", "WORDS"],
        ["two", "words"],
        ["ÉTÉ"],
        ["éTé"],
        generate_prose(rng, 30_000),
    ]
    texts.append(apply_random_edits(rng, texts[-1], 300))
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


def test_groups_match_brute_force(spark, crowded_rows):
    docs = documents(spark, crowded_rows)
    groups = near_duplicate_groups(docs)
    assert rows_of(
        groups, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_dedup(crowded_rows)
    assert groups.filter("kept != (doc_id <=> component_id)").isEmpty()
    component_ids = {row.component_id for row in groups.collect()}
    deduped_rows = rows_of(drop_near_duplicates(docs, groups), "doc_id", "text")
    assert deduped_rows == sort_rows(
        {row for row in crowded_rows if row[0] in component_ids}
    )


def test_groups_match_brute_force_without_forest_candidates_in_dense_regions(
    spark, crowded_rows, monkeypatch
):
    monkeypatch.setattr(set_similarity, "_TILE_SIZE", 8_000)
    for name in "longest_prefix_neighbours", "region_centres":
        find_candidates = getattr(near_dedup, name)
        monkeypatch.setattr(
            near_dedup,
            name,
            lambda leaves, *args, f=find_candidates: f(
                leaves.filter("size = 2"), *args
            ),
        )
    groups = near_duplicate_groups(documents(spark, crowded_rows))
    assert rows_of(
        groups, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_dedup(crowded_rows)


def test_cross_component_candidates_include_all_similar_pairs_with_few_false_positives(
    spark,
):
    rng = random.Random(2)
    pool = [rng.getrandbits(62) for _ in range(150)]
    sets = [set(rng.sample(pool, rng.randrange(105, 140))) for _ in range(120)]
    rows = [
        (n, max(n, 30), list(members), parities(np.array(list(members))).tolist())
        for n, members in enumerate(sets)
    ]
    nodes = spark.createDataFrame(
        rows, "node long, root long, members array<long>, parities array<long>"
    )
    with working_tables(spark) as save:
        candidates = {
            tuple(sorted(pair))
            for pair in find_cross_component_candidates(nodes, 80, save).collect()
        }
    cross_component_pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if b > 30
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_component_pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < len(cross_component_pairs) / 4
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "a b c d"), (3, "p q r s"), (4, "p q r")]
    groups = near_duplicate_groups(documents(spark, rows), width=1)
    assert rows_of(groups, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "_LINKS_PER_TASK", 4)
    edges = spark.createDataFrame(
        [(node, node + 1) for node in range(12) if node != 8], "a long, b long"
    )
    roots = dict(set_similarity.find_component_roots(edges).collect())
    assert roots == {
        node: 0 if node < 9 else 9 for node in range(13) if node not in (0, 9)
    }


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{start + word}" for word in range(90))
        for pair in range(200)
        for start in (0, 10)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 160)
    matches = signatures[::2] == signatures[1::2]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.mean(matches.reshape(200, 32, 5).all(axis=2)) == pytest.approx(
        0.8**5, abs=0.02
    )


def test_query_matches_reference_sql(spark, tables):
    data_dir = str(tables / "sf0.01")
    expected = run_sql(queries_sql.NEAR_DUPLICATES, data_dir, ["documents"])
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
