import random
from collections import Counter

import pytest

from pricetide.llm import queries
from pricetide.llm.curriculum import Schedule, plan_mix, training_order
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_rows, rows_of


def compute_expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return {
                source: (sizes[source], capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped |= over_cap


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for source, (size, target) in compute_expected_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == len(row.positions) * row.size <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "a", "b", "é", "😀", "", None], [2, 40, 25, 15, 10, 1, 7], k=400
    )
    rows = [(n, "w " * rng.randrange(30), source) for n, source in enumerate(sources)]
    rows += [(*row, "b") for row in EDGE_CASE_ROWS] + [
        (500, None, "wordless"),
        (501, "w " * 3000, "a"),
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs)
    assert_meets_targets(plan.collect(), rows)
    repartitioned_plan = plan_mix(documents(spark, rows[::-1], partitions=7))
    assert sorted(map(repr, plan.collect())) == sorted(
        map(repr, repartitioned_plan.collect())
    )

    ordered_docs = training_order(docs, plan)
    assert [row.position for row in ordered_docs.collect()] == sorted(
        pos for row in plan.collect() for pos in row.positions
    )
    total_words = sum(
        len(text.encode().split()) for (text,) in rows_of(ordered_docs, "text")
    )
    assert total_words == sum(row.taken for row in plan.collect())


def test_positions_follow_each_schedules_cumulative_distribution(spark):
    rows = [(n, "word", "abc"[n % 3]) for n in range(300)]
    schedules = [Schedule(1, (0, 1)), Schedule(1), Schedule(1, (1, 0, 0, 1))]
    plan = plan_mix(documents(spark, rows), schedules, budget=1).collect()
    ramp_up, constant, paused = (
        sorted(row.positions[0] for row in plan if row.source == source)
        for source in "abc"
    )
    quantiles = [(n + 0.5) / 100 for n in range(100)]
    assert ramp_up == pytest.approx([quantile**0.5 for quantile in quantiles])
    assert constant == pytest.approx(quantiles)
    assert paused[49] < 1 / 3 and paused[50] > 2 / 3


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs)
    assert rows_of(plan, "doc_id", "target", "taken") == [
        (row[0], 0, 0) for row in rows
    ]
    assert training_order(docs, plan).collect() == []


@pytest.mark.parametrize(
    "weight, shape", [(0, (1, 1)), (1, (1,)), (1, (0, 0)), (1, (-1, 2))]
)
def test_rejects_invalid_schedules(weight, shape):
    with pytest.raises(ValueError):
        Schedule(weight, shape)


def test_query_meets_targets(spark, tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(tables / "sf0.01", "documents")
    ]
    assert_meets_targets(
        queries.curriculum_mix(spark, str(tables / "sf0.01")).collect(), rows
    )
