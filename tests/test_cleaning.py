import json

import pytest
from pyspark.sql.functions import spark_partition_id

from pricetide.operators.cleaning import (
    CleaningRules,
    candidate_listings,
    clean_listings,
    estimate_pair_skew,
)
from pricetide.operators.summary import price_analysis
from pricetide.plans import prices
from pricetide.sources.inputs import read_listings, read_table
from tests.builders import day, entry, listings, result, values, watchlist
from tests.settings import force_shuffle_joins

pytestmark = pytest.mark.usefixtures("spark")


def test_condition_filter_requires_exact_match():
    df = listings(
        *(result(condition=condition) for condition in ("new", "New", "used", None))
    )
    assert values(candidate_listings(df, watchlist()), "pos") == [0]


def test_perk_filters_drop_only_listings_with_known_perks():
    df = listings(
        result(7999.99, free=True),
        result(rate=0.0),
        result(8000.0, free=True),
        result(100.0, free=None),
        result(None, free=True),
        result(rate=None),
        result(installments=None, shipping=None),
    )
    assert values(candidate_listings(df, watchlist()), "pos") == [2, 3, 4, 5, 6]
    stricter_rules = CleaningRules(free_shipping_threshold=9000)
    assert values(candidate_listings(df, watchlist(), stricter_rules), "pos") == [
        3,
        4,
        5,
        6,
    ]


def test_keywords_are_matched_as_unmodified_regexes():
    cases = [
        (["par "], "Par De X", True),
        (["par "], "Para X", False),
        (["set", "k.t"], "Casette", True),
        (["set", "k.t"], "KIT", True),
        (["Pack"], "Pack", False),
        (["dúo"], "DÚO", True),
        (["dúo"], "Duo", False),
        ([], "Pack", False),
        (None, "Pack", False),
        ([None], "Pack", False),
        ([None, "pack"], "Pack", True),
        (["pack"], None, False),
        ([""], "anything", True),
        (["^b", "a$"], "ab", False),
        (["pack"], "x" * 5000 + "\npack", True),
        (["(x)y", r"(a)\1"], "aa", True),
        (["(?i)x", "Pack"], "pack", False),
        ([r"\Q+", "pack"], "pack", True),
    ]
    watchlist_df = watchlist(
        *(entry(str(n), keywords) for n, (keywords, _, _) in enumerate(cases))
    )
    df = listings(
        *(
            result(title=title, search_terms=str(n))
            for n, (_, title, _) in enumerate(cases)
        )
    )
    assert values(candidate_listings(df, watchlist_df), "pos") == [
        n for n, case in enumerate(cases) if not case[2]
    ]


def test_invalid_keyword_raises_even_if_combined_pattern_is_valid():
    with pytest.raises(Exception, match="Invalid keyword pattern"):
        clean_listings(
            listings(result()), watchlist(entry(keywords=["(a", "b)"]))
        ).collect()


@pytest.mark.parametrize("limit", [1000, 2])
def test_outlier_filter_is_single_pass_around_median(hot_above, limit):
    hot_above(limit)
    groups = {
        "lone": ([5], [5]),
        "equal": ([0.1] * 7, [0.1] * 7),
        "on the bound": ([10, 10, 10, 14], [10, 10, 10, 14]),
        "beyond the bound": ([10, 10, 10, 10, 14, None], [10, 10, 10, 10, None]),
        "hidden": ([10] * 8 + [14, 1000], [10] * 8 + [14]),
    }
    df = listings(
        *(
            result(price, search_terms=name)
            for name in groups
            for price in groups[name][0]
        )
    )
    actual = values(
        clean_listings(df, watchlist(*map(entry, groups))), "search_terms", "price"
    )
    assert actual == [
        (name, price) for name in sorted(groups) for price in groups[name][1]
    ]


def test_outliers_are_filtered_per_entry_and_prices_aggregated_per_search():
    df = listings(
        *(result(price) for price in (1, 2, 3, None)),
        result(10, title="Pack"),
        result(None, search_date=day(1)),
        result(search_terms="Lamp"),
    )
    summary = price_analysis(
        df, watchlist(entry(), entry(keywords=["pack"]), entry(None))
    )
    assert values(summary, "*") == [
        (day(0), "lamp", 7, 22 / 7, 2, 1),
        (day(1), "lamp", 0, None, None, None),
    ]


def test_hot_search_spans_partitions_when_watchlist_is_too_large_to_broadcast(
    spark, hot_above, monkeypatch
):
    hot_above(100)
    monkeypatch.setattr("pricetide.operators.skew.MAX_BROADCAST_ROWS", 2)
    df = listings(*[result()] * 1000, result(search_terms="rare"))
    watchlist_df = watchlist(entry(), entry(), entry("rare"))
    with force_shuffle_joins(spark):
        candidates_df = candidate_listings(
            df, watchlist_df, skew=estimate_pair_skew(df, watchlist_df)
        )
        partition_sizes = values(
            candidates_df.groupBy(spark_partition_id()).count(), "count"
        )
        summary = values(price_analysis(df, watchlist_df), "search_terms", "count")
    assert sum(partition_sizes) == 2001 and max(partition_sizes) < 600
    assert summary == [("lamp", 2000), ("rare", 1)]


def test_skew_estimate_counts_duplicate_watchlist_entries(hot_above):
    hot_above(5)
    df = listings(*[result()] * 3)
    assert estimate_pair_skew(df, watchlist()).is_even
    assert estimate_pair_skew(df, watchlist(entry(), entry())).largest == 6


def test_clean_listings_serializes_json_and_fills_original_price():
    attribute_pairs = [("a", "1"), ("b", None), (None, "3"), ("a", "ñ🔥")]
    attributes = [
        {"id": name, "value_name": value} for name, value in attribute_pairs
    ] + [None]
    df = listings(
        result(attributes=attributes, tags=["x", None], original_price=12_000.0),
        result(attributes=[], tags=[]),
        result(attributes=None, tags=None, seller=None),
    )
    full_row, empty_row, null_row = (
        clean_listings(df, watchlist()).orderBy("pos").collect()
    )

    assert (
        json.loads(full_row.attributes) == {"a": "ñ🔥", "b": None}
        and "ñ🔥" in full_row.attributes
    )
    assert (full_row.tags, full_row.original_price, full_row.seller_id) == (
        '["x",null]',
        12_000,
        "7",
    )
    assert (empty_row.tags, empty_row.attributes, empty_row.original_price) == (
        "[]",
        "{}",
        10_000,
    )
    assert (null_row.tags, null_row.attributes, null_row.seller_id) == (
        None,
        None,
        None,
    )


def test_outlier_filter_and_summary_share_one_shuffle_over_pruned_scan(spark, tables):
    data_dir = tables / "sf0.001"
    summary = price_analysis(
        read_listings(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(condition,new)" in plan
    assert "attributes" not in plan and "Python" not in plan


def test_summary_is_sorted_by_date_and_search(spark, tables):
    keys = [
        row[:2] for row in prices.price_analysis(spark, tables / "sf0.001").collect()
    ]
    assert keys and keys == sorted(keys)
