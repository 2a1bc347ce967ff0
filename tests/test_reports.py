"""Test reports on cases missing from the sample tables and against brute-force reference implementations."""

import random
import statistics
from itertools import combinations

import pytest

from pricetide.analytics import offers, price_series, searches
from pricetide.analytics.stable_fence import iterative_outlier_summary
from tests.builders import (
    day,
    entry,
    listings,
    product,
    products,
    result,
    values,
    watchlist,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_watchlist_audit_finds_each_problem():
    watchlist_df = watchlist(
        entry("fine", [r"\D", "ñ"]),
        entry("twice"),
        entry("twice", ["Pack"]),
        entry("a b", ["(open"]),
        entry(" A  b", [None], product_category="ñ" * 26),
        entry(None),
        entry(None, None),
    )
    df = listings(*(result(search_terms=terms) for terms in ("fine", "twice", "a b")))
    problems = {}
    for entry_id, problem in values(
        searches.watchlist_audit(watchlist_df, df), "entry_id", "problem"
    ):
        problems.setdefault(entry_id, []).append(problem)
    assert problems == {
        2: ["repeated_search"],
        3: ["dead_keyword", "repeated_search"],
        4: ["invalid_keyword", "similar_search"],
        5: ["dead_keyword", "no_listings", "similar_search", "too_long"],
        6: ["missing_field", "no_listings"],
        7: ["missing_field", "no_listings"],
    }


def test_overlap_is_exact_when_listing_spans_many_blocks():
    rng = random.Random(2)
    ids_by_search = {
        f"s{n:02}": {"everywhere", *map(str, rng.sample(range(25), 6))}
        for n in range(30)
    }
    df = listings(
        *(
            result(id=listing_id, search_terms=terms)
            for terms in ids_by_search
            for listing_id in [*ids_by_search[terms], None] * 2
        )
    )
    expected = [
        (a, b, 7, len(ids_by_search[a] & ids_by_search[b]))
        for a, b in combinations(ids_by_search, 2)
    ]
    assert (
        values(
            searches.search_overlap(df, block_size=3),
            "search_a",
            "search_b",
            "n_a",
            "n_shared",
        )
        == expected
    )


def test_product_groups_are_connected_components():
    chain = [f"c{n:03}" for n in random.Random(3).sample(range(100), 100)]
    edges = [
        (terms, f"link{n + step}") for n, terms in enumerate(chain) for step in (0, 1)
    ]
    edges += [(f"h{n}", "hub") for n in range(5)] + [("alone", None), ("apart", None)]
    groups = searches.product_groups(
        listings(
            *(result(id=listing_id, search_terms=terms) for terms, listing_id in edges)
        )
    )
    assert values(groups, "*") == [
        ("alone", "alone", 1),
        ("apart", "apart", 1),
        *((terms, "c000", 100) for terms in sorted(chain)),
        *((f"h{n}", "h0", 5) for n in range(5)),
    ]


def iterate_fence_until_stable(prices):
    remaining, n_passes = prices, 0
    while len(remaining) > 1:
        median, max_deviation = (
            statistics.median(remaining),
            2 * statistics.stdev(remaining) + 1e-6,
        )
        inliers = [price for price in remaining if abs(price - median) <= max_deviation]
        if inliers == remaining:
            break
        remaining, n_passes = inliers, n_passes + 1
    return (
        len(prices),
        len(remaining),
        n_passes,
        statistics.median(remaining),
        min(remaining),
        max(remaining),
    )


@pytest.mark.parametrize("limit", [1000, 8])
def test_iterative_outlier_summary_matches_python_reference(hot_above, limit):
    hot_above(limit)
    rng = random.Random(4)
    groups = {
        "lone": [3.0],
        "equal": [0.1] * 20,
        "on the bound": [10.0, 10.0, 10.0, 14.0],
        "nested": [10.0] * 12 + [11.0, 100.0, 1e4, 1e6],
        "noisy": [round(rng.gauss(100, 10), 2) for _ in range(40)],
    }
    df = listings(
        *(
            result(price, search_terms=name)
            for name in groups
            for price in [*groups[name], None]
        )
    )
    expected = sorted(
        (name, *iterate_fence_until_stable(prices)) for name, prices in groups.items()
    )
    assert values(iterative_outlier_summary(df).drop("search_date"), "*") == expected


def test_churn_distinguishes_returning_from_retained_listings():
    ids_by_day = {0: "aab", 2: "bc", 9: "ad", 10: "c"}
    df = listings(
        *(
            result(id=listing_id, search_date=day(n))
            for n in ids_by_day
            for listing_id in ids_by_day[n]
        )
    )
    assert values(offers.listing_churn(df).drop("search_terms"), "*") == [
        (day(0), 2, 2, 0, 0, 0),
        (day(2), 2, 1, 1, 0, 1),
        (day(9), 2, 1, 0, 1, 2),
        (day(10), 1, 0, 0, 1, 2),
    ]


def test_price_index_matches_items_across_consecutive_dates_only():
    prices = {
        0: {"a": 10, "b": 10},
        1: {"a": 20},
        5: {"b": 99, "c": 1},
        6: {"b": 99, "c": 4, "d": 0},
    }
    df = products(
        *(
            product(p, id=listing_id, search_date=day(n))
            for n in prices
            for listing_id, p in prices[n].items()
        )
    )
    index_rows = price_series.category_price_index(df).orderBy("search_date").collect()
    assert [row.n_matched for row in index_rows] == [0, 1, 0, 2]
    assert [row.price_index for row in index_rows] == pytest.approx(
        [100, 200, 200, 400]
    )


def test_price_jump_is_reported_once_and_requires_history():
    prices = [100, 200, 100, 101, 99, 100, 50, 50, 0]
    df = products(
        *(product(price, search_date=day(n)) for n, price in enumerate(prices))
    )
    assert values(price_series.price_jumps(df), "*") == [(day(6), "lamp", 50, 100, 0.5)]


def test_exchange_rates_compare_prices_within_same_search():
    rows = [
        ("a", "PES", 1000),
        ("a", "PES", 3000),
        ("a", "DOL", 2),
        ("b", "PES", 5),
        ("c", "DOL", 7),
        ("a", None, 1),
    ]
    df = listings(
        *(
            result(price, search_terms=terms, currency_id=currency)
            for terms, currency, price in rows
        )
    )
    assert values(price_series.implied_exchange_rates(df), "*") == [
        (day(0), "DOL", "PES", 1, 1000)
    ]


def test_profiles_exclude_malformed_stored_json():
    # The truncated JSON strings are synthetic test data.
    df = products(
        product(tags='["a", "a", null]', attributes='{"k": "\\u00f1 ", "none": null}'),
        product(tags='["a", "b"', attributes='{"k": "cut"'),
    )
    assert values(offers.tag_profile(df), "tag", "n_rows", "share") == [("a", 1, 0.5)]
    assert values(offers.attribute_profile(df), "attribute_id", "attribute_value") == [
        ("k", "ñ ")
    ]
