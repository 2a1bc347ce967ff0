"""Test each report on a small dataset against hand-computed expected values."""

import datetime
import math

import pytest
from pytest import approx

from pricetide.analytics import (
    cleaning_reports,
    offers,
    price_series,
    searches,
    sellers,
    stocks,
)
from pricetide.operators.profiling import describe_numeric
from tests.builders import (
    day,
    entry,
    listings,
    product,
    products,
    raw,
    result,
    stored_bar,
    stored_bars,
    values,
    watchlist,
)

pytestmark = pytest.mark.usefixtures("spark")


def history(prices_by_day: dict[int, list[float]]):
    return products(
        *(
            product(price, search_date=day(n))
            for n, prices in prices_by_day.items()
            for price in prices
        )
    )


def test_search_word_coverage():
    df = raw(
        *(
            result(title=title, search_terms="Red  lamp")
            for title in ("RED LAMPS", "Lamp", "Lamp", None)
        )
    )
    coverage = searches.search_word_coverage(df).drop("search_terms")
    assert values(coverage, "*") == [("lamp", 4, 3, 1), ("red", 4, 1, 1)]


def test_describe_numeric():
    df = history({0: [1, 2, 3, 10]}).select("search_terms", "price", "original_price")
    report = describe_numeric(df, ["search_terms"])
    assert values(report.drop("search_terms"), "*") == [
        ("original_price", 0, *[None] * 7),
        ("price", 4, 4, approx(math.sqrt(50 / 3)), 1, 1.75, 2.5, 4.75, 10),
    ]


def test_price_outlier_bounds():
    df = listings(*map(result, [10] * 8 + [19, None]), result(500, condition="used"))
    assert values(cleaning_reports.price_outlier_bounds(df, watchlist()), "*") == [
        (day(0), 1, "lamp", 9, 10, approx(3), approx(4), approx(16), 0, 1)
    ]


def test_filter_funnel():
    invalid = [
        result(condition=None, title="Pack"),
        result(title="Pack", rate=0),
        result(5, free=True),
        result(rate=0),
    ]
    df = listings(*invalid, *map(result, [10] * 8 + [19, None]))
    funnel = cleaning_reports.filter_funnel(df, watchlist(entry(keywords=["pack"])))
    assert values(funnel, "*") == [(day(0), 1, "lamp", 14, 1, 1, 1, 1, 1, 9)]


def test_keyword_impact():
    used_listing = result(title="Pack", condition="used")
    df = listings(
        result(10, title="Pack"), result(30, title="Pack x2"), result(), used_listing
    )
    impact = cleaning_reports.keyword_impact(
        df, watchlist(entry(keywords=["pack", r"x\d", "Pack", "pack", None]))
    )
    assert values(impact, "*") == [
        (1, "Pack", 3, 0, 0, None),
        (1, "pack", 3, 2, 1, 20),
        (1, r"x\d", 3, 1, 0, 30),
    ]


def test_keyword_suggestions():
    samples = [
        (10, "Lamp"),
        (10, "Lamp"),
        (10, "lamp rare"),
        (20, "Lamp DUO"),
        (30, "duo duo"),
    ]
    df = products(
        *(
            product(price, title=title, id=str(n))
            for n, (price, title) in enumerate(samples)
        )
    )
    suggestions = cleaning_reports.keyword_suggestions(df)
    assert values(suggestions, "*") == [
        ("lamp", "duo", 2, 2.5, True),
        ("lamp", "lamp", 4, 1, False),
    ]


def test_rule_sensitivity():
    df = listings(*map(result, [10] * 8), result(19, free=True))
    report = cleaning_reports.rule_sensitivity(
        df, watchlist(), thresholds=(19, 20), widths=(2, 3)
    )
    assert values(report.drop("search_terms"), "*") == [
        (19, 2, 8, 10),
        (19, 3, 9, 11),
        (20, 2, 8, 10),
        (20, 3, 8, 10),
    ]


def test_price_daily_change():
    report = price_series.price_daily_change(history({0: [0], 1: [10, 30], 4: [25]}))
    assert values(report, "price", "previous_date", "gap_days", "price_ratio") == [
        (0, None, None, None),
        (20, day(0), 1, None),
        (25, day(1), 3, 1.25),
    ]


def test_price_calendar():
    df = history({0: [10], 2: [20]}).union(
        products(product(7, search_terms="desk", search_date=day(3)))
    )
    assert values(
        price_series.price_calendar(df),
        "search_terms",
        "calendar_date",
        "price",
        "age_days",
    ) == [
        ("desk", day(3), 7, 0),
        *(("lamp", day(n), price, n % 2) for n, price in enumerate([10, 10, 20, 20])),
    ]


def test_price_rolling_stats():
    report = price_series.price_rolling_stats(
        history({0: [1, 2], 6: [9], 7: [5], 30: [8]})
    )
    assert values(
        report, "search_date", "count_7d", "mean_7d", "median_7d", "min_30d"
    ) == [
        (day(0), 2, 1.5, 1.5, 1),
        (day(6), 3, 4, 2, 1),
        (day(7), 2, 7, 7, 1),
        (day(30), 1, 8, 8, 5),
    ]


def test_price_rollup():
    df = history({0: [1], 6: [3]}).union(
        products(product(8, search_terms="desk", id="L2"))
    )
    assert values(
        price_series.price_rollup(df)
        .filter(f"week_start = '{day(0)}'")
        .drop("week_start"),
        "*",
    ) == [
        ("all", None, None, 3, 2, 1, 4, 3, 1),
        ("category", "x", None, 3, 2, 1, 4, 3, 1),
        ("search", "x", "desk", 1, 1, 1, 8, 8, 8),
        ("search", "x", "lamp", 2, 1, 1, 2, 2, 1),
    ]


def test_price_trends():
    report = price_series.price_trends(history({0: [10], 15: [20], 45: [80], 50: [0]}))
    assert values(report, "*") == [("lamp", 3, day(0), day(45), approx(4), approx(80))]


def test_record_low_alerts():
    df = history({-9: [1], 0: [10], 1: [9], 2: [9], 3: [0, 8, 7, 12]})
    alerts = price_series.record_low_alerts(df, days=5, min_history_dates=2)
    assert values(alerts, "*") == [(day(3), "lamp", "L1", 7, 9, 3)]


def test_cheapest_offers():
    samples = [("a", 12), ("b", 11), ("a", 10), ("c", 11), ("d", 12), (None, 10)]
    df = listings(
        *(result(price, id=listing_id) for listing_id, price in samples),
        result(9, id="e", condition="used"),
    )
    report = offers.cheapest_offers(df, watchlist(entry(), entry()))
    assert values(report, "place", "id", "pos", "price") == [
        (1, "a", 2, 10),
        (2, "b", 1, 11),
        (3, "c", 3, 11),
    ]


def test_discount_audit():
    discounts = [(0, 100, 120), (1, 80, 100), (2, 80, 101), (3, 80, 80), (40, 70, 80)]
    df = listings(
        *(
            result(price, original_price=original, search_date=day(n))
            for n, price, original in discounts
        )
    )
    assert values(
        offers.discount_audit(df), "search_date", "highest_before", "verdict"
    ) == [
        (day(0), None, "unknown"),
        (day(1), 100, "supported"),
        (day(2), 100, "inflated"),
        (day(40), None, "unknown"),
    ]


def test_perk_premiums():
    next_day = {"search_date": day(1)}
    first_day_results = result(10), result(15, free=True), result(5, condition="used")
    df = listings(
        *first_day_results, result(10, **next_day), result(25, free=True, **next_day)
    )
    assert values(offers.perk_premiums(df), "*") == [
        ("lamp", "free_shipping", 2, 2),
        ("lamp", "used", 1, 0.4),
    ]


def test_seller_scorecard():
    desk = product(5, seller_id="b", id="L3", search_terms="desk", search_date=day(2))
    df = products(
        product(10, seller_id="a"),
        product(30, seller_id="b", id="L2"),
        desk,
        product(0, seller_id="c"),
    )
    assert values(sellers.seller_scorecard(df), "*") == [
        ("a", 1, 1, 1, 1, 0.5, day(0), day(0)),
        ("b", 2, 2, 2, 1, 1.25, day(0), day(2)),
    ]


def test_seller_concentration():
    df = products(
        *(
            product(seller_id=seller, id=listing)
            for seller, listing in ["b1", "b2", "b2", "a3", "a4", "c5"]
        )
    )
    assert values(sellers.seller_concentration(df), "*") == [
        (day(0), "lamp", 5, 3, "a", 0.4, approx(9 / 25))
    ]


def test_regional_prices():
    north = product(
        10,
        address_state_id="N",
        seller_id="a",
        seller_reputation=None,
        shipping_free=True,
    )
    south = product(30, address_state_id="S", seller_reputation=None)
    assert values(sellers.regional_prices(products(north, south)), "*") == [
        (region, reputation, *metrics)
        for region, metrics in [
            ("N", (1, 1, 0.5, 1)),
            ("S", (1, 1, 1.5, 0)),
            (None, (2, 2, 1, 0.5)),
        ]
        for reputation in ("unrated", None)
    ]


def test_bars_resampled():
    first_week = (
        stored_bar(0, 10),
        stored_bar(0, 10),
        stored_bar(1, 14, dividend=1),
        stored_bar(4, 12),
    )
    bars = stored_bars(*first_week, stored_bar(7, 9))
    assert values(stocks.bars_resampled(bars).drop("symbol"), "*") == [
        ("month", day(-2), 10, 14, 9, 9, 400, 1, 4),
        ("week", day(0), 10, 14, 10, 12, 300, 1, 3),
        ("week", day(7), 9, 9, 9, 9, 100, 0, 1),
    ]
