"""Test that approximate aggregates stay within their documented error bounds of the exact values."""

import numpy as np
import pytest

from pricetide.analytics import sketches
from tests.builders import day, entry, listings, result, values, watchlist

pytestmark = pytest.mark.usefixtures("spark")

GROUPS = {
    "large": np.random.default_rng(5).lognormal(9, 0.4, 20_000).round(2),
    "copies": np.array([5.0] * 500 + [900.0]),
    "pair": np.array([1.0, 2.0]),
    "lone": np.array([0.0]),
}


@pytest.fixture(scope="module")
def rows(spark):
    results = (
        result(price, search_terms=name)
        for name in GROUPS
        for price in [*GROUPS[name], None]
    )
    return listings(
        *results, result(1e9, search_terms="lone", condition="used")
    ).checkpoint()


def is_near_median(value, prices):
    return max((prices < value).mean(), (prices > value).mean()) <= 0.51


def test_summary_is_exact_for_reported_centre(rows):
    group_by_entry_id = dict(enumerate(GROUPS, 1))
    actual = sketches.approx_price_analysis(
        rows, watchlist(*map(entry, GROUPS))
    ).collect()
    assert sorted(row.entry_id for row in actual) == list(group_by_entry_id)
    for row in actual:
        prices = GROUPS[group_by_entry_id[row.entry_id]]
        inliers = (
            prices[abs(prices - row.centre) <= 2 * prices.std(ddof=1) + 1e-6]
            if len(prices) > 1
            else prices
        )
        assert is_near_median(row.centre, prices) and is_near_median(
            row.median, inliers
        )
        assert (row.n_prices, row["count"], row.min) == (
            len(prices),
            len(inliers),
            inliers.min(),
        )
        assert row.mean == pytest.approx(inliers.mean())


def test_quantile_rank_error_is_within_one_percent(rows):
    actual = values(sketches.approx_price_quantiles(rows), "*")
    assert len(actual) == 5 * len(GROUPS)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[1]))
    for name, percentile, n_prices, price in actual:
        assert n_prices == len(GROUPS[name])
        assert 100 * (GROUPS[name] < price).mean() <= percentile + 1
        assert 100 * (GROUPS[name] <= price).mean() >= percentile - 1


def test_market_reach_counts_distinct_listings_per_period(spark):
    listings_df = spark.range(200_000).selectExpr(
        f"date_add(DATE'{day(5)}', int(id % 4)) AS search_date",
        "if(id % 11 = 0, NULL, string(id % 70001)) AS id",
        "if(id % 4 = 0, NULL, id % 997) AS seller_id",
    )
    listings_pdf = listings_df.toPandas()
    days_by_period = {("day", day(n)): [n] for n in range(5, 9)}
    days_by_period |= {
        ("week", day(0)): [5, 6],
        ("week", day(7)): [7, 8],
        ("all", day(5)): range(5, 9),
    }
    actual = sketches.approx_market_reach(listings_df).collect()

    assert sorted(row[:2] for row in actual) == sorted(days_by_period)
    for row in actual:
        period_pdf = listings_pdf[
            listings_pdf.search_date.isin(list(map(day, days_by_period[row[:2]])))
        ]
        assert row.n_rows == len(period_pdf)
        assert row.listings == pytest.approx(period_pdf.id.nunique(), rel=0.05, abs=2)
        assert row.sellers == pytest.approx(
            period_pdf.seller_id.nunique(), rel=0.05, abs=2
        )
