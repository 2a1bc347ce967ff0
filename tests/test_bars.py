import pytest

from pricetide.analytics import stocks
from tests.builders import bar, day, payload, payloads, stored_bar, stored_bars, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("limit", [100, 2])
def test_revisions_compare_numerically_with_previous_valid_bar(hot_above, limit):
    hot_above(limit)
    payloads_df = payloads(
        *(
            payload(n, {"2025-03-03": bar(c)})
            for n, c in enumerate(["1", "1.00", "x", "2", "2", "1"])
        )
    )
    changes = values(
        stocks.bar_revisions(payloads_df),
        "payload_id",
        "field",
        "previous_payload_id",
        "old_value",
        "new_value",
    )
    assert changes == [(3, "close", 1, 1, 2), (5, "close", 4, 2, 1)]


def test_gaps_count_trading_days_only():
    days_by_symbol = {
        "ALL": (0, 1, 2, 7, 8),
        "HOLE": (0, 0, 8),
        "LATE": (7, 8),
        "GONE": (0, 1),
    }
    bars = stored_bars(
        *(
            stored_bar(n, 1, symbol)
            for symbol in days_by_symbol
            for n in days_by_symbol[symbol]
        )
    )
    assert values(stocks.bar_gaps(bars), "*") == [
        ("GONE", day(2), day(8), 3, True),
        ("HOLE", day(1), day(7), 3, False),
    ]


def test_splits_and_dividends_do_not_count_as_losses():
    bars = stored_bars(
        stored_bar(0, 100),
        stored_bar(1, 50, split=2),
        stored_bar(1, 50, split=2),
        stored_bar(2, 0),
        stored_bar(3, 40, dividend=10),
        stored_bar(4, 20),
        stored_bar(5, 60),
    )
    assert values(stocks.bar_drawdowns(bars), "*") == [("ACME", 5, 1.5, 0.5, day(4))]
    adjusted = stocks.bars_back_adjusted(bars).orderBy("bar_date").collect()
    assert [row.adj_close for row in adjusted] == pytest.approx([40, 40, 40, 20, 60])
    assert values(stocks.bar_rule_violations(bars), "bar_date", "rule") == [
        (day(2), "price_not_positive")
    ]


def test_price_breaks_distinguish_spikes_from_unrecorded_splits():
    closes = [90, 900, 91, 30, 31, 54, 47]
    bars = stored_bars(
        *(stored_bar(n, close) for n, close in enumerate(closes)),
        stored_bar(7, 23, split=2)
    )
    breaks = values(stocks.bar_price_breaks(bars), "bar_date", "cause")
    assert breaks == [(day(1), "spike"), (day(3), "unrecorded_split"), (day(5), "jump")]


@pytest.mark.parametrize(
    "closes, cause",
    [
        ([75, 75, 10, 10], "jump"),
        ([30, 30, 20.2, 20], "unrecorded_split"),
        ([100, 10, 10, 10], "unconfirmed"),
        ([10, 10, 10, 100], "unconfirmed"),
    ],
)
def test_split_detection_requires_common_ratio_and_surrounding_bars(closes, cause):
    bars = stored_bars(*(stored_bar(n, close) for n, close in enumerate(closes)))
    assert values(stocks.bar_price_breaks(bars), "cause") == [cause]


def test_constant_returns_have_zero_volatility_and_null_correlation():
    flat_bars = [stored_bar(n, 10.1, "FLAT") for n in range(21)]
    volatile_bars = [stored_bar(n, 10 + n % 3, "MOVING") for n in range(21)]
    assert (
        values(stocks.bar_indicators(stored_bars(*flat_bars)), "volatility_20")
        == [0.0] + [None] * 20
    )
    assert values(
        stocks.symbol_betas(stored_bars(*flat_bars)), "beta", "correlation"
    ) == [(None, None)]
    betas = values(
        stocks.symbol_betas(stored_bars(*flat_bars, *volatile_bars)),
        "beta",
        "correlation",
    )
    assert betas == [(0, None), pytest.approx((2, 1))]
