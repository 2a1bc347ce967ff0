"""DuckDB SQL equivalents of the queries in ``plans.stocks``."""

from pricetide.plans.common_sql import LATEST_BARS, VALID_BARS

FETCH_DAILY_SERIES = f"""
WITH {VALID_BARS}
SELECT symbol, status, strlen(body) AS body_bytes,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status != 200 THEN 'failed'
        WHEN json_type(members) = 'OBJECT' THEN 'ok' ELSE 'no_series' END AS outcome,
    CASE WHEN outcome = 'ok' THEN len(json_keys(members)) END AS n_bars
FROM tickers
    LEFT JOIN (SELECT * FROM series QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol)) USING (symbol)
"""

DAILY_BARS = f"""
WITH {VALID_BARS}
SELECT payload_id, symbol, bar_id, v[1]::DOUBLE AS open, v[2]::DOUBLE AS high, v[3]::DOUBLE AS low,
    v[4]::DOUBLE AS close, v[5]::DOUBLE AS adj_close, v[6]::BIGINT AS volume, v[7]::DOUBLE AS dividend_amount,
    v[8]::DOUBLE AS split_coef, bar_date AS date
FROM valid_bars
"""

REJECTED_BARS = f"""
WITH {VALID_BARS}
SELECT payload_id, symbol, bar_id, day AS key,
    CASE WHEN TRY_CAST(day AS DATE)::VARCHAR IS DISTINCT FROM day THEN 'bad_date'
        WHEN len(v) = 8 THEN 'bad_number' ELSE 'wrong_value_count' END AS reason
FROM members ANTI JOIN valid_bars USING (payload_id, bar_id)
UNION ALL
SELECT payload_id, symbol, NULL, NULL,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status != 200 THEN 'failed' ELSE 'no_series' END
FROM series WHERE json_type(members) IS DISTINCT FROM 'OBJECT'
"""

LOAD_DAILY_BARS = f"""
WITH {LATEST_BARS}
SELECT * FROM latest_bars
UNION ALL BY NAME SELECT DISTINCT * FROM stored_bars ANTI JOIN latest_bars USING (symbol, bar_date)
"""

SQL_BAR_HISTORY_RUN = f"""
WITH series_payloads AS (
    FROM main.series_payloads SEMI JOIN tickers USING (symbol)
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol)
), {LATEST_BARS}
SELECT DISTINCT * FROM stored_bars
UNION ALL BY NAME SELECT * EXCLUDE (payload_id) FROM latest_bars ANTI JOIN stored_bars USING (symbol, bar_date)
"""

BAR_REVISIONS = f"""
WITH {VALID_BARS},
cells AS (
    SELECT symbol, bar_date, payload_id, unnest(v)::DOUBLE AS x,
        unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume', 'dividend_amount', 'split_coef']) AS field
    FROM valid_bars
)
SELECT symbol, bar_date, payload_id, field, lag(payload_id) OVER fetches AS previous_payload_id,
    lag(x) OVER fetches AS old_value, x AS new_value
FROM cells WINDOW fetches AS (PARTITION BY symbol, bar_date, field ORDER BY payload_id) QUALIFY old_value != new_value
"""

BAR_SANITY = """
SELECT DISTINCT symbol, bar_date, rule FROM (
    SELECT symbol, bar_date, high_price < low_price AS high_below_low,
        open_price < low_price OR open_price > high_price AS open_outside,
        close_price < low_price OR close_price > high_price AS close_outside,
        least(open_price, high_price, low_price, close_price, adj_close_price) <= 0 AS price_not_positive,
        volume < 0 AS negative_volume, dividend_amount < 0 AS negative_dividend, split_coef <= 0 AS bad_split
    FROM stored_bars
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (symbol, bar_date)))) WHERE broken
"""

BAR_GAPS = """
WITH bars AS (SELECT DISTINCT symbol, bar_date FROM stored_bars),
expected AS (
    SELECT symbol, max(bar_date) AS last_bar, unnest((SELECT list(DISTINCT bar_date) FROM bars)) AS day
    FROM bars GROUP BY symbol
)
SELECT e.symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days, bar_date = last_bar AS still_open
FROM expected e ASOF JOIN bars b ON e.symbol = b.symbol AND day >= bar_date
WHERE day > bar_date GROUP BY e.symbol, bar_date, last_bar
"""

_GROWTH = """
growing AS (
    SELECT symbol, bar_date, close_price::DOUBLE AS close,
        (close_price + dividend_amount)::DOUBLE * split_coef::DOUBLE
            / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS growth
    FROM (SELECT DISTINCT * FROM stored_bars) WHERE close_price > 0 AND split_coef > 0
)"""

BAR_PRICE_BREAKS = f"""
WITH {_GROWTH},
moves AS (
    SELECT *, greatest(growth, 1 / growth) AS size,
        (size > 1.4 AND growth * lead(growth) OVER history BETWEEN 0.9 AND 1.1) IS TRUE AS spikes
    FROM growing WHERE growth > 0 WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
),
judged AS (
    SELECT *, size > 1.4 AND lag(spikes) OVER (PARTITION BY symbol ORDER BY bar_date) IS NOT TRUE AS breaks,
        spikes OR NOT breaks AS steady
    FROM moves
)
SELECT symbol, bar_date, growth,
    CASE WHEN spikes THEN 'spike'
        WHEN lag(steady) OVER history IS NULL OR lead(steady) OVER history IS NULL THEN 'unconfirmed'
        WHEN lag(steady) OVER history AND lead(steady) OVER history AND list_min(list_transform(
            [1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100], lambda r: abs(size / r - 1))) <= 0.04
        THEN 'unrecorded_split' ELSE 'jump' END AS cause
FROM judged WINDOW history AS (PARTITION BY symbol ORDER BY bar_date) QUALIFY breaks
"""

BAR_INDICATORS = f"""
WITH {_GROWTH}
SELECT symbol, bar_date, growth,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_close_20,
    CASE WHEN count(growth) OVER recent = 20 THEN stddev_samp(growth) OVER recent END AS volatility_20
FROM growing WINDOW recent AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING)
"""

BARS_RESAMPLED = """
SELECT symbol, period, date_trunc(period, bar_date)::DATE AS period_start,
    first(open_price ORDER BY bar_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_date) AS close_price, sum(volume)::BIGINT AS volume,
    sum(dividend_amount)::DECIMAL(18,4) AS dividend_amount, count(*) AS n_bars
FROM (SELECT DISTINCT * FROM stored_bars), unnest(['week', 'month']) AS u(period) GROUP BY ALL
"""

BARS_BACK_ADJUSTED = """
WITH factors AS (
    SELECT *, coalesce(
        product(close_price::DOUBLE / ((close_price + dividend_amount)::DOUBLE * split_coef::DOUBLE))
            OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
    FROM (SELECT DISTINCT * FROM stored_bars) WHERE close_price > 0 AND split_coef > 0 AND dividend_amount >= 0
)
SELECT symbol, bar_date, factor, open_price * factor AS adj_open, high_price * factor AS adj_high,
    low_price * factor AS adj_low, close_price * factor AS adj_close
FROM factors
"""

BAR_DRAWDOWNS = f"""
WITH {_GROWTH},
wealthy AS (
    SELECT *, coalesce(product(growth) OVER (PARTITION BY symbol ORDER BY bar_date), 1) AS wealth FROM growing
),
ratios AS (SELECT *, wealth / max(wealth) OVER (PARTITION BY symbol ORDER BY bar_date) AS ratio FROM wealthy)
SELECT symbol, count(*) AS n_bars, arg_max(wealth, bar_date) AS final_wealth, worst_ratio,
    min(bar_date) FILTER (ratio - worst_ratio <= 1e-9) AS trough_date
FROM (SELECT *, min(ratio) OVER (PARTITION BY symbol) AS worst_ratio FROM ratios) GROUP BY ALL
"""

SYMBOL_BETAS = f"""
WITH {_GROWTH},
beside AS (SELECT *, avg(growth) OVER (PARTITION BY bar_date) AS market FROM growing WHERE growth IS NOT NULL)
SELECT symbol, count(*) AS n_days,
    CASE WHEN min(market) < max(market) THEN regr_slope(growth, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(growth) < max(growth) THEN corr(growth, market) END AS correlation
FROM beside GROUP BY ALL HAVING n_days >= 20
"""
