"""DuckDB SQL equivalents of ``plans.history``."""

from pricetide.plans.common_sql import DAILY_PRICES

PRICE_DAILY_CHANGE = f"""
WITH {DAILY_PRICES}
SELECT d.*, p.search_date AS previous_date, p.price AS previous_price,
    (d.search_date - p.search_date)::INT AS gap_days, d.price / nullif(p.price, 0) AS price_ratio
FROM daily d ASOF LEFT JOIN daily p ON d.search_terms = p.search_terms AND d.search_date > p.search_date
"""

PRICE_CALENDAR = f"""
WITH {DAILY_PRICES},
days AS (
    SELECT search_terms,
        unnest(generate_series(min(search_date), (SELECT max(search_date) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY search_terms
)
SELECT c.search_terms, day AS calendar_date, price, search_date AS observed_date, (day - search_date)::INT AS age_days
FROM days c ASOF JOIN daily d ON c.search_terms = d.search_terms AND day >= search_date
"""

PRICE_ROLLING_STATS = """
WITH earlier AS (
    SELECT d.search_date, d.search_terms, price, d.search_date - p.search_date AS age
    FROM (SELECT DISTINCT search_date, search_terms FROM stored_products) d JOIN stored_products p USING (search_terms)
    WHERE age BETWEEN 0 AND 29
)
SELECT search_date, search_terms, count(*) FILTER (age < 7) AS count_7d, avg(price) FILTER (age < 7) AS mean_7d,
    median(price) FILTER (age < 7) AS median_7d, min(price) AS min_30d
FROM earlier GROUP BY ALL
"""

PRICE_ROLLUP = """
SELECT date_trunc('week', search_date)::DATE AS week_start,
    ['search', 'category', NULL, 'all'][grouping(product_category, search_terms) + 1] AS level,
    product_category, search_terms, count(*) AS n_rows, count(DISTINCT id) AS n_listings,
    count(DISTINCT seller_id) AS n_sellers, avg(price) AS mean, median(price) AS median, min(price) AS min
FROM stored_products GROUP BY week_start, ROLLUP (product_category, search_terms)
"""

CATEGORY_PRICE_INDEX = """
WITH priced AS (SELECT * FROM stored_products WHERE price > 0),
categories AS (
    SELECT search_terms, first(product_category ORDER BY search_date DESC, product_category) AS category
    FROM priced GROUP BY ALL
),
items AS (
    SELECT category, search_terms, id, search_date, min(price) AS price,
        dense_rank() OVER (PARTITION BY category ORDER BY search_date) AS step
    FROM priced JOIN categories USING (search_terms) GROUP BY category, search_terms, id, search_date
),
links AS (
    SELECT n.category AS product_category, n.search_date, count(o.price) AS n_matched,
        coalesce(geomean(n.price / o.price), 1) AS link
    FROM items n LEFT JOIN items o ON n.search_terms = o.search_terms AND n.id = o.id AND n.step = o.step + 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY product_category ORDER BY search_date) AS price_index FROM links
"""

PRICE_TRENDS = f"""
WITH {DAILY_PRICES},
points AS (
    SELECT *, ln(price) AS y, search_date - max(search_date) OVER (PARTITION BY search_terms) AS x
    FROM daily WHERE price > 0
)
SELECT search_terms, count(*) AS n_dates, min(search_date) AS first_date, max(search_date) AS last_date,
    exp(30 * regr_slope(y, x)) AS factor_30d, exp(regr_intercept(y, x)) AS fitted_price
FROM points GROUP BY ALL HAVING n_dates >= 2
"""

RECORD_LOW_ALERTS = """
WITH offers AS (
    SELECT search_date, search_terms, id, min(price) AS price FROM stored_products WHERE price > 0 GROUP BY ALL
),
lows AS (SELECT search_date, search_terms, min(price) AS low FROM offers GROUP BY ALL),
history AS (
    SELECT d.search_date, search_terms, min(h.low) AS previous_low, count(*) AS history_dates
    FROM lows d JOIN lows h USING (search_terms) WHERE d.search_date - h.search_date BETWEEN 1 AND 30 GROUP BY ALL
)
SELECT * FROM offers JOIN history USING (search_date, search_terms) WHERE history_dates >= 7 AND price < previous_low
"""

PRICE_JUMPS = f"""
WITH {DAILY_PRICES}, positive AS (SELECT * FROM daily WHERE price > 0)
SELECT d.search_date, search_terms, d.price, median(e.price) AS usual_price, d.price / usual_price AS price_ratio
FROM positive d JOIN positive e USING (search_terms) WHERE d.search_date - e.search_date BETWEEN 1 AND 14
GROUP BY d.search_date, search_terms, d.price
HAVING count(*) >= 5
    AND (d.price > max(e.price) AND price_ratio > 1.15 OR d.price < min(e.price) AND price_ratio < 1 / 1.15)
"""

IMPLIED_EXCHANGE_RATES = """
WITH prices AS (
    SELECT date_trunc('week', search_date)::DATE AS week_start, search_terms, currency_id, median(price) AS price,
        count(*) AS n
    FROM raw_listings WHERE price > 0 AND currency_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, o.currency_id, m.currency_id AS main_currency, count(*) AS n_searches,
    median(m.price / o.price) AS rate
FROM prices o JOIN prices m USING (week_start, search_terms)
WHERE o.currency_id != m.currency_id
    AND m.currency_id = (SELECT currency_id FROM prices GROUP BY ALL ORDER BY sum(n) DESC, currency_id LIMIT 1)
GROUP BY ALL
"""
