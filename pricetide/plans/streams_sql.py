"""DuckDB SQL queries that reproduce the final output tables of ``plans.streams``."""

from pricetide.plans.common_sql import FETCHED_LISTINGS, LATEST_BARS, USABLE_PAGES
from pricetide.plans.prices_sql import PRICE_ANALYSIS

STREAM_PRICE_HISTORY = PRICE_ANALYSIS

STREAM_EXTRACT_LISTINGS = f"""
WITH {FETCHED_LISTINGS} SELECT search_date, search_terms, pos, fetch_id, id, title, price FROM listings
"""

STREAM_DAILY_BARS = f"WITH {LATEST_BARS} SELECT * FROM latest_bars"

STREAM_LATEST_OFFERS = """
SELECT id, search_date AS last_date, search_terms, title, price, min(search_date) OVER listing AS first_date,
    count(*) OVER listing AS n_sightings, min(price) OVER listing AS lowest_price
FROM raw_listings WHERE id IS NOT NULL WINDOW listing AS (PARTITION BY id)
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY search_date DESC, search_terms, pos)
"""

STREAM_FETCH_HEALTH = f"""
WITH {USABLE_PAGES}
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS n_responses,
    count(*) FILTER (usable) AS n_ok, count(*) FILTER (status = 200 AND NOT usable) AS n_bad_body,
    count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (coalesce(status, 0) NOT IN (200, 429)) AS n_failed
FROM responses, unnest([0, 15, 30, 45]) AS u(back) GROUP BY ALL
"""

STREAM_PRICE_DROPS = """
WITH daily AS (
    SELECT id, search_date, min(price) AS price FROM raw_listings
    WHERE id IS NOT NULL AND condition = 'new' AND price > 0 GROUP BY ALL
)
SELECT d.*, p.search_date AS previous_date, p.price AS previous_price
FROM daily d ASOF JOIN daily p ON d.id = p.id AND d.search_date > p.search_date
WHERE 0.9 * p.price - d.price > 1e-6
"""
