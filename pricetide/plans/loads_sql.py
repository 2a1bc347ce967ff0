"""DuckDB SQL equivalents of ``plans.loads``."""

from pricetide.plans.common_sql import CLEANED_LISTINGS, PRICE_STATISTICS, PRODUCT_CELLS

PRICE_HISTORY_BACKFILL = f"""
WITH {CLEANED_LISTINGS},
batches AS (SELECT search_date, count(*) AS n, count(DISTINCT search_terms) AS searches FROM survivors GROUP BY ALL),
held AS (SELECT search_date, count(*) AS n_held FROM stored_products GROUP BY ALL)
SELECT 'products' AS target, search_date, n AS batch_rows, if(n_held IS NULL, 'loaded', 'skipped') AS outcome,
    coalesce(n_held, n) AS table_rows
FROM batches LEFT JOIN held USING (search_date)
UNION ALL SELECT 'summary', search_date, searches, 'loaded', searches FROM batches
"""

GUARDED_APPEND = f"""
WITH {CLEANED_LISTINGS},
batches AS (
    SELECT date_trunc('week', search_date)::DATE AS week_start, count(*) AS batch_rows,
        count(DISTINCT search_date) FILTER (search_date IN (SELECT search_date FROM stored_products)) AS overlap_dates
    FROM survivors GROUP BY ALL
),
held AS (SELECT date_trunc('week', search_date)::DATE AS week_start, count(*) AS n FROM stored_products GROUP BY ALL)
SELECT week_start, batch_rows, overlap_dates, if(overlap_dates = 0, 'loaded', 'skipped') AS outcome,
    coalesce(n, 0) + if(overlap_dates = 0, batch_rows, 0) AS table_rows
FROM batches LEFT JOIN held USING (week_start)
"""

APPEND_NEW_KEYS = f"""
WITH {CLEANED_LISTINGS},
offered AS (
    SELECT search_date, search_terms, count(*) AS n_offered, count(*) - count(id) AS n_rejected,
        count(is_held) AS n_duplicate, count(id) - count(is_held) AS n_appended
    FROM survivors LEFT JOIN (SELECT DISTINCT search_date, search_terms, id, true AS is_held FROM stored_products)
        USING (search_date, search_terms, id)
    GROUP BY ALL
),
held AS (SELECT search_date, search_terms, count(*) AS n FROM stored_products GROUP BY ALL)
SELECT offered.*, n_appended + coalesce(n, 0) AS table_rows
FROM offered LEFT JOIN held USING (search_date, search_terms)
"""

REPLACE_SEARCH_DAYS = f"""
WITH {CLEANED_LISTINGS}
SELECT search_date, search_terms, true AS replaced, count(*) AS n_rows, sum(price) AS price_sum
FROM survivors GROUP BY ALL
UNION ALL
SELECT search_date, search_terms, false, count(*), sum(price)
FROM stored_products ANTI JOIN pairs USING (search_date, search_terms) GROUP BY ALL
"""

VALIDATED_PRODUCT_LOAD = f"""
WITH {CLEANED_LISTINGS}, checked AS (SELECT * FROM products), {PRODUCT_CELLS}
SELECT entry_id, search_date, pos, id,
    coalesce(string_agg(column_name, ',' ORDER BY column_name)
        FILTER (required AND cell IS NULL OR strlen(cell) > max_bytes), '') AS broken_columns,
    if(broken_columns = '', 'table', 'quarantine') AS destination
FROM cells GROUP BY entry_id, search_date, pos, id
"""

REPAIR_DOUBLE_LOADS = """
SELECT search_date, search_terms, rows_before, rows_after, median_before, median_after
FROM (
    SELECT search_date, search_terms, count(*) AS rows_before, median(price) AS median_before
    FROM stored_products GROUP BY ALL
) JOIN (
    SELECT search_date, search_terms, count(*) AS rows_after, median(price) AS median_after
    FROM (SELECT DISTINCT * FROM stored_products) GROUP BY ALL
) USING (search_date, search_terms)
"""

WAREHOUSE_TABLE_LAYOUT = """
SELECT 'products' AS table_name, search_date AS row_date, count(*) AS n_rows, count(DISTINCT search_terms) AS n_keys
FROM stored_products GROUP BY ALL
UNION ALL
SELECT 'summary', search_date, count(DISTINCT search_terms), count(DISTINCT search_terms)
FROM stored_products GROUP BY ALL
UNION ALL
SELECT 'bars', bar_date, count(DISTINCT symbol), count(DISTINCT symbol) FROM stored_bars GROUP BY ALL
"""

SQL_WAREHOUSE_LOAD = f"""
SELECT search_date, search_terms, {PRICE_STATISTICS}, count(*) AS product_rows FROM stored_products GROUP BY ALL
"""

LISTING_PRICE_VERSIONS = """
WITH daily AS (
    SELECT id, search_date, min(price) AS price FROM raw_listings
    WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY search_date)
),
versions AS (
    SELECT id, (row_number() OVER listing)::INT AS version, price, search_date AS valid_from,
        lead(search_date) OVER listing AS valid_to
    FROM starts WINDOW listing AS (PARTITION BY id ORDER BY search_date)
)
SELECT v.id, version, v.price, valid_from, max(search_date) AS last_seen, valid_to, count(*) AS n_dates
FROM daily d ASOF JOIN versions v ON d.id = v.id AND d.search_date >= v.valid_from GROUP BY ALL
"""

SELLER_DIRECTORY_MERGE = """
WITH sightings AS (
    SELECT seller_id, seller_nickname, seller_reputation, address_state_name, search_date, 0 AS is_raw
    FROM stored_products
    UNION ALL
    SELECT seller.id::VARCHAR, seller.nickname, seller.seller_reputation.level_id, address.state_name, search_date, 1
    FROM raw_listings WHERE seller.id IS NOT NULL
)
SELECT seller_id, seller_nickname, seller_reputation, address_state_name,
    min(search_date) OVER (PARTITION BY seller_id) AS first_date, search_date AS last_date
FROM sightings
QUALIFY 1 = row_number() OVER (
    PARTITION BY seller_id ORDER BY search_date DESC, is_raw DESC, seller_nickname DESC NULLS LAST,
        seller_reputation DESC NULLS LAST, address_state_name DESC NULLS LAST)
"""

RELABEL_PRODUCT_HISTORY = """
WITH fit AS (
    SELECT search_terms, list([product_category, product_name] ORDER BY entry_id) AS labels FROM watchlist
    WHERE strlen(product_category) <= 50 AND strlen(product_name) <= 100 GROUP BY ALL
),
judged AS (
    SELECT search_terms, search_date, list_contains(labels, [product_category, product_name]) IS FALSE AS changes,
        CASE WHEN changes THEN labels[1] ELSE [product_category, product_name] END AS final
    FROM stored_products LEFT JOIN fit USING (search_terms)
)
SELECT search_terms, final[1] AS product_category, final[2] AS product_name, count(*) AS n_rows,
    count(*) FILTER (changes) AS n_relabelled, min(search_date) AS first_date, max(search_date) AS last_date
FROM judged GROUP BY ALL
"""
