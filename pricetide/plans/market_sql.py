"""DuckDB SQL equivalents of ``plans.market``."""

from pricetide.plans.common_sql import CLEANED_LISTINGS, RELATIVE_PRICES

CHEAPEST_OFFERS = f"""
WITH {CLEANED_LISTINGS},
offers AS (
    SELECT * FROM survivors WHERE id IS NOT NULL AND price > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY search_date, search_terms, id ORDER BY price, pos)
)
SELECT search_date, search_terms,
    (row_number() OVER (PARTITION BY search_date, search_terms ORDER BY price, pos))::INT AS place,
    pos, id, title, price, seller_id
FROM offers QUALIFY place <= 3
"""

LISTING_CHURN = """
WITH runs AS (
    SELECT search_date, search_terms, list(DISTINCT id) AS ids FROM raw_listings WHERE id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(ids) OVER search, []) AS previous,
        coalesce(flatten(list(ids) OVER (search ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM runs WINDOW search AS (PARTITION BY search_terms ORDER BY search_date)
)
SELECT search_date, search_terms, len(ids) AS n_listings, len(ids) - len(list_intersect(ids, ever)) AS n_new,
    len(list_intersect(ids, previous)) AS n_stayed, len(list_intersect(ids, ever)) - n_stayed AS n_returned,
    len(previous) - n_stayed AS n_gone
FROM compared
"""

DISCOUNT_AUDIT = """
WITH priced AS (SELECT id, search_date, price, original_price FROM raw_listings WHERE id IS NOT NULL AND price > 0),
claims AS (
    SELECT * FROM priced WHERE original_price > price
    QUALIFY 1 = row_number() OVER (PARTITION BY id, search_date ORDER BY price, original_price DESC)
),
compared AS (
    SELECT *, (
        SELECT max(price) FROM priced p WHERE p.id = c.id AND c.search_date - p.search_date BETWEEN 1 AND 30
    ) AS highest_before
    FROM claims c
)
SELECT *, CASE WHEN highest_before IS NULL THEN 'unknown' WHEN highest_before >= original_price THEN 'supported'
    ELSE 'inflated' END AS verdict
FROM compared
"""

PERK_PREMIUMS = """
WITH sides AS (
    SELECT search_date, search_terms, price, unnest(['free_shipping', 'interest_free', 'used']) AS trait,
        unnest([
            CASE WHEN condition = 'new' THEN shipping.free_shipping END,
            CASE WHEN condition = 'new' THEN installments.rate = 0 END,
            CASE WHEN condition IN ('new', 'used') THEN condition = 'used' END]) AS has_trait
    FROM raw_listings WHERE price > 0
),
daily AS (
    SELECT search_date, search_terms, trait,
        median(price) FILTER (has_trait) / median(price) FILTER (NOT has_trait) AS ratio
    FROM sides GROUP BY ALL
)
SELECT search_terms, trait, count(*) AS n_dates, median(ratio) AS price_ratio
FROM daily WHERE ratio IS NOT NULL GROUP BY ALL
"""

ATTRIBUTE_PROFILE = """
WITH members AS (
    SELECT search_terms, id, price,
        unnest(map_entries(TRY_CAST(TRY_CAST(attributes AS JSON) AS MAP(VARCHAR, VARCHAR)))) AS member
    FROM stored_products
)
SELECT search_terms, member.key AS attribute_id, member.value AS attribute_value, count(*) AS n_rows,
    count(DISTINCT id) AS n_listings, median(price) AS median_price, min(price) AS min_price
FROM members WHERE member.value IS NOT NULL GROUP BY ALL
"""

TAG_PROFILE = f"""
WITH {RELATIVE_PRICES},
tagged AS (
    SELECT product_category, ratio, n_category,
        unnest(list_distinct(TRY_CAST(TRY_CAST(tags AS JSON) AS VARCHAR[]))) AS tag
    FROM (SELECT *, count(*) OVER (PARTITION BY product_category) AS n_category FROM compared)
)
SELECT product_category, tag, count(*) AS n_rows, count(*) / max(n_category) AS share, median(ratio) AS relative_price
FROM tagged GROUP BY ALL
"""

SELLER_SCORECARD = f"""
WITH {RELATIVE_PRICES}
SELECT seller_id, count(DISTINCT id) AS n_listings, count(DISTINCT search_terms) AS n_searches,
    count(DISTINCT (search_date, search_terms)) AS n_markets,
    count(DISTINCT (search_date, search_terms)) FILTER (is_cheapest) AS n_cheapest,
    median(ratio) AS relative_price, min(search_date) AS first_date, max(search_date) AS last_date
FROM compared GROUP BY ALL
"""

SELLER_CONCENTRATION = """
WITH sellers AS (
    SELECT search_date, search_terms, seller_id, count(DISTINCT id) AS n,
        n / sum(n) OVER (PARTITION BY search_date, search_terms) AS share
    FROM stored_products GROUP BY search_date, search_terms, seller_id
)
SELECT search_date, search_terms, sum(n)::BIGINT AS n_offers, count(*) AS n_sellers,
    first(seller_id ORDER BY n DESC, seller_id) AS top_seller_id, max(share) AS top_share, sum(share * share) AS hhi
FROM sellers GROUP BY ALL
"""

REGIONAL_PRICES = f"""
WITH {RELATIVE_PRICES}
SELECT address_state_id, seller_reputation, count(*) AS n_rows, count(DISTINCT seller_id) AS n_sellers,
    median(ratio) AS relative_price, avg(shipping_free::INT) AS free_shipping_share
FROM (SELECT * REPLACE (coalesce(seller_reputation, 'unrated') AS seller_reputation) FROM compared)
GROUP BY CUBE (address_state_id, seller_reputation) HAVING n_rows > 0
"""

_SHARED_LISTINGS = """
members AS (
    SELECT *, count(*) OVER (PARTITION BY search_terms) AS n
    FROM (SELECT DISTINCT search_terms, id FROM raw_listings WHERE id IS NOT NULL)
),
links AS (
    SELECT a.search_terms AS search_a, b.search_terms AS search_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared
    FROM members a JOIN members b USING (id) GROUP BY ALL
)"""

SEARCH_OVERLAP = f"""
WITH {_SHARED_LISTINGS}
SELECT *, n_shared / (n_a + n_b - n_shared) AS jaccard FROM links WHERE search_a < search_b
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_SHARED_LISTINGS},
reached AS (
    SELECT DISTINCT search_terms, search_terms AS other FROM raw_listings
    UNION SELECT search_terms, search_b FROM reached JOIN links ON other = search_a
)
SELECT search_terms, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL
"""

TOP_SELLERS = """
SELECT seller.id AS seller_id, count(*) AS n_rows FROM raw_listings WHERE seller.id IS NOT NULL
GROUP BY ALL ORDER BY n_rows DESC, seller_id LIMIT 20
"""
