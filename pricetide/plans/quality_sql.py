"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from pricetide.plans.common_sql import (
    CLEANED_LISTINGS,
    FLAT_COLUMNS,
    PRODUCT_CELLS,
    RELATIVE_PRICES,
    SAVED_LISTINGS,
    VALID_BARS,
)

LOADED_DATES = """
WITH days AS (
    SELECT unnest(generate_series(min(search_date), max(search_date), INTERVAL 1 DAY))::DATE AS day FROM stored_products
),
runs AS (SELECT search_date, search_terms, count(*) AS n FROM stored_products GROUP BY ALL)
SELECT day AS search_date,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM runs WHERE search_date = day) AS n_rows,
    (SELECT count(*) FROM runs WHERE search_date = day) AS n_searches,
    (SELECT count(DISTINCT search_terms) FROM runs
        WHERE search_date < day AND search_terms IN (SELECT search_terms FROM watchlist)
            AND search_terms NOT IN (SELECT search_terms FROM runs WHERE search_date = day)) AS n_absent
FROM days
"""

LATE_ARRIVALS = """
SELECT search_date, days_late, count(*) AS n_rows, count(DISTINCT search_terms) AS n_searches,
    max(share) AS complete_share
FROM (
    SELECT search_date, search_terms, (landed_at::DATE - search_date)::INT AS days_late,
        cume_dist() OVER (PARTITION BY search_date ORDER BY landed_at::DATE) AS share
    FROM raw_listings
)
GROUP BY ALL
"""

SEARCH_WORD_COVERAGE = """
WITH worded AS (
    SELECT search_terms, list_distinct(list_filter(split(lower(search_terms), ' '), lambda w: w != '')) AS words,
        list_filter(words, lambda w: contains(lower(title), w)) AS present
    FROM raw_listings
)
SELECT search_terms, word, count(*) AS n_rows, count(*) FILTER (list_contains(present, word)) AS n_with_word,
    count(*) FILTER (len(present) = len(words)) AS n_with_all
FROM worded, unnest(words) AS u(word) GROUP BY ALL
"""

PRODUCT_CONTRACT_VIOLATIONS = f"""
WITH {SAVED_LISTINGS},
checked AS (
    SELECT * REPLACE (to_json(tags) AS tags, to_json(attributes) AS attributes)
    FROM listings JOIN watchlist USING (search_terms)
),
{PRODUCT_CELLS}
SELECT column_name, 'not_null' AS rule, count(*) - count(cell) AS n_rows FROM cells WHERE required GROUP BY ALL
UNION ALL
SELECT column_name, 'max_bytes', count(*) FILTER (strlen(cell) > max_bytes) FROM cells WHERE max_bytes > 0 GROUP BY ALL
"""

BAR_CONTRACT_VIOLATIONS = f"""
WITH {VALID_BARS},
cells AS (
    SELECT unnest(v)::DECIMAL(38,12) AS exact,
        unnest(['open_price', 'high_price', 'low_price', 'close_price', 'adj_close_price', 'volume',
            'dividend_amount', 'split_coef']) AS column_name,
        unnest([1000, 1000, 1000, 1000, 1000, 2147483648, 10, 1]) AS ceiling
    FROM valid_bars
),
judged AS (
    SELECT *, abs(round(exact, 3)) < ceiling OR column_name = 'volume' AND exact = -ceiling AS fits FROM cells
)
SELECT column_name, 'overflow' AS rule, count(*) FILTER (NOT fits) AS n_rows FROM judged GROUP BY ALL
UNION ALL
SELECT column_name, 'rounded', count(*) FILTER (fits AND round(exact, 3) != exact) FROM judged GROUP BY ALL
"""

PRIMARY_KEY_VIOLATIONS = """
WITH keys AS (
    SELECT 'raw_listings' AS table_name, search_terms AS key_name, search_date AS key_date, id AS key_id
    FROM raw_listings WHERE id IS NOT NULL
    UNION ALL SELECT 'stored_products', search_terms, search_date, id FROM stored_products
    UNION ALL SELECT 'stored_bars', symbol, bar_date, NULL FROM stored_bars
    UNION ALL SELECT 'watchlist', search_terms, NULL, NULL FROM watchlist WHERE search_terms IS NOT NULL
)
SELECT *, count(*) AS n_rows FROM keys GROUP BY ALL HAVING n_rows > 1
"""

COLUMN_COMPLETENESS = f"""
WITH {SAVED_LISTINGS},
counts AS (
    SELECT search_date, count(*) AS n_rows, count(COLUMNS(* EXCLUDE search_date))
    FROM (SELECT search_date, {FLAT_COLUMNS} FROM listings) GROUP BY search_date
)
SELECT search_date, column_name,
    CASE WHEN column_name IN ('price', 'original_price', 'installments_rate') THEN 'double'
        WHEN column_name IN ('shipping_pick_up', 'shipping_free') THEN 'boolean'
        WHEN column_name = 'installments_quantity' THEN 'int' WHEN column_name = 'seller_id' THEN 'bigint'
        WHEN column_name = 'tags' THEN 'array<string>' WHEN column_name = 'attributes' THEN 'map<string,string>'
        ELSE 'string' END AS data_type,
    n_rows, n_filled
FROM counts UNPIVOT (n_filled FOR column_name IN ({FLAT_COLUMNS}))
"""

DESCRIBE_NUMERIC = """
WITH cells AS (
    SELECT search_date, search_terms,
        unnest(['price', 'original_price', 'installments_quantity', 'installments_rate']) AS column_name,
        unnest([price, original_price, installments_quantity, installments_rate]) AS x
    FROM stored_products
)
SELECT search_date, search_terms, column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM cells GROUP BY ALL
"""

PRICE_FENCES = f"""
WITH {CLEANED_LISTINGS},
fenced AS (SELECT *, centre - 2 * deviation AS low, centre + 2 * deviation AS high FROM candidates)
SELECT search_date, entry_id, search_terms, count(*) AS n_prices, min(centre) AS median, min(deviation) AS std,
    min(low) AS lower_bound, min(high) AS upper_bound,
    count(*) FILTER (price < low - 1e-6) AS n_below, count(*) FILTER (price > high + 1e-6) AS n_above
FROM fenced WHERE price IS NOT NULL GROUP BY ALL
"""

FILTER_FUNNEL = f"""
WITH {CLEANED_LISTINGS},
charged AS (
    SELECT search_date, entry_id, search_terms,
        list_position([not_new, has_keyword, cheap_free_shipping, interest_free, true], true) AS rule
    FROM pairs
),
kept AS (SELECT search_date, entry_id, count(*) AS n FROM survivors GROUP BY ALL)
SELECT search_date, entry_id, search_terms, count(*) AS n_input, count(*) FILTER (rule = 1) AS n_not_new,
    count(*) FILTER (rule = 2) AS n_keyword, count(*) FILTER (rule = 3) AS n_free_shipping,
    count(*) FILTER (rule = 4) AS n_interest_free, count(*) FILTER (rule = 5) - coalesce(max(n), 0) AS n_outlier,
    coalesce(max(n), 0) AS n_kept
FROM charged LEFT JOIN kept USING (search_date, entry_id) GROUP BY ALL
"""

KEYWORD_IMPACT = """
WITH keywords AS (
    SELECT entry_id, search_terms, list_distinct(keywords) AS all_keywords, unnest(list_distinct(keywords)) AS keyword
    FROM watchlist
),
tried AS (
    SELECT entry_id, keyword, pos, price, regexp_matches(lower(title), keyword) AS matched,
        len(list_filter(all_keywords, lambda k: regexp_matches(lower(title), k))) AS n_matching
    FROM keywords LEFT JOIN (SELECT * FROM raw_listings WHERE condition = 'new') USING (search_terms)
)
SELECT entry_id, keyword, count(pos) AS n_rows, count(*) FILTER (matched) AS n_matched,
    count(*) FILTER (matched AND n_matching = 1) AS n_alone, median(price) FILTER (matched) AS matched_median
FROM tried GROUP BY ALL
"""

KEYWORD_SUGGESTIONS = rf"""
WITH {RELATIVE_PRICES}
SELECT search_terms, word, count(DISTINCT id) AS n_listings, median(ratio) AS price_ratio,
    price_ratio >= 1.3 AS suggested
FROM compared, unnest(list_distinct(regexp_split_to_array(lower(title), '[ \t\r\n]'))) AS u(word)
WHERE word != '' GROUP BY search_terms, word HAVING n_listings >= 2
"""

RULE_SENSITIVITY = f"""
WITH {CLEANED_LISTINGS},
tried AS (
    SELECT search_date, search_terms, entry_id, price, threshold,
        NOT (not_new OR has_keyword OR interest_free OR coalesce(shipping_free AND price < threshold, false)) AS passes
    FROM pairs, unnest([4000, 8000, 16000]) AS u(threshold)
),
fenced AS (
    SELECT *, abs(price - median(price) FILTER (passes) OVER setting) AS distance,
        stddev_samp(price) FILTER (passes) OVER setting AS deviation
    FROM tried WINDOW setting AS (PARTITION BY search_date, entry_id, threshold)
),
judged AS (
    SELECT *, passes AND (distance > width * deviation + 1e-6) IS NOT TRUE AS kept
    FROM fenced, unnest([1, 2, 3]) AS u(width)
)
SELECT search_terms, threshold, width, count(*) FILTER (kept) AS n_kept, avg(price) FILTER (kept) AS mean_price
FROM judged GROUP BY ALL
"""

ITERATED_PRICE_FENCE = """
WITH RECURSIVE passes AS (
    SELECT search_date, search_terms, count(*) AS n_start, 0 AS rounds, list(price) AS kept
    FROM raw_listings WHERE condition = 'new' AND price IS NOT NULL GROUP BY search_date, search_terms
    UNION ALL
    SELECT search_date, search_terms, n_start, rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda p: abs(p - centre) <= 2 * deviation + 1e-6) AS inside
        FROM (SELECT *, list_median(kept) AS centre, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE len(kept) > 1 AND len(inside) < len(kept)
)
SELECT search_date, search_terms, n_start, len(kept) AS n_kept, rounds, list_median(kept) AS median,
    list_min(kept) AS min, list_max(kept) AS max
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY search_date, search_terms)
"""
