"""DuckDB SQL equivalents of ``plans.prices``."""

from pricetide.plans.common_sql import (
    CLEANED_LISTINGS,
    FETCHED_LISTINGS,
    FLAT_COLUMNS,
    PRICE_STATISTICS,
    PRODUCT_COLUMNS,
    SAVED_LISTINGS,
    USABLE_PAGES,
)

_RUNS = """
runs AS (
    SELECT search_date, search_terms
    FROM (SELECT DISTINCT search_terms FROM watchlist WHERE search_terms IS NOT NULL),
        unnest((SELECT list(DISTINCT search_date) FROM search_pages)) AS u(search_date)
)"""

_REQUIRED_OFFSETS = "unnest(generate_series(0, CASE WHEN primary_results > 50 THEN primary_results ELSE 0 END, 50))"

FETCH_SEARCH_PAGES = f"""
WITH {USABLE_PAGES}, {_RUNS},
answers AS (
    SELECT * FROM responses QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY search_date, search_terms, page_offset)
),
requests AS (
    SELECT search_date, search_terms, {_REQUIRED_OFFSETS} AS page_offset
    FROM runs LEFT JOIN (SELECT * FROM answers WHERE page_offset = 0) USING (search_date, search_terms)
)
SELECT search_date, search_terms, page_offset,
    '/sites/MKT/search?q=' || replace(search_terms, ' ', '%20') || '&limit=50&offset=' || page_offset AS request_path,
    status, strlen(body) AS body_bytes
FROM requests LEFT JOIN answers USING (search_date, search_terms, page_offset)
"""

EXTRACT_LISTINGS = f"WITH {FETCHED_LISTINGS} SELECT search_date, search_terms, pos, {FLAT_COLUMNS} FROM listings"

PLANNED_PAGES = f"""
WITH {USABLE_PAGES}
SELECT search_date, search_terms, unnest(generate_series(50, primary_results, 50)) AS page_offset
FROM first_pages WHERE primary_results > 50
"""

UNUSABLE_RESPONSES = f"""
WITH {USABLE_PAGES}
SELECT search_date, search_terms, page_offset, fetch_id, status,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status != 200 THEN 'failed_status'
        WHEN json_type(document) = 'OBJECT' THEN 'not_a_result_page' ELSE 'malformed_body' END AS reason
FROM responses WHERE NOT usable
"""

METADATA_SNAPSHOTS = f"""
WITH {USABLE_PAGES}
SELECT search_date, search_terms, fetch_id, document ->> 'site_id' AS site_id, document ->> 'query' AS query,
    (document ->> '$.paging.total')::BIGINT AS total, primary_results,
    (document ->> '$.paging.offset')::BIGINT AS paging_offset, (document ->> '$.paging.limit')::BIGINT AS paging_limit
FROM first_pages
"""

SELECTED_SNAPSHOTS = f"WITH {SAVED_LISTINGS} SELECT search_date, search_terms, pos, {FLAT_COLUMNS} FROM listings"

CLEAN_LISTINGS = (
    f"WITH {CLEANED_LISTINGS} SELECT entry_id, pos, {PRODUCT_COLUMNS} FROM products"
)

PRICE_ANALYSIS = f"""
WITH {CLEANED_LISTINGS}
SELECT search_date, search_terms, {PRICE_STATISTICS} FROM survivors GROUP BY ALL ORDER BY search_date, search_terms
"""

FETCH_RECONCILIATION = f"""
WITH {FETCHED_LISTINGS},
logged AS (SELECT search_date, search_terms, count(*) AS n_responses FROM search_pages GROUP BY ALL),
announced AS (
    SELECT search_date, search_terms, (document ->> '$.paging.total')::BIGINT AS total, primary_results FROM first_pages
)
SELECT search_date, search_terms, n_responses, total, a.primary_results, count(pos) AS n_taken,
    count(DISTINCT id) AS n_distinct, count(*) FILTER (pos < a.primary_results) AS n_strict
FROM logged
    LEFT JOIN announced a USING (search_date, search_terms)
    LEFT JOIN listings USING (search_date, search_terms)
GROUP BY ALL
"""

MISSING_PAGES = f"""
WITH {USABLE_PAGES}, {_RUNS},
needed AS (
    SELECT search_date, search_terms, {_REQUIRED_OFFSETS} AS page_offset
    FROM runs LEFT JOIN first_pages USING (search_date, search_terms)
)
SELECT search_date, search_terms, page_offset, count(fetch_id) AS n_attempts,
    arg_max_null(status, fetch_id) AS last_status,
    CASE WHEN n_attempts = 0 THEN 'never_requested' WHEN last_status = 200 THEN 'bad_body' ELSE 'failed' END AS reason
FROM needed LEFT JOIN responses USING (search_date, search_terms, page_offset)
GROUP BY search_date, search_terms, page_offset HAVING bool_or(usable) IS NOT TRUE
"""
