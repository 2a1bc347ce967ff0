"""DuckDB reference queries for ``plans.archive``."""

from pricetide.plans.common_sql import (
    CLEANED_LISTINGS,
    CLEANING_CTES,
    FETCHED_LISTINGS,
    PRICE_STATISTICS,
)

_ARCHIVE_CTES = r"""
named AS (
    SELECT *, regexp_extract(file_name, '^(\d{4}-\d{2}-\d{2}) (.*)\.(M|PS|PF)\.json$', ['d', 's', 'k']) AS parts
    FROM archive_files
),
files AS (
    SELECT file_name, TRY_CAST(parts.d AS DATE) AS search_date, parts.s AS search_terms, parts.k AS kind,
        json_valid(content) AS well_formed,
        CASE WHEN well_formed THEN
            CASE WHEN json_type(content) = if(kind = 'PS', 'ARRAY', 'OBJECT') THEN content END END AS document
    FROM named WHERE search_date IS NOT NULL
),
filtered AS (
    SELECT *, place::BIGINT AS pos FROM (SELECT * FROM files WHERE kind = 'PF'),
        unnest(json_keys(document, '$.id')) AS u(place)
),
listings AS (
    SELECT search_date, search_terms, place - 1 AS pos, record.*
    FROM (SELECT * FROM files WHERE kind = 'PS'), unnest(from_json(document, '[{
        "id": "VARCHAR", "title": "VARCHAR", "condition": "VARCHAR", "currency_id": "VARCHAR", "price": "DOUBLE",
        "original_price": "DOUBLE", "installments_quantity": "INT", "installments_rate": "DOUBLE",
        "tags": "VARCHAR[]", "attributes": "MAP(VARCHAR, VARCHAR)", "seller_id": "BIGINT",
        "seller_nickname": "VARCHAR", "address_state_id": "VARCHAR", "address_state_name": "VARCHAR",
        "seller_reputation": "VARCHAR", "shipping_pick_up": "BOOLEAN", "shipping_free": "BOOLEAN",
        "shipping_logistic_type": "VARCHAR"}]')) WITH ORDINALITY AS u(record, place)
)"""

READ_ARCHIVE_SELECTED = f"WITH {_ARCHIVE_CTES} SELECT * FROM listings"

READ_ARCHIVE_FILTERED = f"""
WITH {_ARCHIVE_CTES},
cells AS (
    SELECT file_name, pos, map_from_entries(list_transform(
        map_entries(document::JSON::MAP(VARCHAR, MAP(VARCHAR, VARCHAR))), lambda e: (e.key, e.value[place]))) AS c
    FROM filtered
)
SELECT file_name, pos, c['id'] AS id, c['title'] AS title, c['condition'] AS condition,
    c['currency_id'] AS currency_id, c['price']::DOUBLE AS price, c['original_price']::DOUBLE AS original_price,
    c['installments_quantity']::INT AS installments_quantity, c['installments_rate']::DOUBLE AS installments_rate,
    c['tags'] AS tags, c['attributes'] AS attributes, c['seller_id'] AS seller_id,
    c['seller_nickname'] AS seller_nickname, c['address_state_id'] AS address_state_id,
    c['address_state_name'] AS address_state_name, c['seller_reputation'] AS seller_reputation,
    c['shipping_pick_up']::BOOLEAN AS shipping_pick_up, c['shipping_free']::BOOLEAN AS shipping_free,
    c['shipping_logistic_type'] AS shipping_logistic_type, c['search_date']::DATE AS search_date,
    c['search_terms'] AS search_terms,
    coalesce(
        CASE WHEN regexp_full_match(c['product_category'], '[\\x00-\\xff]+') THEN TRY(decode(unhex(array_to_string(
            list_transform(split(c['product_category'], ''), lambda x: printf('%02x', unicode(x))), '')))) END,
        c['product_category']) AS product_category,
    c['product_name'] AS product_name
FROM cells
"""

READ_ARCHIVE_METADATA = f"""
WITH {_ARCHIVE_CTES}
SELECT search_date, search_terms, document ->> 'site_id' AS site_id, document ->> 'query' AS query,
    (document ->> '$.paging.total')::BIGINT AS total,
    (document ->> '$.paging.primary_results')::BIGINT AS primary_results,
    (document ->> '$.paging.offset')::BIGINT AS paging_offset, (document ->> '$.paging.limit')::BIGINT AS paging_limit
FROM files WHERE kind = 'M' AND document IS NOT NULL
"""

ARCHIVE_FILE_PROBLEMS = f"""
WITH {_ARCHIVE_CTES}
SELECT file_name, if(kind IS NULL, 'ignored', 'malformed') AS problem
FROM archive_files LEFT JOIN files USING (file_name) WHERE document IS NULL
"""

ARCHIVE_INVENTORY = f"""
WITH {_ARCHIVE_CTES}, states AS (SELECT *, if(document IS NULL, 'unreadable', 'ok') AS state FROM files)
SELECT search_date, search_terms,
    coalesce(max(state) FILTER (kind = 'M'), 'missing') AS metadata_state,
    coalesce(max(state) FILTER (kind = 'PS'), 'missing') AS selected_state,
    coalesce(max(state) FILTER (kind = 'PF'), 'missing') AS filtered_state,
    max((document ->> '$.paging.primary_results')::BIGINT) FILTER (kind = 'M') AS primary_results,
    max(json_array_length(document)::BIGINT) FILTER (kind = 'PS') AS selected_rows,
    max(coalesce(len(json_keys(document, '$.id')), 0)) FILTER (kind = 'PF' AND state = 'ok') AS filtered_rows
FROM states GROUP BY ALL
"""

ARCHIVE_REPLAY_AUDIT = f"""
WITH {_ARCHIVE_CTES}, {CLEANING_CTES}
SELECT search_date, search_terms, pos, id, price,
    CASE WHEN kept_now AND kept_then THEN 'both' WHEN kept_now THEN 'now_only' WHEN kept_then THEN 'then_only'
        ELSE 'neither' END AS verdict
FROM listings
    SEMI JOIN (SELECT * FROM files WHERE kind = 'PF' AND well_formed) USING (search_date, search_terms)
    LEFT JOIN (SELECT DISTINCT search_date, search_terms, pos, true AS kept_now FROM survivors)
        USING (search_date, search_terms, pos)
    LEFT JOIN (SELECT search_date, search_terms, pos, true AS kept_then FROM filtered)
        USING (search_date, search_terms, pos)
"""

IMPORT_ARCHIVE_HISTORY = f"""
WITH {_ARCHIVE_CTES},
united AS (
    SELECT search_date, search_terms, 'warehouse' AS source, price FROM stored_products
    UNION ALL
    SELECT search_date, search_terms, 'archive', ((document -> 'price') ->> place)::DOUBLE
    FROM filtered ANTI JOIN stored_products USING (search_date, search_terms)
)
SELECT search_date, search_terms, source, {PRICE_STATISTICS} FROM united GROUP BY ALL
"""

EXPORT_FILTERED_FILES = f"""
WITH {CLEANED_LISTINGS},
documents AS (SELECT search_date, search_terms, max(entry_id) AS entry_id FROM pairs GROUP BY ALL)
SELECT search_date || ' ' || search_terms || '.PF.json' AS file_name, count(pos) AS n_rows,
    min(pos) AS first_pos, max(pos) AS last_pos, sum(price) AS price_sum
FROM documents LEFT JOIN survivors USING (search_date, search_terms, entry_id) GROUP BY ALL
"""

EXPORT_SEARCH_FILES = f"""
WITH {FETCHED_LISTINGS},
sizes AS (
    SELECT fetch_id, page_offset + place - 1 AS pos, len(json_keys(item)) AS n_members
    FROM (SELECT fetch_id, page_offset, document -> '$.results[*]' AS items FROM latest_pages),
        unnest(items) WITH ORDINALITY AS u(item, place)
),
totals AS (
    SELECT search_date, search_terms, count(*) AS n, sum(n_members)::BIGINT AS n_raw,
        first(id ORDER BY pos) AS first_id, last(id ORDER BY pos) AS last_id, sum(price) AS price_sum
    FROM results JOIN sizes USING (fetch_id, pos) GROUP BY ALL
)
SELECT f.search_date || ' ' || f.search_terms || '.' || kind || '.json' AS file_name, kind,
    CASE kind WHEN 'M' THEN 1 ELSE coalesce(n, 0) END AS n_records,
    coalesce(CASE kind WHEN 'M' THEN 3 WHEN 'P' THEN n_raw ELSE 18 * n END, 0) AS n_members,
    first_id, last_id, price_sum, CASE kind WHEN 'M' THEN primary_results END AS primary_results
FROM (SELECT *, unnest(['M', 'P', 'PS']) AS kind FROM first_pages) f
    LEFT JOIN totals t ON kind != 'M' AND f.search_date = t.search_date AND f.search_terms = t.search_terms
"""
