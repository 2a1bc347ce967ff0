"""Common table expressions shared by the DuckDB queries."""

FLAT_COLUMNS = """id, title, condition, currency_id, price, original_price, installments_quantity, installments_rate,
    tags, attributes, seller_id, seller_nickname, address_state_id, address_state_name, seller_reputation,
    shipping_pick_up, shipping_free, shipping_logistic_type"""

PRODUCT_COLUMNS = (
    f"{FLAT_COLUMNS}, search_date, search_terms, product_category, product_name"
)

PRICE_STATISTICS = "count(price) AS count, avg(price) AS mean, median(price) AS median, min(price) AS min"

# Flattens the nested `results` into `listings`.
FLATTENING_CTE = """
listings AS (
    SELECT * EXCLUDE (installments, attributes, seller, address, shipping),
        installments.quantity AS installments_quantity, installments.rate AS installments_rate,
        map_from_entries(list_transform(
            list_distinct(list_transform(attributes, lambda a: a.id)),
            lambda k: {'key': k, 'value': list_filter(attributes, lambda a: a.id = k)[-1].value_name}
        )) AS attributes,
        seller.id AS seller_id, seller.nickname AS seller_nickname,
        seller.seller_reputation.level_id AS seller_reputation,
        address.state_id AS address_state_id, address.state_name AS address_state_name,
        shipping.store_pick_up AS shipping_pick_up, shipping.free_shipping AS shipping_free,
        shipping.logistic_type AS shipping_logistic_type
    FROM results
)"""

SAVED_LISTINGS = f"results AS (SELECT * FROM raw_listings), {FLATTENING_CTE}"

# Joins `listings` to the watchlist (`pairs`), applies the exclusion rules (`candidates`),
# removes price outliers (`survivors`) and converts to the product table schema (`products`).
CLEANING_CTES = """
pairs AS (
    SELECT *,
        condition IS DISTINCT FROM 'new' AS not_new,
        coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(title), k))) > 0, false) AS has_keyword,
        coalesce(shipping_free AND price < 8000, false) AS cheap_free_shipping,
        coalesce(installments_rate = 0, false) AS interest_free
    FROM listings JOIN watchlist USING (search_terms)
),
candidates AS (
    SELECT *, median(price) OVER entry AS centre, stddev_samp(price) OVER entry AS deviation
    FROM pairs WHERE NOT (not_new OR has_keyword OR cheap_free_shipping OR interest_free)
    WINDOW entry AS (PARTITION BY search_date, entry_id)
),
survivors AS (SELECT * FROM candidates WHERE (abs(price - centre) > 2 * deviation + 1e-6) IS NOT TRUE),
products AS (
    SELECT * REPLACE (
        coalesce(original_price, price) AS original_price, to_json(tags)::VARCHAR AS tags,
        to_json(attributes)::VARCHAR AS attributes, seller_id::VARCHAR AS seller_id)
    FROM survivors
)"""

CLEANED_LISTINGS = f"{SAVED_LISTINGS}, {CLEANING_CTES}"

USABLE_PAGES = """
responses AS (
    SELECT *,
        CASE WHEN status = 200 AND json_valid(body) THEN body END AS document,
        (document ->> '$.paging.primary_results')::BIGINT AS primary_results,
        coalesce(json_type(document, '$.results') = 'ARRAY' AND primary_results IS NOT NULL, false) AS usable
    FROM search_pages
),
latest_pages AS (
    SELECT * FROM responses WHERE usable
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY search_date, search_terms, page_offset)
),
first_pages AS (SELECT * FROM latest_pages WHERE page_offset = 0)"""

_RESULT_TYPE = """STRUCT(
    id VARCHAR, title VARCHAR, condition VARCHAR, currency_id VARCHAR, price DOUBLE, original_price DOUBLE,
    installments STRUCT(quantity INT, rate DOUBLE), tags VARCHAR[], attributes STRUCT(id VARCHAR, value_name VARCHAR)[],
    seller STRUCT(id BIGINT, nickname VARCHAR, seller_reputation STRUCT(level_id VARCHAR)),
    address STRUCT(state_id VARCHAR, state_name VARCHAR),
    shipping STRUCT(store_pick_up BOOLEAN, free_shipping BOOLEAN, logistic_type VARCHAR))""".replace(
    "\n", ""
)

FETCHED_LISTINGS = f"""{USABLE_PAGES},
page_results AS (
    SELECT search_date, search_terms, p.page_offset, p.fetch_id, f.primary_results,
        from_json(p.document -> '$.results', '["{_RESULT_TYPE}"]') AS items
    FROM latest_pages p JOIN first_pages f USING (search_date, search_terms)
),
results AS (
    SELECT search_date, search_terms, fetch_id, primary_results, page_offset + place - 1 AS pos, item.*
    FROM page_results, unnest(items) WITH ORDINALITY AS u(item, place)
    WHERE CASE WHEN primary_results <= 50 THEN page_offset = 0 AND place <= primary_results
        ELSE page_offset <= primary_results END
),
{FLATTENING_CTE}"""

# Extracts the valid bars from each payload. `v` holds each bar's eight values as uncast strings.
VALID_BARS = r"""
series AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END -> '$."Time Series (Daily)"' AS members
    FROM series_payloads
),
members AS (
    SELECT payload_id, symbol, (place - 1)::INT AS bar_id, member.key AS day,
        map_values(TRY_CAST(member.value AS MAP(VARCHAR, VARCHAR))) AS v
    FROM (SELECT * FROM series WHERE json_type(members) = 'OBJECT'),
        unnest(map_entries(members::MAP(VARCHAR, JSON))) WITH ORDINALITY AS u(member, place)
),
valid_bars AS (
    SELECT payload_id, symbol, bar_id, TRY_CAST(day AS DATE) AS bar_date, v FROM members
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND bar_date IS NOT NULL AND len(v) = 8
        AND len(list_filter(v, lambda x: regexp_full_match(x, '-?\d+(\.\d+)?'))) = 8
        AND regexp_full_match(v[6], '-?\d+(\.0+)?')
)"""

LATEST_BARS = f"""{VALID_BARS},
latest_bars AS (
    SELECT symbol, bar_date, v[1]::DECIMAL(18,4) AS open_price, v[2]::DECIMAL(18,4) AS high_price,
        v[3]::DECIMAL(18,4) AS low_price, v[4]::DECIMAL(18,4) AS close_price, v[5]::DECIMAL(18,4) AS adj_close_price,
        v[6]::BIGINT AS volume, v[7]::DECIMAL(18,4) AS dividend_amount, v[8]::DECIMAL(18,4) AS split_coef, payload_id
    FROM valid_bars QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol, bar_date)
)"""

DAILY_PRICES = "daily AS (SELECT search_date, search_terms, median(price) AS price FROM stored_products GROUP BY ALL)"

RELATIVE_PRICES = """
compared AS (
    SELECT *, price / median(price) OVER market AS ratio, price = min(price) OVER market AS is_cheapest
    FROM stored_products WHERE price > 0 WINDOW market AS (PARTITION BY search_date, search_terms)
)"""

# Unpivots `checked` to one row per product row and column, with the string value (`cell`) and column constraints.
PRODUCT_CELLS = f"""
cells AS (
    SELECT entry_id, row_date AS search_date, pos, row_id AS id, column_name, cell,
        column_name NOT IN ('original_price', 'tags', 'attributes', 'seller_reputation') AS required,
        CASE WHEN column_name IN ('tags', 'attributes') THEN 500
            WHEN column_name IN ('title', 'search_terms') THEN 256
            WHEN column_name IN ('seller_nickname', 'address_state_name', 'product_name') THEN 100
            WHEN column_name IN ('id', 'condition', 'currency_id', 'seller_id', 'address_state_id',
                'seller_reputation', 'shipping_logistic_type', 'product_category') THEN 50 END AS max_bytes
    FROM (
        SELECT entry_id, search_date AS row_date, pos, id AS row_id, COLUMNS(* EXCLUDE (entry_id, pos))::VARCHAR
        FROM (SELECT entry_id, pos, {PRODUCT_COLUMNS} FROM checked)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({PRODUCT_COLUMNS}))
)"""
