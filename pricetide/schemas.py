"""Explicit schemas for all inputs and tables, as ordered ``{name: Spark SQL type}`` mappings.

Schemas are never inferred, because a price may be a JSON integer in one file and a float in the next.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``createDataFrame``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def struct_of(columns: Columns) -> str:
    """Format the columns as a Spark SQL struct type."""
    return f"struct<{ddl(columns)}>"


# One search on one date: the grain at which data is fetched, cleaned, summarised and replaced.
SEARCH_DAY = {"search_date": "date", "search_terms": "string"}
PAGE_KEY = SEARCH_DAY | {"page_offset": "bigint"}
RESPONSE_KEY = PAGE_KEY | {"fetch_id": "bigint"}
LISTING_KEY = SEARCH_DAY | {"pos": "bigint"}
HTTP_RESPONSE = {"status": "int", "body": "string"}
LABELS = {"product_category": "string", "product_name": "string"}

WATCHLIST = {
    "entry_id": "bigint",
    "search_terms": "string",
    "keywords": "array<string>",
} | LABELS

SEARCH_RESPONSE = RESPONSE_KEY | {"fetched_at": "timestamp_ntz"} | HTTP_RESPONSE

SEARCH_METADATA = SEARCH_DAY | {
    "fetch_id": "bigint",
    "site_id": "string",
    "query": "string",
    "total": "bigint",
    "primary_results": "bigint",
    "paging_offset": "bigint",
    "paging_limit": "bigint",
}

# A listing as returned by the search API.
SEARCH_RESULT = {
    "id": "string",
    "title": "string",
    "condition": "string",
    "currency_id": "string",
    "price": "double",
    "original_price": "double",
    "installments": "struct<quantity int, rate double>",
    "tags": "array<string>",
    "attributes": "array<struct<id string, value_name string>>",
    "seller": "struct<id bigint, nickname string, seller_reputation struct<level_id string>>",
    "address": "struct<state_id string, state_name string>",
    "shipping": "struct<store_pick_up boolean, free_shipping boolean, logistic_type string>",
}

RAW_LISTING = LISTING_KEY | {"landed_at": "timestamp_ntz"} | SEARCH_RESULT

FLAT_FIELDS = {
    "id": "string",
    "title": "string",
    "condition": "string",
    "currency_id": "string",
    "price": "double",
    "original_price": "double",
    "installments_quantity": "int",
    "installments_rate": "double",
    "tags": "array<string>",
    "attributes": "map<string,string>",
    "seller_id": "bigint",
    "seller_nickname": "string",
    "address_state_id": "string",
    "address_state_name": "string",
    "seller_reputation": "string",
    "shipping_pick_up": "boolean",
    "shipping_free": "boolean",
    "shipping_logistic_type": "string",
}

FLAT_LISTING = LISTING_KEY | FLAT_FIELDS

# The product table stores tags and attributes as JSON strings, and seller_id as a string identifier.
PRODUCT = (
    FLAT_FIELDS
    | {"tags": "string", "attributes": "string", "seller_id": "string"}
    | SEARCH_DAY
    | LABELS
)

CLEANED_LISTING = {"entry_id": "bigint", "pos": "bigint"} | PRODUCT

PRICE_SUMMARY = SEARCH_DAY | {
    "count": "bigint",
    "mean": "double",
    "median": "double",
    "min": "double",
}

LISTING_PRICE = {"id": "string", "search_date": "date", "price": "double"}

PRICE_VERSION = {
    "id": "string",
    "version": "int",
    "price": "double",
    "valid_from": "date",
    "last_seen": "date",
    "valid_to": "date",
    "n_dates": "bigint",
}

LATEST_OFFER = {
    "id": "string",
    "last_date": "date",
    "search_terms": "string",
    "title": "string",
    "price": "double",
    "first_date": "date",
    "n_sightings": "bigint",
    "lowest_price": "double",
}

SELLER = {
    "seller_id": "string",
    "seller_nickname": "string",
    "seller_reputation": "string",
    "address_state_name": "string",
    "first_date": "date",
    "last_date": "date",
}

FETCH_HEALTH = {
    "window_start": "timestamp_ntz",
    "n_responses": "bigint",
    "n_ok": "bigint",
    "n_bad_body": "bigint",
    "n_throttled": "bigint",
    "n_failed": "bigint",
}

ARCHIVE_FILE = {"file_name": "string", "content": "string"}

TITLE_LABEL = {
    "label_id": "bigint",
    "title": "string",
    "is_bundle": "boolean",
    "labelled_on": "date",
}

TICKER = {"symbol": "string", "company_name": "string"}

PAYLOAD_KEY = {"payload_id": "bigint", "symbol": "string"}
SERIES_PAYLOAD = PAYLOAD_KEY | {"fetched_at": "timestamp_ntz"} | HTTP_RESPONSE

BAR_KEY = {"symbol": "string", "bar_date": "date"}

# Parsed and stored schemas for the eight bar fields, in the order the provider sends them.
BAR_VALUES = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "adj_close": "double",
    "volume": "bigint",
    "dividend_amount": "double",
    "split_coef": "double",
}
STORED_BAR_VALUES = {
    "open_price": "decimal(18,4)",
    "high_price": "decimal(18,4)",
    "low_price": "decimal(18,4)",
    "close_price": "decimal(18,4)",
    "adj_close_price": "decimal(18,4)",
    "volume": "bigint",
    "dividend_amount": "decimal(18,4)",
    "split_coef": "decimal(18,4)",
}

DAILY_BAR = PAYLOAD_KEY | {"bar_id": "int"} | BAR_VALUES | {"date": "date"}
STORED_BAR = BAR_KEY | STORED_BAR_VALUES
