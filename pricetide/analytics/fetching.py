"""Reports on fetch results and completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    max_by,
    octet_length,
    size,
    when,
)

from pricetide.operators.bars import inspect_payloads
from pricetide.operators.keys import union_all
from pricetide.operators.pages import (
    first_page_requests,
    extract_page_listings,
    plan_pages,
    response_dates,
    response_headers,
    search_metadata,
    usable_pages,
)
from pricetide.schemas import PAGE_KEY, SEARCH_DAY
from pricetide.session import checkpoint


def _body_bytes() -> Column:
    return octet_length("body").cast("bigint").alias("body_bytes")


def parse_page_responses(responses: DataFrame) -> DataFrame:
    """Return the page key, request path, status and body size of each raw search response."""
    return responses.select(*PAGE_KEY, "request_path", "status", _body_bytes())


def parse_series_responses(responses: DataFrame) -> DataFrame:
    """Return the symbol, status, body size, outcome and bar count of each raw series response."""
    n_bars = when(col("outcome") == "ok", size("series")).cast("bigint").alias("n_bars")
    return inspect_payloads(responses).select(
        "symbol", "status", _body_bytes(), "outcome", n_bars
    )


def fetch_reconciliation(responses: DataFrame) -> DataFrame:
    """Compare listing counts under default and strict pagination with the reported totals, per date and search."""
    headers = checkpoint(response_headers(responses))
    keys = list(SEARCH_DAY)
    pages = usable_pages(headers)
    listing_counts = (
        extract_page_listings(pages, responses)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_taken"),
            count_distinct("id").alias("n_distinct"),
            count_if(col("pos") < col("primary_results")).alias("n_strict"),
        )
    )
    return (
        headers.groupBy(*keys)
        .agg(count("*").alias("n_responses"))
        .join(
            search_metadata(pages).select(*keys, "total", "primary_results"),
            keys,
            "left",
        )
        .join(listing_counts, keys, "left")
        .fillna(0, ["n_taken", "n_distinct", "n_strict"])
    )


def missing_pages(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each run's expected pages that have no usable response, with the ``reason``."""
    headers = checkpoint(response_headers(responses))
    watched_searches = search_metadata(usable_pages(headers)).join(
        watchlist, "search_terms", "semi"
    )
    expected_pages = union_all(
        first_page_requests(watchlist, response_dates(responses)),
        plan_pages(watched_searches),
    )
    attempts = headers.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_attempts"),
        max_by("status", "fetch_id").alias("last_status"),
        bool_or(isnull("reason")).alias("received"),
    )
    reason = when(col("n_attempts") == 0, "never_requested").when(
        col("last_status") == 200, "bad_body"
    )
    return (
        expected_pages.join(attempts, list(PAGE_KEY), "left")
        .filter("received IS NOT TRUE")
        .fillna(0, ["n_attempts"])
        .select(
            *PAGE_KEY,
            "n_attempts",
            "last_status",
            reason.otherwise("failed").alias("reason")
        )
    )
