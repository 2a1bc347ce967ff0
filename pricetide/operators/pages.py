"""Extract flat listings from logged search responses.

Response bodies are large, so validation, retry deduplication and page selection all use the small
*headers* (response metadata). Only the selected bodies are then parsed in full.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from pricetide.functions.evaluation import evaluate_once
from pricetide.functions.json_text import parse_payload
from pricetide.operators.keys import latest_per_key
from pricetide.operators.listings import flatten_listings
from pricetide.schemas import (
    PAGE_KEY,
    RESPONSE_KEY,
    SEARCH_DAY,
    SEARCH_METADATA,
    SEARCH_RESULT,
    struct_of,
)

PAGE_SIZE = 50
_PAGES_PER_BLOCK = 10_000

PAGE_METADATA = {
    "site_id": "string",
    "query": "string",
    "paging": "struct<total bigint, primary_results bigint, offset bigint, limit bigint>",
}
_PAGE_HEADER = struct_of(PAGE_METADATA | {"results": "array<struct<>>"})
_RESULT = struct_of(SEARCH_RESULT)


def metadata_fields(page: Column) -> dict[str, Column]:
    """Return the flattened metadata columns of a parsed page."""
    paging = page["paging"]
    return {
        "site_id": page["site_id"],
        "query": page["query"],
        "total": paging["total"],
        "primary_results": paging["primary_results"],
        "paging_offset": paging["offset"],
        "paging_limit": paging["limit"],
    }


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Add metadata columns and a rejection ``reason``, null for valid responses. Supports streaming DataFrames."""
    status, page = col("status"), col("_page")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "failed_status")
        .when(page.isNull(), "malformed_body")
        .when(
            page["results"].isNull() | page["paging"]["primary_results"].isNull(),
            "not_a_result_page",
        )
    )
    return (
        responses.withColumn(
            "_page",
            evaluate_once(when(status == 200, parse_payload("body", _PAGE_HEADER))),
        )
        .withColumns(metadata_fields(page) | {"reason": reason})
        .drop("_page")
    )


def response_headers(responses: DataFrame) -> DataFrame:
    """Inspect the responses and drop their bodies."""
    return inspect_responses(responses).drop("body")


def usable_pages(headers: DataFrame) -> DataFrame:
    """Return the latest valid response for each request, ignoring any later invalid ones."""
    return latest_per_key(headers.filter("reason IS NULL"), PAGE_KEY, "fetch_id")


def search_metadata(pages: DataFrame) -> DataFrame:
    """Return the first page's metadata for each search and date."""
    return pages.filter("page_offset = 0").select(*SEARCH_METADATA)


def response_dates(responses: DataFrame) -> list[datetime.date]:
    """Return the sorted, distinct run dates in a response log."""
    return sorted(
        date for (date,) in responses.select("search_date").distinct().collect()
    )


def first_page_requests(
    watchlist: DataFrame, run_dates: Collection[datetime.date]
) -> DataFrame:
    """Build a request at offset 0 for every watchlist search and run date."""
    dates = lit([date.isoformat() for date in sorted(set(run_dates))]).cast(
        "array<date>"
    )
    searches = watchlist.select("search_terms").dropna().distinct()
    return searches.select(
        explode(dates).alias("search_date"), "search_terms", expr("0L AS page_offset")
    )


def plan_pages(metadata: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Generate the remaining page offsets of multi-page searches, up to and including ``primary_results``."""
    block_size = page_size * _PAGES_PER_BLOCK
    max_offset = col("primary_results")
    block_start = col("block_start")
    # Generate offsets in blocks, so that a very large search is spread across tasks before it is exploded.
    blocks = metadata.filter(max_offset > page_size).select(
        *SEARCH_DAY,
        max_offset,
        explode(sequence(lit(page_size), max_offset, lit(block_size))).alias(
            "block_start"
        ),
    )
    offsets = sequence(
        block_start, least(block_start + block_size - 1, max_offset), lit(page_size)
    )
    return blocks.repartition(*SEARCH_DAY, block_start).select(
        *SEARCH_DAY, explode(offsets).alias("page_offset")
    )


def limit_to_primary(
    pages: DataFrame, strict: bool = False, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Filter pages by the pagination rule and add ``end_pos``, the exclusive cutoff position (null if none).

    A search whose primary results fit on the first page is truncated to those results. Longer searches keep
    every page with an offset up to ``primary_results``, including loose matches on the last page unless ``strict``.
    """
    primary_counts = search_metadata(pages).select(*SEARCH_DAY, "primary_results")
    n_primary = col("primary_results")
    offset = col("page_offset")
    return (
        pages.select(*RESPONSE_KEY)
        .join(primary_counts, list(SEARCH_DAY))
        .filter((offset == 0) | ((n_primary > page_size) & (offset <= n_primary)))
        .withColumn(
            "end_pos", n_primary if strict else when(n_primary <= page_size, n_primary)
        )
    )


def join_response_bodies(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Join headers to their response bodies. The join key is unique, so a large search does not cause skew."""
    # Bodies compress so well that Spark could underestimate their size and broadcast them without this hint.
    return headers.hint("shuffle_hash").join(
        responses.select(*RESPONSE_KEY, "body"), list(RESPONSE_KEY)
    )


def explode_results(pages: DataFrame, result_schema: str = _RESULT) -> DataFrame:
    """Explode each page's ``body`` into one row per ``result``, with its zero-based search position in ``pos``."""
    passthrough_cols = [name for name in pages.columns if name != "body"]
    results = parse_payload("body", struct_of({"results": f"array<{result_schema}>"}))[
        "results"
    ]
    exploded_df = pages.select(
        *passthrough_cols, posexplode(results).alias("index", "result")
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "page_offset + index AS pos", "result"
    )


def extract_page_results(pages: DataFrame, result_schema: str = _RESULT) -> DataFrame:
    """Return one row per ``result`` in each page's ``body``, applying the ``end_pos`` cutoff where it is set."""
    return (
        explode_results(pages, result_schema)
        .filter("end_pos IS NULL OR pos < end_pos")
        .drop("end_pos")
    )


def flatten_page_results(pages: DataFrame) -> DataFrame:
    """Flatten the output of ``extract_page_results`` into listings."""
    return flatten_listings(
        extract_page_results(pages).select("*", "result.*").drop("result")
    )


def extract_page_listings(
    pages: DataFrame, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Apply the pagination rule to ``usable_pages`` and extract flat listings from their bodies in ``responses``."""
    return flatten_page_results(
        join_response_bodies(limit_to_primary(pages, strict), responses)
    )
