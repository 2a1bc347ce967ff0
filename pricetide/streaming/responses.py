"""Streams that derive current listings and fetch health metrics from search responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.keys import latest_per_key
from pricetide.operators.pages import inspect_responses, extract_page_listings
from pricetide.schemas import PAGE_KEY, RESPONSE_KEY, SEARCH_DAY
from pricetide.session import checkpoint, run_concurrently
from pricetide.sinks.loading import (
    quarantine,
    read_matching_rows,
    replace_keys,
    deduplicate_new_rows,
)
from pricetide.sinks.warehouse import Warehouse
from pricetide.streaming.runner import start_stream, start_upsert_stream


def process_response_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Store valid pages, recompute listings for the affected searches, and quarantine invalid responses.

    Pages are stored even if currently excluded from the listings, as their first page may still arrive or change.
    """
    batch_df = checkpoint(inspect_responses(batch_df))
    pages_table = warehouse["usable_pages"]
    valid_df = batch_df.filter("reason IS NULL")
    invalid_df = batch_df.filter("reason IS NOT NULL")

    def refresh() -> None:
        search_days = checkpoint(valid_df.select(*SEARCH_DAY).distinct())
        pages_table.append(
            deduplicate_new_rows(
                valid_df, read_matching_rows(pages_table, search_days), RESPONSE_KEY
            )
        )
        stored_df = read_matching_rows(pages_table, search_days)
        latest_df = latest_per_key(stored_df.drop("body"), PAGE_KEY, "fetch_id")
        replace_keys(
            warehouse["listings"],
            checkpoint(extract_page_listings(latest_df, stored_df)),
            search_days,
        )

    run_concurrently(
        batch_df.sparkSession,
        refresh,
        lambda: quarantine(warehouse["response_quarantine"], invalid_df),
    )


def stream_listings(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start maintaining ``listings`` from responses that may arrive out of order."""
    return start_stream(
        "listings",
        responses,
        lambda df: process_response_batch(df, warehouse),
        warehouse,
        every,
    )


def fetch_health(
    responses: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count responses by outcome in sliding windows of ``fetched_at``. Supports batch and streaming input."""
    status = col("status")
    is_valid = col("reason").isNull()
    return (
        inspect_responses(responses)
        .groupBy(window("fetched_at", duration, slide))
        .agg(
            count("*").alias("n_responses"),
            count_if(is_valid).alias("n_ok"),
            count_if((status == 200) & ~is_valid).alias("n_bad_body"),
            count_if(status == 429).alias("n_throttled"),
            count_if(status.isNull() | ~status.isin(200, 429)).alias("n_failed"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def stream_fetch_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start maintaining ``fetch_health``.

    No watermark is set, because responses must be counted however late they arrive. State grows by 96 rows a day.
    """
    return start_upsert_stream(
        "fetch_health", fetch_health(responses), "window_start", warehouse, every
    )
